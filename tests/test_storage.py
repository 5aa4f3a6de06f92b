"""Tests for atomic commits of stored tables and CSV exports. The edge-case strings are synthetic."""

import csv
import json
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tillbook.storage.csv_exports import ExportFolder
from tillbook.storage.files import Location
from tillbook.storage.table_store import TableStore


def ids(df):
    return sorted(row.id for row in df.collect())


def test_accumulate_compacts_folders_without_losing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillbook.storage.table_store.MERGE_WIDTH", 3)
    store = TableStore(spark, str(tmp_path))
    folder_counts = []
    for load_no in range(10):
        df = spark.range(load_no, load_no + 1, numPartitions=1)
        with store.update(load_no) as update:
            stored = update.accumulate(
                "log", df.withColumn("note", F.lit("x")) if load_no == 4 else df
            )
        assert ids(stored) == [load_no]
        folder_counts.append(len(store.snapshot().segments("log")[0]))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert sorted(collect_rows(store.read("log"))) == [
        (n, "x" if n == 4 else None) for n in range(10)
    ]


def test_failed_update_is_rolled_back(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.update(1) as update:
        update.append("a", spark.range(2))
    with pytest.raises(InterruptedError), store.update(2) as update:
        update.append("a", spark.range(2, 4))
        update.append("b", spark.range(1))
        assert ids(update.read("a")) == [0, 1, 2, 3]
        raise InterruptedError
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert ids(reader.read("a")) == [0, 1] and "b" not in reader.snapshot()
        assert reader.has_load(1) and not reader.has_load(2)
    assert len(store.superseded_folders()) == 1


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    partition_expr = F.floor(F.col("id") / 10)
    with store.update() as update:
        update.append("numbers", spark.range(0, 30, 5), partition_expr)
    old_snapshot = store.snapshot()
    with store.update() as update:
        update.forget("numbers", {1, 2})
        update.append("numbers", spark.range(11, 12), partition_expr)
    assert ids(store.read("numbers")) == [0, 5, 11]
    assert (
        store.snapshot().segments("numbers")[0] == old_snapshot.segments("numbers")[0]
    )
    assert ids(old_snapshot.read("numbers", {1, 2})) == [10, 15, 20, 25]
    assert ids(old_snapshot.read("numbers", {7})) == []


def test_load_numbers_are_tracked_per_writer_in_any_order(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for load_args in ((5,), (1,), (2,), (3, "stream")):
        with store.update(*load_args):
            pass
    assert [n for n in range(7) if store.has_load(n)] == [1, 2, 5]
    assert [n for n in range(7) if store.has_load(n, "stream")] == [3]


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    with pytest.raises(FileExistsError), TableStore(
        spark, str(tmp_path)
    ).update() as slow_writer:
        slow_writer.append("a", spark.range(5))
        with TableStore(spark, str(tmp_path)).update() as fast_writer:
            fast_writer.append("a", spark.range(1))
    assert ids(TableStore(spark, str(tmp_path)).read("a")) == [0]


def test_csv_values_round_trip_through_spark_and_stdlib_readers(spark, tmp_path):
    rng = random.Random(10)
    tokens = [
        "a",
        " ",
        "\t",
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        "\\",
        "#",
        "₹",
        "😀",
        "NULL",
        "NaN",
        "\xa0",
        "\x1c",
    ]
    texts = [
        *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(2000)),
        None,
        "x" * 100_000,
    ]
    timestamps = [
        datetime(1677, 9, 22),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 1, 15, 1, 2, 3, 450),
        None,
    ]
    amounts = [
        0.1 + 0.2,
        1e-9,
        12345678.9,
        -2e7,
        21415419.922000024,
        float("inf"),
        None,
    ]
    rows = [
        (text, n, rng.choice(timestamps), rng.choice(amounts), text)
        for n, text in enumerate(texts)
    ]
    exports = ExportFolder(spark, str(tmp_path / "new" / "folder"))
    exports.publish(
        {
            "out": spark.createDataFrame(
                rows,
                "first string, n int, at timestamp_ntz, amount double, last string",
            )
        }
    )

    assert collect_rows(exports.read()["out"].orderBy("n")) == [
        (text or None, *rest, text or None) for text, *rest, _ in rows
    ]
    records = []
    for file in Path(exports.paths()["out"]).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file, strict=True)
    assert {
        int(record["n"]): (record["first"], record["last"]) for record in records
    } == {n: (text or "", text or "") for n, text in enumerate(texts)}
    assert {"12345678.9", "-20000000.0", "21415419.922000024"} <= {
        record["amount"] for record in records
    }
    assert {record["at"] for record in records} == {
        "1677-09-22 00:00:00",
        "2024-03-10 02:30:00",
        "2024-01-15 01:02:03.00045",
        "",
    }


def test_publish_overwrites_same_name_outputs_and_keeps_others(spark, tmp_path):
    exports = ExportFolder(spark, str(tmp_path))
    exports.publish({"a": spark.range(3), "b": spark.range(1)})
    exports.publish({"a": spark.range(9)})
    exports.publish({"a": spark.range(0)})
    assert {name: ids(table) for name, table in exports.read().items()} == {
        "a": [],
        "b": [0],
    }
    assert [file.read_text() for file in Path(exports.paths()["a"]).glob("*.csv")] == [
        "id\n"
    ]
    assert len(exports.superseded_folders()) == 1


def test_dashboard_keeps_previous_run_until_next_run_completes(spark, tmp_path):
    exports = ExportFolder(spark, str(tmp_path))

    def read_dashboard():
        return sorted(
            file.read_text() for file in (tmp_path / "dashboard").glob("*.csv/*.csv")
        )

    exports.show_on_dashboard(
        exports.run("first"), {"a": spark.range(2, numPartitions=2)}
    )
    failing_df = spark.range(1).selectExpr("string(raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"):
        exports.show_on_dashboard(
            exports.run("second"), {"a": spark.range(0), "b": failing_df}
        )
    assert read_dashboard() == ["id\n0\n", "id\n1\n"]
    exports.show_on_dashboard(exports.run("second"), {"a": spark.range(0)})
    exports.show_on_dashboard(exports.run("second"), {"a": failing_df})
    assert read_dashboard() == ["id\n"]


@pytest.mark.parametrize("renames_before_stop", range(6))
def test_published_outputs_stay_readable_when_dashboard_swap_is_interrupted(
    spark, tmp_path, monkeypatch, renames_before_stop
):
    exports = ExportFolder(spark, str(tmp_path))
    original_move_to = Location.move_to
    renames = []
    first, second = (
        dict.fromkeys("ab", spark.range(n, n + 1, numPartitions=1)) for n in (1, 2)
    )

    def read_csvs(folders):
        return [
            file.read_text()
            for folder in folders
            for file in (tmp_path / folder).glob("*.csv")
        ]

    def move_or_fail(source, target):
        if len(renames) == renames_before_stop:
            raise InterruptedError
        renames.append(target)
        original_move_to(source, target)

    exports.publish({**first, "c": first["a"]})
    exports.show_on_dashboard(exports.run_of("a"), {**first, "c": first["a"]})
    exports.publish(second)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_fail)
        exports.show_on_dashboard(exports.run_of("a"), second)
    assert read_csvs(exports.paths().values()) == ["id\n2\n", "id\n2\n", "id\n1\n"]
    interrupted_mid_swap = renames_before_stop == 4
    expected = (
        []
        if interrupted_mid_swap
        else ["id\n1\n"] * 3 if renames_before_stop < 4 else ["id\n2\n"] * 2
    )
    assert read_csvs(tmp_path.glob("dashboard/*.csv")) == expected

    exports.show_on_dashboard(exports.run_of("a"), second)
    manifest = json.loads(max(tmp_path.glob("_commits/*.json")).read_text())
    assert read_csvs(entry["path"] for entry in manifest["outputs"].values()) == [
        "id\n2\n",
        "id\n2\n",
        "id\n1\n",
    ]
    assert read_csvs(tmp_path.glob("dashboard/*.csv")) == ["id\n2\n"] * 2
    assert len(list(tmp_path.rglob("part-*.csv"))) == 5


def test_run_id_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError):
        ExportFolder(spark, str(tmp_path)).run("../elsewhere")
