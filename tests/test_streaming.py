"""Tests that streams match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    run_sql_definition,
    collect_rows,
)
from tests.support.deliveries import parse_csv_rows
from tests.support.tables import read_rows, sale, write_data_dir, write_rows
from tests.support.workbooks import make_sales_sheet, workbook
from tillbook.cli import main
from tillbook.plans.fact_ledger import (
    read_change_log,
    compact_ledger,
    read_current_fact,
)
from tillbook.schema import FACT_COLUMNS, FEED_NAMES, MASTER_NAME
from tillbook.session import STATE_STORE_SETTING
from tillbook.sources.tables import read_master, table_path
from tillbook.storage.commit_log import CommitLog
from tillbook.storage.table_store import TableStore
from tillbook.streaming import ingest, live_fact, monitors, queries
from tillbook.streaming.sources import stream_deliveries, stream_sales

N_BATCHES = 3


class LandingZone:
    """A data directory that receives the source feeds in batches, ignoring their row order and load timestamps."""

    def __init__(self, spark, source_dir, landing_dir):
        self.spark = spark
        self.source_dir = source_dir
        self.data_dir = str(landing_dir)
        write_rows(
            table_path(self.data_dir, MASTER_NAME),
            MASTER_NAME,
            read_rows(source_dir, MASTER_NAME),
        )

    def waves(self):
        """Write one batch at a time, yielding its number and a new streaming DataFrame."""
        paths = {feed: table_path(self.data_dir, feed) for feed in FEED_NAMES}
        for batch_no in range(N_BATCHES):
            for feed, path in paths.items():
                write_rows(
                    Path(path) / f"wave-{batch_no}.parquet",
                    feed,
                    read_rows(self.source_dir, feed)[batch_no::N_BATCHES],
                )
            yield batch_no, stream_sales(self.spark, paths)


@pytest.fixture
def landing(spark, odd_dir, tmp_path):
    return LandingZone(spark, odd_dir, tmp_path / "landing")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def run_with_interruption(batch_no, start_query, *args):
    """Run a stream to completion, first injecting a failure just before (batch 1) or after (batch 2) the commit."""
    original_append = CommitLog.append

    def interrupt_commit(*commit_args):
        if batch_no == 2:
            original_append(*commit_args)
        raise InterruptedError

    if batch_no:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(CommitLog, "append", interrupt_commit)
            start_query(*args).awaitTermination()
    start_query(*args).awaitTermination()


def test_fact_and_views_match_sql_definitions_after_every_batch(spark, landing, output):
    views = {
        "stream_daily_revenue": live_fact.DAILY_REVENUE,
        "stream_top_customers": live_fact.LEADING_CUSTOMERS,
    }
    store = TableStore(spark, output)
    master = read_master(spark, landing.data_dir)
    for batch_no, sales in landing.waves():
        run_with_interruption(
            batch_no,
            live_fact.maintain_fact,
            sales,
            master,
            output,
            list(views.values()),
        )
        assert_matches_sql_definition(
            read_current_fact(store).select(*FACT_COLUMNS),
            landing.data_dir,
            "retail_cleaned",
        )
        for definition, view in views.items():
            assert_matches_sql_definition(
                store.read(view.table), landing.data_dir, definition
            )
    assert not read_change_log(store).where("change = 'delete'").isEmpty()


def test_views_only_mode_prunes_ledger_columns_and_supports_compaction(
    spark, odd_dir, landing, output
):
    store = TableStore(spark, output)
    master = read_master(spark, landing.data_dir)
    view = live_fact.DAILY_REVENUE
    for _, sales in landing.waves():
        live_fact.maintain_fact(
            sales, master, output, [view], views_only=True
        ).awaitTermination()
        compact_ledger(store, max_folders=1)
    assert_matches_sql_definition(
        store.read(view.table), odd_dir, "stream_daily_revenue"
    )
    changes = dict(read_change_log(store).groupBy("change").count().collect())
    fact = read_current_fact(store)
    assert (
        changes["insert"] - changes["delete"]
        == fact.count()
        == len(run_sql_definition(odd_dir, "retail_cleaned"))
    )
    assert "email" not in fact.columns


def test_dedup_state_persists_across_restarts(spark, odd_dir, landing, output):
    for _, sales in landing.waves():
        ingest.start_sales_deduplication(sales, output).awaitTermination()
    assert_matches_sql_definition(
        ingest.read_distinct_sales(spark, output), odd_dir, "stream_dedup_exact"
    )


def test_quality_monitor_counts_late_rows(spark, odd_dir, landing, output):
    for batch_no, sales in landing.waves():
        run_with_interruption(batch_no, monitors.monitor_quality, sales, output)
    assert_matches_sql_definition(
        TableStore(spark, output).read(monitors.MONITOR_TABLE),
        odd_dir,
        "stream_quality_monitor",
    )


def test_cross_feed_matches_are_emitted_once_across_batches(
    spark, odd_dir, landing, output
):
    for batch_no, sales in landing.waves():
        run_with_interruption(
            batch_no, monitors.match_across_feeds, sales, *FEED_NAMES, output
        )
    assert_matches_sql_definition(
        TableStore(spark, output).read(monitors.MATCHES_TABLE),
        odd_dir,
        "stream_cross_feed_matches",
    )


def test_workbooks_in_landing_folder_are_ingested_once(spark, tmp_path, output):
    # Synthetic inputs: one workbook under two file names, plus a corrupt file.
    content = workbook(retail_data1=make_sales_sheet([sale(1), sale(2)]))
    folder = tmp_path / "landing"
    folder.mkdir()
    for batch_no, file_bytes in enumerate([content, b"timed out", content]):
        (folder / f"{batch_no}.xlsx").write_bytes(file_bytes)
        run_with_interruption(
            batch_no,
            ingest.ingest_workbooks,
            stream_deliveries(spark, str(folder), "xlsx"),
            output,
        )
    store = TableStore(spark, output)
    assert sorted(
        collect_rows(store.read(ingest.RAW_SALES_TABLE), "transaction_id")
    ) == [("1",), ("1",), ("2",), ("2",)]
    status_counts = store.read(ingest.SHEET_REPORT_TABLE).groupBy("status").count()
    assert dict(status_counts.collect()) == {
        "ok": 2,
        "missing_sheet": 2,
        "unreadable": 2,
    }


def test_archived_workbooks_are_deduplicated_by_file_id(spark, tmp_path, output):
    content = workbook(retail_data1=make_sales_sheet([sale()]))
    archive = tmp_path / "workbooks.parquet"
    for part, file_ids in enumerate([(1, 2, 2), (2, 3)]):
        write_rows(
            archive / f"{part}.parquet",
            "workbooks",
            [{"file_id": n, "content": content} for n in file_ids],
        )
    query = ingest.ingest_workbooks(
        stream_deliveries(spark, str(archive), "xlsx", bytes_per_batch=1), output
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 1
    assert sorted(
        collect_rows(TableStore(spark, output).read(ingest.RAW_SALES_TABLE), "file_id")
    ) == [(1,), (2,), (3,)]


def write_feed_file(data_dir, name, *rows):
    """Write a Parquet feed file whose schema is inferred from the given rows."""
    path = Path(table_path(str(data_dir), "till"), f"{name}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows)), path)


def rename_columns(row, **new_names):
    return {new_names.get(name, name): value for name, value in row.items()}


def test_stream_after_manual_load_handles_schema_drift_and_missing_row_numbers(
    spark, tmp_path, output
):
    data_dir = write_data_dir(tmp_path / "in", retail_data1=[sale(9)])
    store = TableStore(spark, output)
    command = [
        "stream-fact",
        "--data",
        data_dir,
        "--output",
        output,
        "--feeds",
        "till",
        "--extra-columns",
        "Till No",
    ]
    main(["merge-load", "--data", data_dir, "--output", output, "--load-no", "1"])
    write_feed_file(data_dir, "a", sale(1))
    write_feed_file(
        data_dir,
        "b",
        rename_columns(sale(2, till_no=4), payment_status="Payment Status"),
    )
    main(command)

    stale_stream = stream_sales(
        spark, {"till": table_path(data_dir, "till")}, extra_columns=["Till No"]
    )
    write_feed_file(
        data_dir,
        "c",
        rename_columns(
            sale(1, payment_status="failed"), payment_status=" payment status"
        ),
    )
    with pytest.raises(
        StreamingQueryException,
        match="c.parquet has no known heading for payment_status",
    ):
        live_fact.maintain_fact(
            stale_stream, read_master(spark, data_dir), output
        ).awaitTermination()
    main(command)
    assert sorted(
        collect_rows(read_current_fact(store), "transaction_id", "till_no")
    ) == [(2, "4"), (9, None)]
    assert collect_rows(store.read("top_customers"), "total_revenue") == [(200,)]


def test_stream_allows_missing_optional_columns_and_uses_rocksdb_state_store(
    spark, configure, tmp_path, output
):
    configure({STATE_STORE_SETTING: "to be unset"})
    spark.conf.unset(STATE_STORE_SETTING)
    missing = ("price", "city", "customer_id")
    write_feed_file(tmp_path, "a", sale(1))
    write_feed_file(
        tmp_path,
        "b",
        {name: value for name, value in sale(2).items() if name not in missing},
    )
    sales = stream_sales(
        spark, {"till": table_path(str(tmp_path), "till")}, optional_columns=missing
    )
    query = ingest.start_sales_deduplication(sales, output)
    query.awaitTermination()
    assert_same_rows(
        collect_rows(ingest.read_distinct_sales(spark, output), *missing),
        [(100.0, "mumbai", 1), (None,) * 3],
    )
    assert (
        "rocksdb" in str(query.lastProgress)
        and spark.conf.get(STATE_STORE_SETTING, None) is None
    )


def test_csv_stream_updates_fact_and_quarantines_skipped_input(
    spark, empty_dir, tmp_path, output
):
    header = "Transaction ID,Price,Quantity,Transaction Date,Payment Status"
    # Synthetic CSV files, two of which contain a malformed record.
    batches = [
        {
            "a.csv": f"{header},Till Code\n1,5,1,45306,Successful,T1\n",
            "_b.csv": header,
            "c.csv": "",
        },
        {"D.CSV": f"Till Code,{header}\nT2,2,6,1,45306,Successful\ncut off\n"},
        {"e.csv": f'{header}\n1,5,1,45306,failed\n"open'},
    ]
    folder = tmp_path / "landing"
    master = read_master(spark, empty_dir)
    folder.mkdir()
    for batch_no, files in enumerate(batches):
        for name, text in files.items():
            (folder / name).write_text(text)
        file_stream = stream_deliveries(spark, str(folder), "csv")
        run_with_interruption(
            batch_no,
            live_fact.maintain_fact_from_csv,
            file_stream,
            master,
            output,
            ["Till Code"],
        )
    store = TableStore(spark, output)
    assert collect_rows(
        read_current_fact(store), "transaction_id", "revenue", "till_code"
    ) == [(2, 6, "T2")]
    assert sorted(
        (Path(row.file_name).name, row.reason)
        for row in store.read("csv_quarantine").collect()
    ) == [
        ("D.CSV", "too_few_fields"),
        ("_b.csv", "hidden_file"),
        ("c.csv", "empty_file"),
        ("e.csv", "unclosed_quote"),
    ]


def test_fact_from_archived_csv_matches_fact_from_equivalent_feed(
    spark, sample_dir, tmp_path
):
    files = sorted(
        read_rows(sample_dir, "feed_files"), key=lambda file: file["file_id"]
    )
    rows = [row for file in files for row in parse_csv_rows(file["content"])]
    data_dir = write_data_dir(
        tmp_path,
        retail_data1=rows,
        product_details=read_rows(sample_dir, "product_details"),
    )
    expected = (
        run_sql_definition(data_dir, "retail_cleaned")
        .project(", ".join(FACT_COLUMNS[2:]))
        .fetchall()
    )
    assert_same_rows(
        collect_rows(
            queries.stream_deliveries_to_fact(spark, sample_dir), *FACT_COLUMNS[2:]
        ),
        expected,
    )
