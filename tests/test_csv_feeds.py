"""Tests for CSV ingestion. All files built here, including the malformed ones, are synthetic."""

import csv
import io
import random

import pytest

from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_rows,
)
from tests.support.deliveries import parse_csv_rows
from tests.support.tables import read_rows, write_data_dir
from tillbook.operators.staging import stage
from tillbook.plans.queries import csv_batch_run
from tillbook.schema import SALE_COLUMNS
from tillbook.sources import csv_feeds
from tillbook.sources.deliveries import read_deliveries
from tillbook.sources.queries import csv_feed_rejects, ingest_csv_feeds
from tillbook.storage.table_store import TableStore


def make_csv_files_df(spark, *contents):
    files = [(n, f"{n}.csv", content) for n, content in enumerate(contents, 1)]
    return spark.createDataFrame(
        files, "file_id bigint, file_name string, content string"
    )


def test_sample_files_match_reference_parser(spark, sample_dir):
    files = read_rows(sample_dir, "feed_files")
    expected = [
        (file["file_id"], *row.values())
        for file in files
        for row in parse_csv_rows(file["content"])
    ]
    assert_same_rows(ingest_csv_feeds(spark, sample_dir).collect(), expected)
    assert {"empty_file", "too_few_fields"} <= {
        reason
        for (reason,) in collect_rows(csv_feed_rejects(spark, sample_dir), "reason")
    }


def test_csv_batch_run_matches_batch_run_on_equivalent_feed(
    spark, sample_dir, tmp_path
):
    files = sorted(
        read_rows(sample_dir, "feed_files"), key=lambda file: file["file_id"]
    )
    rows = [row for file in files for row in parse_csv_rows(file["content"])]
    feed_dir = write_data_dir(
        tmp_path,
        retail_data1=rows,
        product_details=read_rows(sample_dir, "product_details"),
    )
    assert_matches_sql_definition(
        csv_batch_run(spark, sample_dir), feed_dir, "retail_batch_run"
    )


def test_fields_with_special_characters_match_reference_parser(spark):
    rng = random.Random(9)
    tokens = ["a", " ", ",", '"', "\n", "\r\n", "\\", "é", "NA", "7", ".0", " ", "﻿"]
    contents = []
    for line_terminator in ("\n", "\r\n"):
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
            buffer = io.StringIO()
            writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
            writer.writerow([" City", "extra", "Customer ID", "email"])
            for _ in range(200):
                num_fields = rng.choice([0, 1, 3, 4, 4, 4, 4, 5])
                writer.writerow(
                    [
                        "".join(rng.choices(tokens, k=rng.randrange(4)))
                        for _ in range(num_fields)
                    ]
                )
            contents.append(buffer.getvalue())
    expected = [
        (n, *row.values())
        for n, content in enumerate(contents, 1)
        for row in parse_csv_rows(content)
    ]
    assert_same_rows(
        collect_rows(
            csv_feeds.csv_sales(make_csv_files_df(spark, *contents)),
            "file_id",
            *SALE_COLUMNS,
        ),
        expected,
    )


def test_every_record_is_either_loaded_or_rejected(spark):
    files_df = make_csv_files_df(
        spark,
        '﻿\r\ncity,price\r\n\r\n5" disk,1\r\nshort\r\na,2,long\r\n,\r\n"open,3\r\nswallowed,4\r\n',
        "",
        "city,price\n",
        "City,city\na,b\n",
        '"city,price\na,1\n',
        'price,,city,\n2,,"last",',
    )
    loaded_rows = collect_rows(
        csv_feeds.csv_sales(files_df), "file_id", "row_no", "city", "price"
    )
    assert sorted(loaded_rows) == [
        (1, 1, '5" disk', 1.0),
        (1, 4, None, None),
        (6, 1, "last", 2.0),
    ]
    assert sorted(collect_rows(csv_feeds.csv_rejects(files_df).drop("file_name"))) == [
        (1, 2, "too_few_fields", "short"),
        (1, 3, "too_many_fields", "a,2,long"),
        (1, 5, "unclosed_quote", '"open,3\r\nswallowed,4\r\n'),
        (2, 0, "empty_file", ""),
        (4, 0, "colliding_columns", "City,city"),
        (5, 0, "unclosed_quote", '"city,price\na,1\n'),
    ]


def test_long_field_is_not_truncated(spark):
    name = 'say "hi",\r\n' * 100_000
    content = 'product_name,city\n"' + name.replace('"', '""') + '",Pune\n'
    assert collect_rows(
        csv_feeds.csv_sales(make_csv_files_df(spark, content)), "product_name", "city"
    ) == [(name, "Pune")]


def test_directory_ingestion_logs_warnings_and_quarantines_rejects(
    spark, tmp_path, caplog
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        "﻿City,Quantity\nSão Paulo,2\nbroken\n", encoding="utf-8"
    )
    sales_df = csv_feeds.ingest_csv(
        read_deliveries(spark, str(landing_dir), "csv"), str(tmp_path / "quarantine")
    )
    assert collect_rows(sales_df, "city", "quantity", "price") == [
        ("São Paulo", 2.0, None)
    ]
    quarantined_df = TableStore(spark, str(tmp_path / "quarantine")).read(
        csv_feeds.QUARANTINE_TABLE
    )
    assert collect_rows(quarantined_df) == [
        (1, f"file:{landing_dir}/a.csv", 2, "too_few_fields", "broken")
    ]
    assert "missing_columns category," in caplog.text and "a.csv" in caplog.text


@pytest.mark.parametrize("part_bytes", [1, 60])
def test_split_read_of_large_file_matches_whole_file_read(
    spark, configure, tmp_path, part_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng, buffer = random.Random(3), io.StringIO()
    tokens = ["a", ",", '"', "\n", "\r\n", "\n\n", "é"]
    records = [
        ["".join(rng.choices(tokens, k=3)) for _ in range(rng.choice([0, 1, 2, 2, 2]))]
        for _ in range(500)
    ]
    csv.writer(buffer).writerows([["City", "email\n"], *records])
    (tmp_path / "large +%.csv").write_text(
        f'\ufeff\r\n\n{buffer.getvalue()}5" disk,x\n"open\na,b\n', "utf-8", newline=""
    )
    (tmp_path / "small.csv").write_text("city\nGoa")
    whole_df, split_df = (
        stage(read_deliveries(spark, str(tmp_path), "csv", size))
        for size in (1 << 20, part_bytes)
    )
    assert (
        whole_df.count() == 2
        and max(len(row.content) for row in split_df.collect()) < 1500
    )
    for parse in (csv_feeds.csv_sales, csv_feeds.csv_rejects):
        assert_same_rows(parse(split_df).collect(), parse(whole_df).collect())


def test_named_extra_columns_pass_through(spark, tmp_path):
    files_df = make_csv_files_df(spark, "city,Till Code,other\nGoa,T1,x", "city\nPune")
    sales_df = csv_feeds.ingest_csv(
        files_df, str(tmp_path), extra_columns=["TILL CODE"]
    )
    assert sorted(collect_rows(sales_df, "city", "till_code")) == [
        ("Goa", "T1"),
        ("Pune", None),
    ]
    with pytest.raises(ValueError):
        csv_feeds.ingest_csv(files_df, str(tmp_path), extra_columns=["Revenue"])
