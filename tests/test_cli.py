"""Tests that CLI commands persist their tables to the requested location. All inputs are synthetic."""

import pytest

from tests.support.tables import make_product, sale, write_data_dir
from tests.support.workbooks import make_sales_sheet, workbook
from tillbook.cli import main
from tillbook.storage.table_store import TableStore
from tillbook.streaming.ingest import read_distinct_sales


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Create a data directory with the same sale in both feeds, one product, one workbook and one CSV file."""
    return write_data_dir(
        tmp_path_factory.mktemp("one-sale"),
        retail_data1=[sale()],
        retail_data2=[sale()],
        product_details=[make_product()],
        workbooks=[{"content": workbook(retail_data1=make_sales_sheet([sale()]))}],
        feed_files=[{"content": "city,price\nPune,1\ncut off"}],
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("rejects --data {data} --quarantine {output}", "rejected_rows"),
        (
            "load-csv --input {data}/feed_files.parquet --output {output}/feed --quarantine {output}",
            "csv_quarantine",
        ),
        ("merge-products --data {data} --output {output}", "products"),
        (
            "stream-workbooks --input {data}/workbooks.parquet --output {output}",
            "raw_sales",
        ),
        ("stream-fact --data {data} --output {output}", "top_customers"),
        ("stream-matches --data {data} --output {output}", "cross_feed_matches"),
    ],
)
def test_command_writes_output_table(spark, data_dir, tmp_path, command, table):
    main([arg.format(data=data_dir, output=tmp_path) for arg in command.split()])
    assert TableStore(spark, str(tmp_path)).read(table).count() == 1


def test_streaming_commands_read_selected_feeds(spark, data_dir, tmp_path):
    faults_dir = str(tmp_path / "faults")
    distinct_dir = str(tmp_path / "distinct")
    main(
        [
            "stream-faults",
            "--data",
            data_dir,
            "--output",
            faults_dir,
            "--feeds",
            "retail_data2",
        ]
    )
    main(["stream-distinct", "--data", data_dir, "--output", distinct_dir])
    assert [
        row.source
        for row in TableStore(spark, faults_dir).read("feed_faults").collect()
    ] == ["retail_data2"] * 7
    assert read_distinct_sales(spark, distinct_dir).count() == 1


def test_refresh_monthly_prints_changed_months(
    spark, data_dir, empty_dir, tmp_path, capsys
):
    main(["refresh-monthly", "--data", empty_dir, "--output", str(tmp_path)])
    main(
        [
            "refresh-monthly",
            "--data",
            data_dir,
            "--output",
            str(tmp_path),
            "--since",
            "2024-01-16",
        ]
    )
    assert "|2024|1|NULL|100.0|0|1|new|" in capsys.readouterr().out.replace(" ", "")
