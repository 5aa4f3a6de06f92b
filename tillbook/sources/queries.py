"""Ingestion and schema validation of the archived source files in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.staging import create_scratch_folder, stage
from tillbook.schema import FEED_NAMES, MASTER_NAME, PRODUCT_COLUMNS, SALE_COLUMNS
from tillbook.sources import csv_feeds, layout, workbooks
from tillbook.sources.tables import read_csv_files, read_workbooks
from tillbook.storage.table_store import TableStore


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all transaction sheets into one DataFrame of raw strings, reporting files and sheets that fail."""
    return workbooks.raw_sales(_load_workbook_chunks(spark, data_dir, FEED_NAMES))


def ingest_workbook_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all product sheets into a typed product master, reporting workbooks without a usable product sheet."""
    master = workbooks.extract_product_master(
        _load_workbook_chunks(spark, data_dir, [MASTER_NAME])
    )
    return master.select(
        "file_id", master["row_no"].cast("int").alias("sheet_row"), *PRODUCT_COLUMNS
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each workbook header to its normalized name, flagging unexpected and duplicate columns."""
    return workbooks.build_header_report(_read_workbook_headers(spark, data_dir))


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema validation status of each expected sheet in each workbook and log any mismatches."""
    report = stage(
        workbooks.build_schema_report(_read_workbook_headers(spark, data_dir))
    )
    layout.log_schema_mismatches(report)
    return report.drop("file_name")


def ingest_csv_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV deliveries into one typed feed, quarantining malformed records and rejected files."""
    sales = csv_feeds.ingest_csv(
        read_csv_files(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )
    return sales.select("file_id", *SALE_COLUMNS)


def csv_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records and files that CSV ingestion rejects, with reasons, so the senders can correct them."""
    return csv_feeds.csv_rejects(read_csv_files(spark, data_dir)).drop("record")


def _load_workbook_chunks(
    spark: SparkSession, data_dir: str, sheets: Sequence[str]
) -> DataFrame:
    report_store = TableStore(spark, create_scratch_folder(spark, "reports"))
    return workbooks.load_workbooks(
        read_workbooks(spark, data_dir), report_store.replace, sheets
    )


def _read_workbook_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.decode_workbooks(read_workbooks(spark, data_dir), with_rows=())
