"""Readers for the raw tables in a data directory, each a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.concurrency import run_concurrently
from tillbook.schema import FEED_NAMES, MASTER_NAME
from tillbook.sources.deliveries import read_deliveries
from tillbook.sources.feeds import RawInputs, combine_feeds, conform_master
from tillbook.storage.files import Location

WORKBOOK_ARCHIVE = "workbooks"
CSV_ARCHIVE = "feed_files"
SLICER_TABLE = "report_slicers"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored. Fails fast with ``FileNotFoundError`` if it is missing."""
    return spark.read.parquet(
        Location(spark, table_path(data_dir, name)).require(f"Table {name}").path
    )


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read several tables, keyed by name. File listing and schema inference run concurrently."""
    return dict(
        zip(names, run_concurrently(spark, partial(read_table, spark, data_dir), names))
    )


def read_sales(
    spark: SparkSession, data_dir: str, feeds: Sequence[str] = FEED_NAMES
) -> DataFrame:
    """Read and union the raw rows of all feeds."""
    return combine_feeds(read_tables(spark, data_dir, feeds))


def read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full product master, including superseded rows."""
    return conform_master(read_table(spark, data_dir, MASTER_NAME))


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived .xlsx deliveries."""
    return read_deliveries(spark, table_path(data_dir, WORKBOOK_ARCHIVE), "xlsx")


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV deliveries."""
    return read_deliveries(spark, table_path(data_dir, CSV_ARCHIVE), "csv")


def read_inputs(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str] = FEED_NAMES,
    text_ids: bool = False,
) -> RawInputs:
    """Read the feeds and the product master as inputs for cleaning."""
    tables = read_tables(spark, data_dir, [*feeds, MASTER_NAME])
    return RawInputs.of(
        {name: tables[name] for name in feeds}, tables[MASTER_NAME], text_ids
    )
