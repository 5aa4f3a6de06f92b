"""Streaming queries over a data folder. Each processes available input into a scratch folder and returns its table."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.staging import create_scratch_folder
from tillbook.plans.fact_ledger import read_current_fact
from tillbook.schema import DERIVED_COLUMNS, FACT_COLUMNS, FEED_NAMES, SALE_COLUMNS
from tillbook.sources.tables import (
    CSV_ARCHIVE,
    WORKBOOK_ARCHIVE,
    read_master,
    table_path,
)
from tillbook.storage.table_store import TableStore
from tillbook.streaming import ingest, live_fact, monitors
from tillbook.streaming.sources import stream_deliveries, stream_sales


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each workbook into the raw table as it arrives, exactly once."""
    folder = create_scratch_folder(spark, "stream")
    deliveries = stream_deliveries(
        spark, table_path(data_dir, WORKBOOK_ARCHIVE), "xlsx"
    )
    ingest.ingest_workbooks(deliveries, folder).awaitTermination()
    return TableStore(spark, folder).read(ingest.RAW_SALES_TABLE)


def stream_dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw sales, regardless of how often or how late they arrive."""
    folder = create_scratch_folder(spark, "stream")
    ingest.start_sales_deduplication(
        _stream_all_feeds(spark, data_dir), folder
    ).awaitTermination()
    return ingest.read_distinct_sales(spark, folder)


def stream_cleaned_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the cleaned, masked fact table."""
    return read_current_fact(_build_live_fact_store(spark, data_dir)).select(
        *FACT_COLUMNS
    )


def stream_deliveries_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming CSV files into the cleaned, masked fact table, preserving their till codes."""
    folder = create_scratch_folder(spark, "stream")
    deliveries = stream_deliveries(spark, table_path(data_dir, CSV_ARCHIVE), "csv")
    live_fact.maintain_fact_from_csv(
        deliveries, read_master(spark, data_dir), folder, ["till_code"]
    ).awaitTermination()
    fact_df = read_current_fact(TableStore(spark, folder))
    return fact_df.selectExpr(
        "file_id", "row_no AS record_no", *SALE_COLUMNS, *DERIVED_COLUMNS, "till_code"
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain revenue per sale day and category, correcting past days for late rows and reversals."""
    return _build_live_fact_store(spark, data_dir, live_fact.DAILY_REVENUE).read(
        live_fact.DAILY_REVENUE.table
    )


def stream_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top twenty customers by revenue as sales and reversals arrive."""
    return _build_live_fact_store(spark, data_dir, live_fact.LEADING_CUSTOMERS).read(
        live_fact.LEADING_CUSTOMERS.table
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures in each source system's raw rows over a sliding seven-day window of load dates."""
    folder = create_scratch_folder(spark, "stream")
    monitors.monitor_quality(
        _stream_all_feeds(spark, data_dir), folder
    ).awaitTermination()
    return TableStore(spark, folder).read(monitors.MONITOR_TABLE)


def stream_cross_feed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sale lines that both source systems report within a week, and flag conflicting statuses."""
    folder = create_scratch_folder(spark, "stream")
    monitors.match_across_feeds(
        _stream_all_feeds(spark, data_dir), *FEED_NAMES, folder
    ).awaitTermination()
    return TableStore(spark, folder).read(monitors.MATCHES_TABLE)


def _stream_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_sales(
        spark, {name: table_path(data_dir, name) for name in FEED_NAMES}
    )


def _build_live_fact_store(
    spark: SparkSession, data_dir: str, *views: live_fact.LiveView
) -> TableStore:
    folder = create_scratch_folder(spark, "stream")
    sales_df = _stream_all_feeds(spark, data_dir)
    master_df = read_master(spark, data_dir)
    live_fact.maintain_fact(
        sales_df, master_df, folder, views, views_only=bool(views)
    ).awaitTermination()
    return TableStore(spark, folder)
