"""Streaming ingestion of raw sales: workbook loading and removal of exact duplicates from feeds."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.digest import row_digest
from tillbook.schema import FEED_NAMES, SALE_TYPES, to_ddl, quoted
from tillbook.session import RECOMMENDED_SETTINGS, STATE_STORE_SETTING
from tillbook.sources.feeds import get_data_columns, normalize_extra_columns
from tillbook.sources.workbooks import SHEET_REPORT_TABLE, load_workbooks, raw_sales
from tillbook.storage.table_store import Update
from tillbook.streaming.sinks import create_checkpointed_writer, start_stream_to_store
from tillbook.streaming.sources import LandingSource

RAW_SALES_TABLE = "raw_sales"
_DISTINCT_SALES_FOLDER = "distinct_sales"


def ingest_workbooks(
    deliveries: LandingSource,
    folder: str,
    every: str | None = None,
    extra_columns: Sequence[str] = (),
) -> StreamingQuery:
    """Append each workbook's sales to ``RAW_SALES_TABLE`` and its sheet statuses to ``SHEET_REPORT_TABLE``.

    The report also tracks which files have been ingested, so a redelivered ``file_id`` is skipped.
    """

    def load_batch(update: Update, _batch_id: int, files_df: DataFrame) -> None:
        new_files_df = deliveries.unreported(files_df, update, SHEET_REPORT_TABLE)
        chunks = load_workbooks(new_files_df, update.accumulate, FEED_NAMES)
        update.accumulate(RAW_SALES_TABLE, raw_sales(chunks, extra_columns))

    return start_stream_to_store(deliveries.files, folder, load_batch, every)


def start_sales_deduplication(
    sales: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that deduplicates on the sale columns and any extra columns, however late duplicates arrive.

    State never expires, so it holds only a 32-byte digest per row and no contact details. It is stored on disk in
    RocksDB, unless the session already configures a state store provider.
    """
    pre_deduped_df = _deduplicate_arrow_batches(sales.select(*get_data_columns(sales)))
    conf = sales.sparkSession.conf
    deduped_df = (
        pre_deduped_df.withColumn("_digest", row_digest(pre_deduped_df.schema))
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
    with ExitStack() as stack:
        if conf.get(STATE_STORE_SETTING, None) is None:
            conf.set(STATE_STORE_SETTING, RECOMMENDED_SETTINGS[STATE_STORE_SETTING])
            stack.callback(conf.unset, STATE_STORE_SETTING)
        return create_checkpointed_writer(deduped_df, folder, every).start(
            f"{folder}/{_DISTINCT_SALES_FOLDER}", "parquet"
        )


def read_distinct_sales(
    spark: SparkSession, folder: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the deduplicated sales that :func:`start_sales_deduplication` has committed under ``folder``."""
    column_types = SALE_TYPES | {
        quoted(name): "string" for name in normalize_extra_columns(extra_columns)
    }
    return spark.read.schema(to_ddl(column_types)).parquet(
        f"{folder}/{_DISTINCT_SALES_FOLDER}"
    )


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication has no map-side aggregation, so a heavily duplicated row would skew the shuffle to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
