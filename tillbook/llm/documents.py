"""Column expressions and joins for document tables, whose text is too expensive to shuffle more than once."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import BATCH_BYTES
from tillbook.operators.joins import broadcast_threshold
from tillbook.operators.staging import stage

# A key table with this many rows takes about 32 MB as a broadcast hash table.
MAX_BROADCAST_KEYS = 500_000
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to a few megabytes, unless a size is already configured.

    Each batch is copied several times across the JVM and the worker, and all of those copies are off-heap.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, treating null as empty. Binary values reach Python even if not valid UTF-8."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a composite key of ``doc_id`` and a text hash, to identify documents even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def doc_id_sort_key() -> Column:
    """Build a sort key that orders by ``doc_id`` with nulls last, breaking ties by ``row_no``."""
    return F.struct(F.isnull("doc_id").alias("anonymous"), "doc_id", "row_no")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add struct fields as top-level columns, replacing any existing columns with the same names."""
    return df.withColumns({name: struct[name] for name in field_names})


def join_key_table(
    wide_df: DataFrame, keys_df: DataFrame, on: str, how: str
) -> DataFrame:
    """Join wide rows to a materialised table of short, distinct keys.

    The key table is counted and broadcast if small enough. Otherwise a shuffle hash join avoids sorting the wide rows,
    and adaptive query execution splits any partition skewed by duplicate rows.
    """
    can_broadcast = (
        broadcast_threshold(keys_df.sparkSession) >= 0
        and keys_df.count() <= MAX_BROADCAST_KEYS
    )
    return wide_df.join(
        keys_df.hint("broadcast" if can_broadcast else "shuffle_hash"), on, how
    )


def filter_retained_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` retained by deduplication, with all their columns.

    :param dedup_results: ``document_key`` and ``kept`` for every row. At most one row per key is kept.
    """
    keys_with_drops = stage(
        dedup_results.groupBy("document_key")
        .agg(F.bool_and("kept").alias("all_kept"), F.bool_or("kept").alias("one_kept"))
        .where("NOT all_kept")
    )
    keyed_docs = docs.select(
        F.struct("*").alias("document"), document_key().alias("document_key")
    )
    retained_docs = join_key_table(
        keyed_docs, keys_with_drops, "document_key", "left_anti"
    )
    keys_to_dedup = keys_with_drops.where("one_kept")
    if not keys_to_dedup.isEmpty():
        duplicate_docs = join_key_table(
            keyed_docs, keys_to_dedup, "document_key", "left_semi"
        )
        retained_docs = retained_docs.unionByName(
            duplicate_docs.dropDuplicates(["document_key"])
        )
    return retained_docs.select("document.*")
