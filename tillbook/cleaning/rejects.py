"""Quarantine raw rows excluded from the fact table, with reject reasons so they can be corrected at the source."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.cleaning.dedup import dedup_priority
from tillbook.cleaning.fact import (
    DEFAULT_OPTIONS,
    CleaningOptions,
    get_reject_reason,
    is_valid,
    repair_sales,
)
from tillbook.cleaning.master import join_product_master, product_lookup
from tillbook.cleaning.steps import mask_contacts, normalize_dates
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import first_per_group
from tillbook.operators.skew import estimate_key_counts, find_hot_keys
from tillbook.operators.staging import scratch_scope, stage
from tillbook.schema import SALE_KEY, quoted
from tillbook.sources.feeds import RawInputs, get_data_columns, get_source_order_columns
from tillbook.storage.table_store import TableStore

QUARANTINE_TABLE = "rejected_rows"


def quarantine(
    inputs: RawInputs, output_dir: str, options: CleaningOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Mask contact details in the rejected rows, overwrite the quarantine table in ``output_dir`` and return it."""
    with scratch_scope(), TableStore(
        inputs.sales.sparkSession, output_dir
    ).update() as update:
        return update.replace(
            QUARANTINE_TABLE, mask_contacts(rejected_rows(inputs, options))
        )


def rejected_rows(
    inputs: RawInputs, options: CleaningOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return every raw row excluded from the fact table, with its ``reason``. Contact details are not masked.

    For duplicates, ``kept_source`` and ``kept_row_no`` identify the surviving record.
    """
    candidates = stage(_find_reject_candidates(inputs.sales, options))
    deduplicated = candidates.where("NOT _is_duplicate").select("_raw.*", "_raw")
    repaired = repair_sales(
        join_product_master(deduplicated, product_lookup(inputs.master)), options
    )
    invalid = repaired.where(~is_valid()).select(
        "_raw.*", get_reject_reason().alias("reason")
    )
    return _classify_duplicates(candidates).unionByName(
        invalid, allowMissingColumns=True
    )


def _find_reject_candidates(sales: DataFrame, options: CleaningOptions) -> DataFrame:
    """Return the ``_raw`` rows that have a duplicate sale key or fail validation before repair from the master.

    Most rows meet neither condition, so downstream steps process only a fraction of the feeds.
    """
    record_id = F.struct("source", *get_source_order_columns(sales))
    return (
        _attach_surviving_record(sales, record_id, options)
        .withColumn("_raw", F.struct(*map(quoted, sales.columns)))
        .transform(normalize_dates, options.date_layouts, options.free_form_dates)
        .where(F.col("_kept").isNotNull() | ~is_valid())
        .select(
            "_raw",
            "_kept",
            F.coalesce(F.col("_kept") != record_id, F.lit(False)).alias(
                "_is_duplicate"
            ),
        )
    )


def _attach_surviving_record(
    sales: DataFrame, record_id: Column, options: CleaningOptions
) -> DataFrame:
    """Add the surviving record's ID as ``_kept`` to each row with a duplicate sale key.

    Uses a single window, or a skew-aware join if sampling finds a hot key with too many records for one task.
    """
    order_columns = get_source_order_columns(sales)
    sale_key = F.struct(*SALE_KEY).alias("_sale")
    record_count = F.count("*")
    surviving_id = F.max_by(record_id, dedup_priority(sales, options.success_first))
    if find_hot_keys(
        estimate_key_counts(sales.select(F.xxhash64(*SALE_KEY).alias("sale")))
    ).isEmpty():
        sale_window = Window.partitionBy(*SALE_KEY)
        return sales.withColumn(
            "_kept",
            F.when(record_count.over(sale_window) > 1, surviving_id.over(sale_window)),
        )
    key_summary = sales.groupBy(*SALE_KEY).agg(
        record_count.alias("count"), surviving_id.alias("_kept")
    )
    duplicate_keys = stage(
        key_summary.where(F.col("count") > 1).select(sale_key, "count", "_kept")
    )
    return lookup_join(
        sales.select("*", sale_key),
        duplicate_keys.drop("count"),
        ["_sale"],
        spread_by=order_columns,
        key_counts=duplicate_keys.drop("_kept"),
    )


def _classify_duplicates(candidates: DataFrame) -> DataFrame:
    """Classify the records dropped by deduplication.

    Among identical records, the first occurrence is a key duplicate and the rest are exact duplicates.
    """
    duplicate_rows = candidates.where(F.col("_kept").isNotNull()).select("_raw.*")
    order_columns = get_source_order_columns(duplicate_rows)
    first_occurrences = first_per_group(
        duplicate_rows, get_data_columns(duplicate_rows), order_columns
    ).select(*order_columns, F.lit(True).alias("_is_first"))
    record_id_columns = [
        "source",
        *(column for column in order_columns if column != "feed_no"),
    ]
    return (
        candidates.where("_is_duplicate")
        .select("_raw.*", "_kept")
        .join(first_occurrences, order_columns, "left")
        .select(
            *map(quoted, duplicate_rows.columns),
            F.when(F.col("_is_first"), "key_duplicate")
            .otherwise("exact_duplicate")
            .alias("reason"),
            *(
                F.col("_kept")[column].alias(f"kept_{column}")
                for column in record_id_columns
            ),
        )
    )
