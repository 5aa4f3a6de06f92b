"""Deduplicate records from source systems. Comparisons use raw values and are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.labels import SUCCESSFUL, is_successful
from tillbook.operators.ranking import first_per_group
from tillbook.schema import LINEAGE_COLUMNS, SALE_KEY
from tillbook.sources.feeds import get_data_columns, get_source_order_columns


def dedup_exact(sales: DataFrame) -> DataFrame:
    """Deduplicate on all data columns, keeping the first row and counting its occurrences in ``copies``."""
    order_columns = get_source_order_columns(sales)
    lineage_columns = [
        column
        for column in sales.columns
        if column in LINEAGE_COLUMNS and column not in order_columns
    ]
    return (
        sales.groupBy(*get_data_columns(sales))
        .agg(
            F.min(F.struct(*order_columns, *lineage_columns)).alias("_first"),
            F.count("*").alias("copies"),
        )
        .select("_first.*", *get_data_columns(sales), "copies")
    )


def dedup_sort_order(sales: DataFrame, success_first: bool = False) -> list[Column]:
    """Return sort expressions that rank each sale's surviving record first.

    Raw statuses sort descending by code point with nulls last: ``successful``, then ``failed``, then ``Successful``.
    With ``success_first``, any successful status ranks above all others. Ties are broken by source order.
    """
    return [
        *map(F.desc, _status_priority_keys(success_first)),
        *map(F.asc, get_source_order_columns(sales)),
    ]


def dedup_priority(sales: DataFrame, success_first: bool = False) -> Column:
    """Express :func:`dedup_sort_order` as a struct for aggregations. The surviving record has the maximum value."""
    # Bitwise NOT reverses integer ordering and, unlike negation, cannot overflow.
    return F.struct(
        *_status_priority_keys(success_first),
        *map(F.bitwise_not, get_source_order_columns(sales))
    )


def _status_priority_keys(success_first: bool) -> list[Column]:
    status = F.col("payment_status")
    return [is_successful(status), status] if success_first else [status]


def dedup_by_status(
    sales: DataFrame, success_first: bool = False, key: Sequence[str] = SALE_KEY
) -> DataFrame:
    """Deduplicate on ``key``, keeping the full row ranked first by :func:`dedup_sort_order`.

    Exact duplicates share a key, so this subsumes :func:`dedup_exact` in a single shuffle.
    """
    return first_per_group(sales, key, dedup_sort_order(sales, success_first))


def filter_dedup_candidates(sales: DataFrame) -> DataFrame:
    """Keep records that are successful or could outrank a successful one. No others affect the fact table.

    Uppercase sorts first, so it is the lower bound for every casing of the successful status. The filter is pushed
    down to the scan.
    """
    return sales.where(F.col("payment_status") >= SUCCESSFUL.upper())


def compare_dedup_priorities(sales: DataFrame) -> DataFrame:
    """Deduplicate with success-first priority, flagging paid sales that the default order drops as ``rescued``."""
    record = F.struct("source", "row_no", "payment_status")
    is_recovered = is_successful(F.col("kept.payment_status")) & ~is_successful(
        F.col("default_status")
    )
    return (
        sales.groupBy(*SALE_KEY)
        .agg(
            F.max_by(record, dedup_priority(sales, success_first=True)).alias("kept"),
            F.max("payment_status").alias("default_status"),
        )
        .select(
            "kept.source",
            "kept.row_no",
            "transaction_id",
            "kept.payment_status",
            is_recovered.alias("rescued"),
        )
    )
