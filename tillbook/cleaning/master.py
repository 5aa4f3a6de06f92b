"""Repair sales records using the product master."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.labels import UNKNOWN_CATEGORY
from tillbook.functions.reuse import built_once
from tillbook.functions.text import title_case
from tillbook.operators.joins import (
    VARIANT_COUNT_COLUMN,
    deduplicate_and_count_with_lookup,
    lookup_join,
    deduplicate_with_lookup,
)
from tillbook.operators.ranking import DedupSpec, first_per_group
from tillbook.schema import PRODUCT_COLUMNS, PRODUCT_ATTRIBUTE_COLUMNS, quoted
from tillbook.sources.feeds import get_source_order_columns

# Audit flag columns added by the repair step.
REPAIR_FLAGS = ("category_unknown", "price_imputed")

_MASTER_LOOKUP_EXPRS = {
    "_listed": "true",
    **{f"_listed_{column}": column for column in PRODUCT_ATTRIBUTE_COLUMNS},
}


def product_lookup(master: DataFrame) -> DataFrame:
    """Return the last master row for each product, preserving null values. Rows with a null ID are ignored."""
    order_columns = get_source_order_columns(master)
    products = master.where(F.col("product_id").isNotNull()).select(
        *PRODUCT_COLUMNS, *order_columns
    )
    return first_per_group(
        products, ["product_id"], [F.desc(column) for column in order_columns]
    )


def join_product_master(
    sales: DataFrame,
    products: DataFrame,
    dedup_spec: DedupSpec | None = None,
    variant_key: Column | None = None,
) -> DataFrame:
    """Join sales to the product master, adding the lookup columns used by :func:`repair_from_master`.

    :param products: one row per product, as returned by :func:`product_lookup`.
    :param dedup_spec: optional deduplication key and sort order. All records of a sale have the same product, so
        deduplication shares its shuffle with the join.
    :param variant_key: optional expression that distinguishes records with the same deduplication key. Its distinct
        count is added to each surviving row as ``VARIANT_COUNT_COLUMN``.
    """
    lookup = products.selectExpr(
        "product_id",
        *(f"{expr} AS {name}" for name, expr in _MASTER_LOOKUP_EXPRS.items()),
    )
    if dedup_spec and variant_key is not None:
        with_counts = deduplicate_and_count_with_lookup(
            sales, dedup_spec, lookup, "product_id", variant_key
        )
        return with_counts.selectExpr(
            *map(quoted, sales.columns), VARIANT_COUNT_COLUMN, *_MASTER_LOOKUP_EXPRS
        )
    if dedup_spec:
        joined = deduplicate_with_lookup(sales, dedup_spec, lookup, "product_id")
    else:
        joined = lookup_join(
            sales, lookup, ["product_id"], spread_by=get_source_order_columns(sales)
        )
    return joined.selectExpr(*map(quoted, sales.columns), *_MASTER_LOOKUP_EXPRS)


def repair_from_master(listed: DataFrame) -> DataFrame:
    """Correct product names, impute prices, backfill categories and add ``REPAIR_FLAGS``.

    The master takes precedence for the product name, and the feed for price and category. Only an ``Unknown``
    category is replaced by the master's value, even if that value is null.

    :param listed: the output of :func:`join_product_master`, with categories already standardized.
    """
    return listed.withColumns(_repair_expressions()).drop(*_MASTER_LOOKUP_EXPRS)


@built_once
def _repair_expressions() -> dict[str, Column]:
    is_unknown = F.col("category") == UNKNOWN_CATEGORY
    return {
        "product_name": F.coalesce(
            "_listed_product_name", title_case(F.col("product_name"))
        ),
        "category": F.when(
            F.col("_listed") & is_unknown, F.col("_listed_category")
        ).otherwise(F.col("category")),
        "price": F.coalesce("price", "_listed_price"),
        "category_unknown": is_unknown,
        "price_imputed": F.col("price").isNull() & F.col("_listed_price").isNotNull(),
    }
