"""Approximate aggregates from mergeable sketches, whose size is bounded regardless of data volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.grouping import aggregate_by
from tillbook.storage.table_store import TableStore

SKETCH_TABLE = "customer_sketches"

# 2**14 registers: 16 KB per HyperLogLog sketch at most, and a standard error of 0.8%.
HLL_PRECISION = 14

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# With this many counters, the error of an approximate count is below 0.03% of the row count.
FREQUENT_ITEM_COUNTERS = 10_000
FREQUENT_ITEM_MARGIN = 0.0005


def customer_sketches(fact: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs per city and quarter. IDs may be numbers or strings."""
    customer_sketch = F.hll_sketch_agg("customer_id", HLL_PRECISION)
    return aggregate_by(
        fact,
        ["city", "year", "quarter"],
        sale_rows=F.count("*"),
        customers=customer_sketch,
    )


def store_customer_sketches(fact: DataFrame, folder: str) -> DataFrame:
    """Overwrite the :func:`customer_sketches` table under ``folder`` and return the stored table."""
    return TableStore(fact.sparkSession, folder).replace(
        SKETCH_TABLE, customer_sketches(fact)
    )


def estimate_unique_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per city and quarter, per city, per quarter and overall."""
    base_grain = ["city", "year", "quarter"]
    grouped = sketches.groupingSets(
        [base_grain, ["city"], ["year", "quarter"], []], *base_grain
    )
    level = F.concat_ws(
        "_", *(F.when(F.col(name).isNotNull(), name) for name in ("city", "quarter"))
    )
    return grouped.agg(
        F.sum("sale_rows").alias("sale_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    ).select(F.when(level == "", "all").otherwise(level).alias("level"), "*")


def order_value_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate revenue percentiles per category. Each result is an observed value, not interpolated."""
    values = F.percentile_approx(
        "revenue", [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), values)
    return (
        aggregate_by(fact, ["category"], sale_rows=F.count("*"), values=percentile_map)
        .select("*", F.explode("values").alias("percentile", "approx_value"))
        .select("category", "percentile", "sale_rows", "approx_value")
    )


def frequent_products(fact: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return products with at least ``min_share`` of each year's rows. May include some just below the threshold."""
    if min_share < 2 * FREQUENT_ITEM_MARGIN:
        raise ValueError(
            f"Shares below {2 * FREQUENT_ITEM_MARGIN} are too small for the summary to resolve"
        )
    threshold = min_share - FREQUENT_ITEM_MARGIN
    max_items = int(1 / (threshold - FREQUENT_ITEM_MARGIN / 2))
    top_k = F.expr(f"approx_top_k(product_id, {max_items}, {FREQUENT_ITEM_COUNTERS})")
    return (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("year")
        .agg(F.count("*").alias("year_rows"), top_k.alias("leaders"))
        .select(
            "year", "year_rows", F.inline("leaders").alias("product_id", "approx_rows")
        )
        .where(F.col("approx_rows") >= F.col("year_rows") * threshold)
        .select("year", "product_id", "year_rows", "approx_rows")
    )
