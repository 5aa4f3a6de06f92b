"""Product rankings for the product performance dashboard page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import comparable
from tillbook.operators.ordered import (
    count_before,
    group_total,
    with_window_measures,
    sum_before,
)
from tillbook.operators.ranking import top_per_group, top_ranked
from tillbook.reporting.kpis import PRODUCT_KEYS, revenue_sort_order, revenue_by


def top_products(fact: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue, with their ranks."""
    return top_ranked(
        revenue_by(fact, *PRODUCT_KEYS),
        revenue_sort_order(PRODUCT_KEYS),
        n,
        "revenue_rank",
    )


def top_products_by_city_category(fact: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` product IDs by revenue for each city and category."""
    totals = revenue_by(fact, "city", "category", "product_id")
    ranked = top_per_group(
        totals,
        ["city", "category"],
        revenue_sort_order(["product_id"]),
        n,
        "revenue_rank",
    )
    return ranked.select(
        "city", "category", "revenue_rank", "product_id", "total_revenue"
    )


def product_revenue_classes(
    fact: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products."""
    revenue = F.col("total_revenue")
    totals = revenue_by(fact, "product_id").withColumn("place", -comparable(revenue))
    ranked = with_window_measures(
        totals.where(F.col("place") < 0),
        groups=[],
        order=["place", "product_id"],
        products_before=count_before(),
        revenue_before=sum_before("total_revenue"),
        all_revenue=group_total("total_revenue"),
    )
    preceding_share = F.try_divide("revenue_before", "all_revenue")
    return ranked.select(
        "product_id",
        revenue,
        (F.col("products_before") + 1).alias("revenue_rank"),
        F.try_divide(F.col("revenue_before") + revenue, "all_revenue").alias(
            "cumulative_share"
        ),
        F.when(preceding_share < a_share, "A")
        .when(preceding_share < b_share, "B")
        .otherwise("C")
        .alias("revenue_class"),
    )
