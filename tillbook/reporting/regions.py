"""City revenue by channel and category for the regional dashboard page."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.headings import normalize_heading
from tillbook.functions.labels import CATEGORIES, UNKNOWN_CATEGORY
from tillbook.functions.money import safe_ratio, sum_or_zero
from tillbook.reporting.kpis import revenue_by


def city_channel(fact: DataFrame) -> DataFrame:
    """Return revenue per city and channel, with each channel's share of the city total."""
    city_revenue = F.sum("total_revenue").over(Window.partitionBy("city"))
    totals = revenue_by(fact, "city", "purchase_location")
    return totals.withColumn(
        "city_share", safe_ratio(F.col("total_revenue"), city_revenue)
    )


def city_category_matrix(
    fact: DataFrame, categories: Sequence[str] = (*CATEGORIES, UNKNOWN_CATEGORY)
) -> DataFrame:
    """Pivot revenue to one row per city, with a column per listed category, one for all others, and a total."""
    category = F.col("category")
    pivot_conditions = {
        f"{normalize_heading(name)}_revenue": category == name for name in categories
    }
    pivot_conditions["other_revenue"] = ~category.isin(*categories)
    return (
        fact.dropna(subset=["city", "category"])
        .groupBy("city")
        .agg(
            *(
                sum_or_zero(F.when(cond, F.col("revenue"))).alias(name)
                for name, cond in pivot_conditions.items()
            )
        )
        .withColumn("total_revenue", reduce(add, map(F.col, pivot_conditions)))
    )
