"""Unit price outlier detection and regression of quantity on discount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.grouping import aggregate_by
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import group_total, with_window_measures, sum_before
from tillbook.operators.staging import stage
from tillbook.schema import ROW_ID


def median_prices(fact: DataFrame, min_rows: int = 1) -> DataFrame:
    """Compute the exact median of positive prices for each product with at least ``min_rows`` of them.

    Spark's ``median`` holds all of a group's distinct values in one task. This counts rows per price and locates
    the median with a cumulative count instead, which distributes a high-volume product's prices across tasks.
    """
    price_counts = aggregate_by(
        fact.where(F.col("price") > 0), ["product_id", "price"], count=F.count("*")
    )
    cumulative_counts = with_window_measures(
        price_counts,
        ["product_id"],
        ["price"],
        cheaper=sum_before("count"),
        rows=group_total("count"),
    )

    def get_price_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("cheaper") + F.col("count") >= rank, F.col("price")))

    median_rank = (F.col("rows") + 1) / 2
    median = (
        get_price_at_rank(F.floor(median_rank)) + get_price_at_rank(F.ceil(median_rank))
    ) / 2
    return (
        cumulative_counts.where(F.col("rows") >= min_rows)
        .groupBy("product_id")
        .agg(median.alias("median_price"))
    )


def price_outliers(fact: DataFrame, factor: float = 3, min_rows: int = 5) -> DataFrame:
    """Return sales whose price is non-positive or more than ``factor`` times above or below the product's median."""
    sales = stage(
        fact.where(F.col("product_id").isNotNull()).select(
            *ROW_ID, "product_id", "price", "revenue"
        )
    )
    price = F.col("price")
    median = F.col("median_price")
    flag = (
        F.when(price <= 0, "not_positive")
        .when(price * factor < median, "too_low")
        .when(price > median * factor, "too_high")
    )
    return (
        lookup_join(
            sales,
            stage(median_prices(sales, min_rows)),
            ["product_id"],
            "inner",
            spread_by=ROW_ID,
        )
        .select(*ROW_ID, "product_id", price, median, "revenue", flag.alias("flag"))
        .where(F.col("flag").isNotNull())
    )


def discount_response(fact: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount for each category.

    100% discounts are excluded because most are clipped data entry errors. Constant columns are detected by comparing
    min and max, since the floating-point variance of equal values may not be exactly zero.
    """
    quantity = F.col("quantity")
    discount = F.col("discount")
    discount_varies = F.min(discount) < F.max(discount)
    quantity_varies = F.min(quantity) < F.max(quantity)
    covariance = F.covar_pop(quantity, discount)
    fitted_slope = F.when(
        quantity_varies, F.try_divide(covariance, F.var_pop(discount))
    ).otherwise(0.0)
    slope = F.when(discount_varies, fitted_slope)
    return aggregate_by(
        fact.where(discount < 1),
        ["category"],
        sale_rows=F.count("*"),
        slope=slope,
        intercept=F.avg(quantity) - slope * F.avg(discount),
        r_squared=F.when(
            quantity_varies, slope * F.try_divide(covariance, F.var_pop(quantity))
        ),
    )
