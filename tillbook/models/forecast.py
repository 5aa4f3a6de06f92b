"""Monthly revenue forecasts per category.

A category's monthly revenue is noisy because a few expensive sales dominate it, while the sales count across all
categories (``traffic``) is stable. Seasonality and growth are therefore estimated from traffic, and each category
contributes only its revenue per unit of traffic.

Every historical month is weighted by its age and row count. All estimates are weighted medians, which makes the
forecast robust to spikes and to months that contain only misdated rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.labels import CATEGORIES

# Hyperbolic decay: a month of this age has half the weight of the latest one, and one twice as old has a third.
HALF_LIFE_MONTHS = 24
# Weight of the "no growth" and "no seasonality" priors, as a fraction of a typical month's weight.
PRIOR_WEIGHT = 0.6


def forecast_category_revenue(
    fact: DataFrame,
    first_month: date,
    months_ahead: int = 6,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Return forecast and actual monthly revenue per category from ``first_month`` on, fitted only on earlier sales."""
    series = _monthly_series(fact, first_month, months_ahead, categories)
    month = F.add_months(F.lit(first_month), F.col("offset"))
    forecast = F.col("forecast")
    return (
        series.transform(_with_weight)
        .transform(_with_growth)
        .transform(_with_forecast)
        .where(F.col("offset") >= 0)
        .select(
            "category",
            F.year(month).alias("year"),
            F.month(month).alias("month"),
            F.col("revenue").alias("actual_revenue"),
            F.when((forecast > 0) & (forecast < float("inf")), forecast)
            .otherwise(0.0)
            .alias("forecast_revenue"),
        )
    )


def _with_weight(series: DataFrame) -> DataFrame:
    """Weight past months by age and row count, capped at a typical month's count. Future months get the prior weight."""
    traffic = F.col("traffic")
    age = -F.col("offset") / HALF_LIFE_MONTHS
    weight = F.when(
        traffic.isNotNull(),
        F.least(traffic / _weighted_median(traffic, F.sqrt(traffic)), F.lit(1.0))
        / (1 + age),
    )
    prior_weight = PRIOR_WEIGHT * _weighted_median(F.col("weight"), F.col("weight"))
    return series.withColumn("weight", weight).withColumn(
        "weight", F.coalesce("weight", prior_weight)
    )


def _with_growth(series: DataFrame) -> DataFrame:
    """Add each month's traffic ``growth`` factor relative to offset 0, assuming a constant annual growth rate."""
    previous_year_window = (
        Window.partitionBy("category").orderBy("offset").rangeBetween(-12, -12)
    )
    is_prior = F.col("offset") == 0
    yoy_ratio = F.when(is_prior, 1.0).otherwise(
        F.col("traffic") / F.max("traffic").over(previous_year_window)
    )
    ratio_weight = F.when(is_prior, F.col("weight")).otherwise(
        F.least("weight", F.max("weight").over(previous_year_window))
    )
    annual_growth = _weighted_median(F.col("ratio"), F.col("vote"))
    return series.withColumns({"ratio": yoy_ratio, "vote": ratio_weight}).withColumn(
        "growth", F.pow(annual_growth, F.col("offset") / 12)
    )


def _with_forecast(series: DataFrame) -> DataFrame:
    """Add ``forecast``: the calendar month's median detrended traffic, times growth and revenue per unit of traffic."""
    level = F.try_divide("traffic", "growth")
    weight = F.col("weight")
    with_prior = series.withColumn(
        "level",
        F.coalesce(
            level, F.when(F.col("offset") < 12, _weighted_median(level, weight))
        ),
    )
    expected_traffic = _weighted_median(
        F.col("level"), weight, F.pmod("offset", F.lit(12))
    ) * F.col("growth")
    return with_prior.withColumn(
        "forecast",
        expected_traffic
        * _weighted_median(F.col("revenue") / F.col("traffic"), weight),
    )


def _weighted_median(value: Column, weight: Column, *partition_cols: Column) -> Column:
    """Return the weighted median per category. Spark needs integer weights; rounding up keeps tiny ones non-zero."""
    return F.percentile(value, 0.5, F.ceil(weight * 1e9)).over(
        Window.partitionBy("category", *partition_cols)
    )


def _monthly_series(
    fact: DataFrame, first_month: date, months_ahead: int, categories: Sequence[str]
) -> DataFrame:
    """Aggregate ``revenue`` per category for months with sales and forecast months, plus ``traffic`` for past months."""
    offset = (
        (F.col("year") - first_month.year) * 12 + F.col("month") - first_month.month
    )
    sales = fact.where(F.col("category").isin(*categories) & (offset < months_ahead))
    forecast_months = fact.sparkSession.range(months_ahead, numPartitions=1).select(
        F.col("id").cast("int").alias("offset")
    )
    revenues = (
        F.zeroifnull(F.sum(F.when(F.col("category") == category, F.col("revenue"))))
        for category in categories
    )
    return (
        sales.select("category", offset.alias("offset"), "revenue")
        .unionByName(forecast_months, allowMissingColumns=True)
        .groupBy("offset")
        .agg(F.count("category").alias("rows"), F.array(*revenues).alias("revenues"))
        .select(
            "offset",
            F.when(F.col("offset") < 0, F.col("rows")).alias("traffic"),
            F.explode(F.map_from_arrays(F.lit(list(categories)), "revenues")).alias(
                "category", "revenue"
            ),
        )
    )
