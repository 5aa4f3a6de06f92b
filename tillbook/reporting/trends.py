"""Category trends. Windows run over daily or monthly aggregates, so the date range bounds their partition size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import safe_ratio
from tillbook.operators.grouping import aggregate_by
from tillbook.reporting.kpis import revenue_by

MOVING_AVERAGE_DAYS = 7


def category_growth(fact: DataFrame) -> DataFrame:
    """Compute month-over-month revenue growth per category, or null if the previous calendar month has no sales."""
    prev_month = (
        Window.partitionBy("category")
        .orderBy(F.col("year") * 12 + F.col("month"))
        .rangeBetween(-1, -1)
    )
    revenue = F.col("total_revenue")
    prev_revenue = F.col("prev_revenue")
    return (
        revenue_by(fact, "category", "year", "month")
        .withColumn("prev_revenue", F.first(revenue).over(prev_month))
        .withColumn(
            "growth_pct", safe_ratio(revenue - prev_revenue, prev_revenue) * 100
        )
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Return the transaction count and revenue per day and category."""
    with_day = fact.withColumn("sale_day", F.col("transaction_date").cast("date"))
    return aggregate_by(
        with_day,
        ["sale_day", "category"],
        transactions=F.count("*"),
        revenue=F.sum("revenue"),
    )


def daily_revenue_trend(fact: DataFrame) -> DataFrame:
    """Return revenue, its 7-day moving average and year-to-date total for every day of a category's active months."""
    day = F.col("sale_day")
    day_window = Window.partitionBy("category").orderBy(F.unix_date(day))
    ytd_window = Window.partitionBy("category", F.year(day)).orderBy(day)
    return _fill_missing_days(daily_revenue(fact)).withColumns(
        {
            "avg_7_days": F.sum("revenue").over(
                day_window.rangeBetween(1 - MOVING_AVERAGE_DAYS, 0)
            )
            / MOVING_AVERAGE_DAYS,
            "year_to_date": F.sum("revenue").over(ytd_window),
        }
    )


def _fill_missing_days(daily: DataFrame) -> DataFrame:
    """Zero-fill each month's missing days, using a per-month lookup map (at most 31 entries) to avoid a self-join."""
    entry = F.struct("sale_day", F.struct("transactions", "revenue"))
    months = daily.groupBy(
        "category", month_start(F.col("sale_day")).alias("first_day")
    ).agg(F.map_from_entries(F.collect_list(entry)).alias("sales"))
    date_spine = months.withColumn(
        "sale_day", F.explode(F.sequence("first_day", F.last_day("first_day")))
    )
    day_totals = F.try_element_at("sales", F.col("sale_day"))
    measures = (
        F.zeroifnull(day_totals[name]).alias(name)
        for name in ("transactions", "revenue")
    )
    return date_spine.select("category", "sale_day", *measures)
