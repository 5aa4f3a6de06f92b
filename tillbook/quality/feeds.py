"""Raw feed profiling. Each profile pre-aggregates rows into value counts, so skewed values are cheap to process."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.cleaning.steps import normalize_dates
from tillbook.functions.dates import month_start
from tillbook.functions.money import sum_or_zero
from tillbook.functions.privacy import mask_email
from tillbook.functions.text import strip
from tillbook.schema import SALE_COLUMNS

LATE_AFTER_DAYS = 7


def _count_rows_where(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("count")))


def profile_feeds(sales: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Compute row, null, blank, padded and exact distinct counts and the max string length per source and column."""
    dtypes = dict(sales.dtypes)
    string_columns = [name for name in SALE_COLUMNS if dtypes[name] == "string"]
    # Adding 0 normalizes -0.0 to 0.0: they are equal, but would be cast to different strings.
    string_casts = {
        name: (F.col(name) + 0).cast("string")
        for name in SALE_COLUMNS
        if name not in string_columns
    }
    value_counts = (
        sales.withColumns(string_casts)
        .unpivot("source", list(SALE_COLUMNS), "column_name", "value")
        .groupBy("source", "column_name", "value")
        .count()
    )
    # A count of 0 for every column keeps an empty feed in the profile.
    zero_counts = (
        sales.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(sources))).alias("source"))
        .select(
            "source",
            F.explode(F.lit(list(SALE_COLUMNS))).alias("column_name"),
            F.lit(0).alias("count"),
        )
    )
    string_value = F.when(F.col("column_name").isin(string_columns), F.col("value"))
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .withColumn("stripped", strip(F.col("value")))
        .groupBy("source", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            _count_rows_where(F.col("value").isNull()).alias("null_count"),
            _count_rows_where(F.col("stripped") == "").alias("blank_count"),
            _count_rows_where(
                (F.col("stripped") != "") & (F.col("stripped") != F.col("value"))
            ).alias("padded_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.length(string_value)).alias("max_length"),
        )
    )


def load_lateness(
    sales: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize the lag in days between sale and load, per source and load month.

    Exact percentiles are computed from a histogram of whole days, whose size is bounded by the range of valid dates.
    """
    lag = F.col("lag")
    histogram = (
        normalize_dates(sales)
        .groupBy(
            "source",
            month_start(F.col("loaded_at")).alias("load_month"),
            F.datediff("loaded_at", "transaction_date").alias("lag"),
        )
        .count()
    )
    month_window = Window.partitionBy("source", "load_month")
    valid_lag_count = F.sum(F.when(lag >= 0, F.col("count")))

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("at_or_below") * 100 >= F.col("measured") * percent, lag)
        )

    return (
        histogram.withColumns(
            {
                "at_or_below": valid_lag_count.over(month_window.orderBy(lag)),
                "measured": valid_lag_count.over(month_window),
            }
        )
        .groupBy("source", "load_month")
        .agg(
            F.sum("count").alias("row_count"),
            _count_rows_where(lag.isNull()).alias("undated_rows"),
            _count_rows_where(lag < 0).alias("future_rows"),
            _count_rows_where(lag > late_after_days).alias("late_rows"),
            percentile(50).alias("median_lag"),
            percentile(99).alias("p99_lag"),
        )
    )


def find_email_mask_collisions(sales: DataFrame) -> DataFrame:
    """Return masked emails shared by more than one raw address. Raw addresses are not returned."""
    email_counts = (
        sales.where(F.col("email").contains("@"))
        .groupBy("email", "customer_id")
        .count()
    )
    return (
        email_counts.groupBy(mask_email(F.col("email")).alias("masked_email"))
        .agg(
            F.count_distinct("email").alias("addresses"),
            F.sum("count").alias("feed_rows"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .where(F.col("addresses") > 1)
    )
