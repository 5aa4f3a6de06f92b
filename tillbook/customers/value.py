"""Customer RFM (recency, frequency, monetary) scoring and cohort retention."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import start_of_day, month_start
from tillbook.functions.money import comparable
from tillbook.operators.grouping import aggregate_by
from tillbook.operators.ordered import group_total, with_window_measures, sum_before
from tillbook.operators.staging import stage

MAX_RFM_SCORE = 5


def compute_rfm_metrics(fact: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's days since last sale, sale count and revenue from the sales before ``as_of``."""
    return aggregate_by(
        fact.where(F.col("transaction_date") < start_of_day(as_of)),
        ["customer_id"],
        recency_days=F.datediff(F.lit(as_of), F.max("transaction_date")),
        frequency=F.count("*"),
        monetary=F.sum("revenue"),
    )


def customer_rfm(fact: DataFrame, as_of: date) -> DataFrame:
    """Add a quintile score from 1 to 5 for each metric of :func:`compute_rfm_metrics`.

    The quintile is based on the share of customers with a strictly worse value, so ties get the same score.
    Customers are scored against precomputed thresholds, which avoids sorting or joining the customer rows.
    """
    customers = stage(compute_rfm_metrics(fact, as_of))
    metrics = {
        "recency_score": -F.col("recency_days").cast("double"),
        "frequency_score": F.col("frequency").cast("double"),
        "monetary_score": comparable(F.col("monetary")),
    }
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, score, threshold in sorted(
        _compute_score_thresholds(customers, metrics).collect()
    ):
        scores[name] = F.when(metrics[name] >= threshold, score).otherwise(scores[name])
    return customers.withColumns(scores)


def _compute_score_thresholds(
    customers: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    """Return the minimum metric value for each score, with at most ``MAX_RFM_SCORE`` rows per metric."""
    histogram = (
        customers.select(*(metric.alias(name) for name, metric in metrics.items()))
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    ranked = with_window_measures(
        histogram,
        ["measure"],
        ["merit"],
        worse=sum_before("count"),
        everyone=group_total("count"),
    )
    score = F.expr(f"1 + ({MAX_RFM_SCORE} * worse) div everyone").cast("int")
    return ranked.groupBy("measure", score.alias("score")).agg(F.min("merit"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-purchase month cohort.

    Sales are pre-aggregated by customer and month, so the number of months bounds every window partition, even
    for a skewed key such as the walk-in account.
    """
    sales_with_month = fact.withColumn(
        "month_start", month_start(F.col("transaction_date"))
    )
    active_customers = F.col("active_customers")
    return (
        aggregate_by(
            sales_with_month, ["customer_id", "month_start"], revenue=F.sum("revenue")
        )
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (_month_index("month_start") - _month_index("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_size",
            F.first(active_customers).over(
                Window.partitionBy("cohort_month").orderBy("months_since")
            ),
        )
        .withColumn("retention", active_customers / F.col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            active_customers,
            "cohort_size",
            "retention",
            "revenue",
        )
    )


def _month_index(date_column: str) -> Column:
    return F.year(date_column) * 12 + F.month(date_column)
