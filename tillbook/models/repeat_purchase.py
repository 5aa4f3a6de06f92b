"""Repeat purchase prediction.

The model is trained on the period just before the cutoff: features are computed as of the start of that period,
and the label is whether the customer bought during it. Scoring uses features computed as of the cutoff.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import sum_or_zero
from tillbook.models.logistic import fit_and_score
from tillbook.operators.grouping import aggregate_by
from tillbook.operators.staging import stage

HALF_LIVES_IN_DAYS = (30, 90, 365)
REGULARISATION_STRENGTH = 1.0


def predict_repeat_purchase(
    fact: DataFrame, cutoff: date, months_ahead: int = 3
) -> DataFrame:
    """For each customer known at ``cutoff``, return the ``probability`` of buying within ``months_ahead``, and the outcome."""
    sales = fact.withColumn("sale_day", F.col("transaction_date").cast("date"))
    daily_counts = aggregate_by(sales, ["customer_id", "sale_day"], count=F.count("*"))
    customers = stage(
        daily_counts.groupBy("customer_id").agg(
            _features_and_label_as_of(
                F.add_months(F.lit(cutoff), -months_ahead), F.lit(cutoff)
            ).alias("then"),
            _features_and_label_as_of(
                F.lit(cutoff), F.add_months(F.lit(cutoff), months_ahead)
            ).alias("now"),
        )
    )

    def select_snapshot(snapshot_col: str) -> DataFrame:
        existing_customers = customers.select("customer_id", f"{snapshot_col}.*").where(
            F.col("past_rows") > 0
        )
        return existing_customers.withColumn(
            "features", array_to_vector(F.col("features"))
        )

    train_df = select_snapshot("then").withColumns(
        {"label": F.col("bought_again"), "weight": F.lit(1)}
    )
    return fit_and_score(
        train_df, select_snapshot("now"), "probability", REGULARISATION_STRENGTH
    )


def _features_and_label_as_of(as_of: Column, period_end: Column) -> Column:
    """Aggregate a customer's sale days before ``as_of`` into features, and flag any sale in ``[as_of, period_end)``."""
    sale_day = F.col("sale_day")
    age_days = F.when(sale_day < as_of, F.datediff(as_of, sale_day))
    decayed_counts = (
        F.sum(F.pow(F.lit(0.5), age_days / half_life))
        for half_life in HALF_LIVES_IN_DAYS
    )
    return F.struct(
        sum_or_zero(F.when(sale_day < as_of, F.col("count"))).alias("past_rows"),
        F.bool_or((sale_day >= as_of) & (sale_day < period_end)).alias("bought_again"),
        F.array(
            *map(
                F.log1p,
                (F.min(age_days), F.max(age_days), F.count(age_days), *decayed_counts),
            )
        ).alias("features"),
    )
