"""Payment failure rates and failed payment recovery."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cleaning.fact import is_valid
from tillbook.cleaning.steps import standardize_labels
from tillbook.functions.labels import is_successful
from tillbook.operators.ordered import first_after, with_window_measures
from tillbook.schema import ROW_ID
from tillbook.sources.feeds import get_source_order_columns

RECOVERY_WINDOW = timedelta(hours=72)


def payment_failure_rates(attempts: DataFrame) -> DataFrame:
    """Compute attempts, failures and failure rate per payment method and channel. Null keys form their own groups.

    :param attempts: raw rows, one per sale.
    """
    return (
        standardize_labels(attempts)
        .groupBy("payment_method", "purchase_location")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(~is_successful(F.col("payment_status"))).alias("failures"),
        )
        .withColumn("failure_rate", F.col("failures") / F.col("attempts"))
    )


def failed_payment_recovery(
    assessed_sales: DataFrame, recovery_window: timedelta = RECOVERY_WINDOW
) -> DataFrame:
    """Match each failed payment to the customer's next valid purchase of the same product.

    The recovery columns are null if there is no such purchase within ``recovery_window``.

    :param assessed_sales: the result of :func:`tillbook.cleaning.fact.assess_sales`.
    """
    keys = ["customer_id", "product_id"]
    order_columns = get_source_order_columns(assessed_sales)
    is_paid = is_successful(F.col("payment_status"))
    sale = F.when(is_paid, F.struct(*ROW_ID, "transaction_date", "revenue"))
    attempts = (
        assessed_sales.dropna(subset=[*keys, "transaction_date"])
        .where(~is_paid | is_valid())
        .select(
            "source",
            *order_columns,
            *keys,
            "transaction_date",
            is_paid.alias("paid"),
            sale.alias("sale"),
        )
    )
    # Sort failures first on ties, so a sale with the same timestamp still counts as a recovery.
    timeline = with_window_measures(
        attempts,
        keys,
        ["transaction_date", "paid", *order_columns],
        next_sale=first_after("sale"),
    )
    failed_at = F.col("transaction_date")
    next_sale = F.col("next_sale")
    recovery = F.when(
        next_sale["transaction_date"] <= failed_at + F.lit(recovery_window), next_sale
    )
    return timeline.where("NOT paid").select(
        *ROW_ID,
        *keys,
        failed_at.alias("failed_at"),
        recovery["source"].alias("recovered_source"),
        recovery["row_no"].alias("recovered_row_no"),
        recovery["transaction_date"].alias("recovered_at"),
        recovery["revenue"].alias("recovered_revenue"),
    )
