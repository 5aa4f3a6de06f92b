"""Customer and payment queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.cleaning.dedup import dedup_by_status
from tillbook.cleaning.fact import assess_sales, read_fact
from tillbook.customers import identity, payments, value
from tillbook.sources.tables import read_inputs, read_sales

REPORTING_DAY = date(2025, 7, 1)


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Score each customer by recency, frequency and monetary value (RFM)."""
    return value.customer_rfm(read_fact(spark, data_dir), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for each monthly cohort of new customers."""
    return value.cohort_retention(read_fact(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids linked by a shared email or phone number."""
    return identity.customer_identity_groups(read_sales(spark, data_dir))


def payment_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate per payment method and channel."""
    return payments.payment_failure_rates(dedup_by_status(read_sales(spark, data_dir)))


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match failed payments to the customer's next purchase of the same product within three days."""
    return payments.failed_payment_recovery(assess_sales(read_inputs(spark, data_dir)))
