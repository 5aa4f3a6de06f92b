"""Entry points that run the models on a data directory. Each cutoff splits the sales into training and test sets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.cleaning.dedup import dedup_by_status
from tillbook.cleaning.fact import read_fact
from tillbook.customers.queries import REPORTING_DAY
from tillbook.customers.value import compute_rfm_metrics
from tillbook.models import (
    forecast,
    payment_failure,
    product_category,
    recommendations,
    repeat_purchase,
    segments,
)
from tillbook.sources.tables import read_sales

YEAR_START = date(2025, 1, 1)
QUARTER_START = date(2025, 4, 1)


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product name from its words, using a leave-one-out model."""
    return product_category.predict_product_category(read_sales(spark, data_dir))


def predict_payment_failure(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_START
) -> DataFrame:
    """Predict the failure probability of each payment attempt from ``cutoff`` on, training on the earlier ones."""
    return payment_failure.predict_payment_failure(
        dedup_by_status(read_sales(spark, data_dir)), cutoff
    )


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_START
) -> DataFrame:
    """Predict each customer's probability of buying again in the next quarter."""
    return repeat_purchase.predict_repeat_purchase(read_fact(spark, data_dir), cutoff)


def forecast_category_revenue(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_START
) -> DataFrame:
    """Forecast six months of revenue per category, alongside the actual revenue."""
    return forecast.forecast_category_revenue(read_fact(spark, data_dir), cutoff)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Cluster customers into five segments by their RFM metrics."""
    return segments.segment_customers(
        compute_rfm_metrics(read_fact(spark, data_dir), as_of)
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_START
) -> DataFrame:
    """Recommend five products that each customer has not bought, based on all customers' purchases."""
    return recommendations.recommend_products(read_fact(spark, data_dir), cutoff)
