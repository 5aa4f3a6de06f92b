"""Product analytics queries that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.cleaning.fact import build_fact_with_flags, read_fact
from tillbook.products import baskets, history, prices
from tillbook.sources.tables import read_inputs, read_master


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's version history from the append-only product master."""
    return history.product_history(read_master(spark, data_dir))


def price_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its point-in-time list price, to measure the error from imputing the current price."""
    inputs = read_inputs(spark, data_dir)
    return history.price_at_sale_time(build_fact_with_flags(inputs), inputs.master)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales whose unit price is an outlier for their product."""
    return prices.price_outliers(read_fact(spark, data_dir))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress quantity sold on discount for each category."""
    return prices.discount_response(read_fact(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in transactions, with confidence and lift."""
    return baskets.products_bought_together(read_fact(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products bought in the same transaction."""
    return baskets.frequent_product_sets(read_fact(spark, data_dir))
