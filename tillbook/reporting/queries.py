"""KPI and dashboard queries that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.cleaning.fact import clean_sales, read_fact
from tillbook.operators.staging import create_scratch_folder
from tillbook.reporting import kpis, rankings, regions, sketches, slicers, trends
from tillbook.schema import ROW_ID
from tillbook.sources.tables import SLICER_TABLE, read_inputs, read_table

_DRILL_THROUGH_COLUMNS = (
    *ROW_ID,
    *kpis.CUSTOMER_KEYS,
    "email",
    "transaction_id",
    "transaction_date",
    "product_id",
    "product_name",
    "city",
    "quantity",
    "revenue",
)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five summary metrics for the KPI cards."""
    return kpis.summary(read_fact(spark, data_dir))


def format_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics formatted for display."""
    return kpis.formatted_summary(read_fact(spark, data_dir))


def kpi_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product category, highest first."""
    return kpis.revenue_by_category(read_fact(spark, data_dir))


def kpi_revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per city, highest first."""
    return kpis.revenue_by_city(read_fact(spark, data_dir))


def kpi_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product id, name and category, highest first."""
    return kpis.revenue_by_product(read_fact(spark, data_dir))


def kpi_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per month, oldest first."""
    return kpis.revenue_monthly(read_fact(spark, data_dir))


def kpi_revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per payment method, highest first."""
    return kpis.revenue_by_payment(read_fact(spark, data_dir))


def kpi_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per sales channel."""
    return kpis.revenue_by_channel(read_fact(spark, data_dir))


def kpi_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and revenue per city and category."""
    return kpis.city_category(read_fact(spark, data_dir))


def kpi_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, revenue, distinct customers and mean discount per quarter."""
    return kpis.quarterly(read_fact(spark, data_dir))


def kpi_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by revenue."""
    return kpis.top_customers(read_fact(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue."""
    return rankings.top_products(read_fact(spark, data_dir))


def top_products_by_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 products by revenue for each city and category."""
    return rankings.top_products_by_city_category(read_fact(spark, data_dir))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign each an ABC class."""
    return rankings.product_revenue_classes(read_fact(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth per category."""
    return trends.category_growth(read_fact(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per category, with a weekly moving average and a year-to-date total."""
    return trends.daily_revenue_trend(read_fact(spark, data_dir))


def city_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per city and channel, with each channel's share of the city total."""
    return regions.city_channel(read_fact(spark, data_dir))


def city_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue with cities as rows and categories as columns."""
    return regions.city_category_matrix(read_fact(spark, data_dir))


def slice_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI cards for each saved slicer."""
    return slicers.slicer_cards(
        read_fact(spark, data_dir), read_table(spark, data_dir, SLICER_TABLE)
    )


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every combination of month, city, category and payment method, including subtotals."""
    return slicers.slicer_cube(read_fact(spark, data_dir))


def drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales of the top 20 customers."""
    inputs = read_inputs(spark, data_dir)
    top_customers = kpis.top_customers(clean_sales(inputs))
    return slicers.drill_through_feeds(
        inputs, top_customers, kpis.CUSTOMER_KEYS
    ).select(*_DRILL_THROUGH_COLUMNS)


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by city and quarter, including subtotals and the total, from stored sketches."""
    stored_sketches = sketches.store_customer_sketches(
        read_fact(spark, data_dir), create_scratch_folder(spark, "sketches")
    )
    return sketches.estimate_unique_customers(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per category."""
    return sketches.order_value_quantiles(read_fact(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's most frequently sold products without keeping a counter for every product."""
    return sketches.frequent_products(read_fact(spark, data_dir))
