"""Data quality queries that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.cleaning.fact import assess_sales, read_fact
from tillbook.cleaning.master import product_lookup
from tillbook.quality import catalogue, distortions, feeds, reconciliation, spellings
from tillbook.schema import FEED_NAMES
from tillbook.sources.tables import read_inputs, read_master, read_sales


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding, distinct values and lengths for every raw column of each feed."""
    return feeds.profile_feeds(read_sales(spark, data_dir), FEED_NAMES)


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source system's load lag, which indicates when a month's KPIs become stable."""
    return feeds.load_lateness(read_sales(spark, data_dir))


def email_mask_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masked emails shared by more than one raw address."""
    return feeds.find_email_mask_collisions(read_sales(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two source systems by sale key."""
    return reconciliation.reconcile_feeds(read_sales(spark, data_dir), *FEED_NAMES)


def double_counted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate sales that deduplication misses due to differing date formats, with their excess revenue."""
    return reconciliation.find_double_counted_sales(read_fact(spark, data_dir))


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each grouped KPI table against total revenue."""
    return reconciliation.reconcile_kpis(read_fact(spark, data_dir))


def dropped_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped sales and sum their revenue per source and reject reason."""
    return distortions.dropped_revenue(assess_sales(read_inputs(spark, data_dir)))


def swapped_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose load time suggests that a day-first date was parsed into the wrong month."""
    return distortions.find_swapped_dates(read_inputs(spark, data_dir))


def misread_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw discounts that cleaning clips or ignores, with the cleaned and likely intended revenue."""
    return distortions.find_misparsed_discounts(read_inputs(spark, data_dir))


def master_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which products have missing, incomplete or conflicting master records, and which have no sales."""
    return catalogue.master_coverage(
        read_sales(spark, data_dir), read_master(spark, data_dir)
    )


def unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category spellings missing from the alias list, each with a suggested category."""
    return catalogue.find_unmapped_categories(
        read_sales(spark, data_dir), product_lookup(read_master(spark, data_dir))
    )


def match_products_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match product names to the master for sales whose product id is null or not in the master."""
    return catalogue.match_products_by_name(
        read_sales(spark, data_dir), product_lookup(read_master(spark, data_dir))
    )


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspelt cities under their most common spelling."""
    return spellings.city_spelling_groups(read_fact(spark, data_dir))
