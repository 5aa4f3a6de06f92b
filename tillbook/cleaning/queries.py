"""Queries that run the cleaning stages and their audits on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.cleaning import audit, dedup, master, rejects, steps
from tillbook.cleaning.fact import assess_sales, read_fact
from tillbook.functions.free_form_dates import parse_free_form
from tillbook.operators.staging import create_scratch_folder
from tillbook.schema import FACT_COLUMNS, PRODUCT_COLUMNS, ROW_ID, SALE_COLUMNS
from tillbook.sources.tables import read_inputs, read_master, read_sales


def combine_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all feeds into one table with row-level lineage."""
    return read_sales(spark, data_dir).select(*ROW_ID, *SALE_COLUMNS)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates within and across feeds, keeping the first row and its occurrence count."""
    return dedup.dedup_exact(read_sales(spark, data_dir).drop("loaded_at")).select(
        *ROW_ID, *SALE_COLUMNS, "copies"
    )


def dedup_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per sale: the report with the greatest payment status."""
    return dedup.dedup_by_status(read_sales(spark, data_dir)).select(
        *ROW_ID, *SALE_COLUMNS
    )


def dedup_success_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales, prioritizing successful payments, and flag paid sales that the default order drops."""
    return dedup.compare_dedup_priorities(read_sales(spark, data_dir))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's timestamp from a serial date or a supported date format."""
    return steps.normalize_dates(read_sales(spark, data_dir)).select(
        *ROW_ID, "transaction_date"
    )


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates with a free-form fallback and label each row as listed, recovered, missing or unreadable."""
    sales = steps.normalize_dates(read_sales(spark, data_dir), into="listed")
    raw_date = F.col("transaction_date")
    strict_date = F.col("listed")
    parsed_date = F.col("moment")
    parse_status = (
        F.when(strict_date.isNotNull(), "listed")
        .when(parsed_date.isNotNull(), "recovered")
        .when(raw_date.isNull(), "missing")
        .otherwise("unreadable")
    )
    return sales.withColumn(
        "moment", F.coalesce(strict_date, parse_free_form(raw_date))
    ).select(
        *ROW_ID,
        raw_date.alias("raw_date"),
        parsed_date.alias("transaction_date"),
        parse_status.alias("reading")
    )


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each feed row's category, channel, city and payment method."""
    standardized = steps.standardize_labels(read_sales(spark, data_dir))
    return standardized.select(
        *ROW_ID, "category", "purchase_location", "city", "payment_method"
    )


def normalize_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each feed row's discount to a fraction from 0 to 1."""
    return steps.normalize_discounts(read_sales(spark, data_dir)).select(
        *ROW_ID, "discount"
    )


def mask_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each feed row's email address and phone number."""
    return steps.mask_contacts(read_sales(spark, data_dir)).select(
        *ROW_ID, "email", "phone"
    )


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest master record for each product."""
    return master.product_lookup(read_master(spark, data_dir))


def repair_from_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each feed row's product name, category and price using the product master."""
    standardized = steps.standardize_labels(read_sales(spark, data_dir))
    repaired = master.repair_from_master(
        master.join_product_master(standardized, product_lookup(spark, data_dir))
    )
    return repaired.select(*ROW_ID, *PRODUCT_COLUMNS, "price_imputed")


def retail_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, repaired and masked sales fact table, with revenue and calendar fields."""
    return read_fact(spark, data_dir).select(*FACT_COLUMNS)


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning stage loads, drops or repairs."""
    inputs = read_inputs(spark, data_dir)
    return audit.quality_audit(inputs, assess_sales(inputs))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed rows dropped during cleaning and return them with their reject reasons."""
    quarantined = rejects.quarantine(
        read_inputs(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )
    return quarantined.select(
        *ROW_ID, "transaction_id", "reason", "kept_source", "kept_row_no"
    )
