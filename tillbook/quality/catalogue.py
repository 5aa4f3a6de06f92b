"""Mismatches between the feeds and the product master, with suggested fixes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.labels import UNKNOWN_CATEGORY, standardize_category
from tillbook.functions.money import sum_or_zero
from tillbook.functions.text import strip_and_lower, plain_name
from tillbook.operators.joins import lookup_join
from tillbook.operators.similarity import edit_distance_join
from tillbook.operators.staging import stage
from tillbook.schema import PRODUCT_COLUMNS, PRODUCT_ATTRIBUTE_COLUMNS
from tillbook.sources.feeds import get_source_order_columns


def master_coverage(sales: DataFrame, master: DataFrame) -> DataFrame:
    """Label each product id in either input as ``unlisted``, ``incomplete``, ``unsold`` or ``ok``, with row counts."""
    has_id = F.col("product_id").isNotNull()
    sales_stats = (
        sales.where(has_id)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("feed_rows"),
            F.count_if(F.col("price").isNull()).alias("unpriced_rows"),
        )
    )
    versions = (
        master.where(has_id)
        .groupBy(*PRODUCT_COLUMNS)
        .agg(
            F.count("*").alias("rows"),
            F.max(F.struct(*get_source_order_columns(master))).alias("last_seen"),
        )
    )
    master_stats = versions.groupBy("product_id").agg(
        F.sum("rows").alias("master_rows"),
        F.count("*").alias("master_versions"),
        F.max_by(
            F.greatest(*map(F.isnull, PRODUCT_ATTRIBUTE_COLUMNS)), "last_seen"
        ).alias("incomplete"),
    )
    status = (
        F.when(F.col("master_rows").isNull(), "unlisted")
        .when(F.col("incomplete"), "incomplete")
        .when(F.col("feed_rows").isNull(), "unsold")
        .otherwise("ok")
    )
    count_columns = ("feed_rows", "unpriced_rows", "master_rows", "master_versions")
    counts = (F.zeroifnull(name).alias(name) for name in count_columns)
    return sales_stats.join(master_stats, "product_id", "full").select(
        "product_id", *counts, status.alias("status")
    )


def find_unmapped_categories(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return category spellings with no alias, each with the most frequent master category among its sales."""
    category = F.col("category")
    row_count = F.col("rows")
    unmapped = (
        sales.where(standardize_category(category) == UNKNOWN_CATEGORY)
        .groupBy(
            F.coalesce(strip_and_lower(category), F.lit("")).alias("spelling"),
            "product_id",
        )
        .agg(F.count("*").alias("rows"))
    )
    joined = lookup_join(
        unmapped,
        products.select("product_id", "category"),
        ["product_id"],
        spread_by=["spelling"],
    )
    category_counts = joined.groupBy("spelling", "category").agg(
        F.sum(row_count).alias("rows")
    )
    most_frequent = F.min(
        F.when(category.isNotNull(), F.struct(-row_count, category, row_count))
    )
    return category_counts.groupBy("spelling").agg(
        F.sum(row_count).alias("feed_rows"),
        sum_or_zero(F.when(category.isNotNull(), row_count)).alias("resolvable_rows"),
        most_frequent["category"].alias("suggested_category"),
        F.coalesce(most_frequent["rows"], F.lit(0)).alias("suggested_rows"),
    )


def match_products_by_name(
    sales: DataFrame, products: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match product names to the master for sales whose product id is null or not in the master.

    Each normalized name gets its closest match within ``max_distance`` edits, if any. Ties are broken by the
    smallest product id.
    """
    normalized_name = plain_name(F.col("product_name")).alias("plain_name")
    sales_counts = (
        sales.where(F.col("product_name").isNotNull())
        .groupBy("product_id", "product_name")
        .count()
    )
    unlisted = lookup_join(
        sales_counts,
        products.select("product_id"),
        ["product_id"],
        "left_anti",
        spread_by=["product_name"],
    )
    unlisted_names = unlisted.groupBy(normalized_name).agg(
        F.sum("count").alias("feed_rows")
    )
    master_names = stage(
        products.groupBy(normalized_name).agg(F.min("product_id").alias("product_id"))
    ).where(F.col("plain_name") != "")
    joined_names = stage(unlisted_names.join(master_names, "plain_name", "left")).where(
        F.col("plain_name") != ""
    )

    unmatched_names = joined_names.where(F.col("product_id").isNull()).select(
        "plain_name"
    )
    candidates = edit_distance_join(
        unmatched_names, master_names.select("plain_name"), max_distance
    )
    best_matches = (
        lookup_join(
            candidates,
            master_names.toDF("target", "product_id"),
            ["target"],
            "inner",
            spread_by=["probe"],
        )
        .groupBy(F.col("probe").alias("plain_name"))
        .agg(F.min(F.struct("distance", "product_id")).alias("nearest"))
    )
    return joined_names.join(best_matches, "plain_name", "left").select(
        "plain_name",
        "feed_rows",
        F.coalesce("product_id", "nearest.product_id").alias("product_id"),
        F.when(F.col("product_id").isNotNull(), 0)
        .otherwise(F.col("nearest.distance"))
        .alias("distance"),
    )
