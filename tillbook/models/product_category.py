"""Category prediction from product names, for sales that neither an alias nor the product master resolves.

The model is naive Bayes over the words of a name. Its parameters are plain counts, so they stay in a distributed
table, and subtracting a name's own counts gives a leave-one-out prediction for every name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.labels import CATEGORIES, standardize_category
from tillbook.functions.text import strip_and_lower, plain_name
from tillbook.operators.joins import lookup_join
from tillbook.operators.staging import stage

# Smoothing pseudo-count per word, split across the categories in proportion to their size.
SMOOTHING = 1.0


def predict_product_category(sales: DataFrame) -> DataFrame:
    """Return each distinct normalised product name with its most frequent ``known_category`` and its ``predicted_category``."""
    product_names = stage(_known_categories(sales))
    category_counts = product_names.agg(
        *(
            F.count_if(_has_known_category(category)).alias(category)
            for category in CATEGORIES
        )
    ).first()
    words = product_names.withColumn(
        "word",
        F.explode(F.array_distinct(F.split(plain_name(F.col("product_name")), " "))),
    )
    word_counts = words.groupBy("word").agg(
        *(
            F.count_if(_has_known_category(category)).alias(category)
            for category in CATEGORIES
        )
    )

    def leave_one_out(count: Column, category: str) -> Column:
        return count - _has_known_category(category).cast("int")

    leave_one_out_total = sum(category_counts) - F.col(
        "known_category"
    ).isNotNull().cast("int")

    def prior(category: str) -> Column:
        return F.try_divide(
            leave_one_out(F.lit(category_counts[category]), category),
            leave_one_out_total,
        )

    def log_posterior(category: str) -> Column:
        """Return the unnormalised log posterior, or null for a category that no other name has."""
        likelihood = (
            F.try_divide(leave_one_out(F.col(category), category), prior(category))
            + SMOOTHING
        )
        return F.round(F.log(prior(category)) + F.sum(F.log(likelihood)), 9)

    return (
        lookup_join(
            words, stage(word_counts), ["word"], "inner", spread_by=["product_name"]
        )
        .groupBy("product_name", "known_category")
        .agg(*(log_posterior(category).alias(category) for category in CATEGORIES))
        .select(
            "product_name",
            "known_category",
            _argmax_category().alias("predicted_category"),
        )
    )


def _known_categories(sales: DataFrame) -> DataFrame:
    labelled = sales.select(
        strip_and_lower(F.col("product_name")).alias("product_name"),
        standardize_category(F.col("category")).alias("category"),
    )
    return (
        labelled.where(F.col("product_name") != "")
        .groupBy("product_name")
        .agg(
            *(
                F.sum(F.when(F.col("category") == category, 1)).alias(category)
                for category in CATEGORIES
            )
        )
        .select("product_name", _argmax_category().alias("known_category"))
    )


def _has_known_category(category: str) -> Column:
    return F.col("known_category").eqNullSafe(category)


def _argmax_category() -> Column:
    """Return the category whose column is greatest, breaking ties alphabetically, or null if all are null."""
    max_value = F.greatest(*CATEGORIES)
    return F.coalesce(
        *(
            F.when(F.col(category) == max_value, category)
            for category in sorted(CATEGORIES)
        )
    )
