"""Market basket analysis of products bought in the same transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.itemsets import frequent_itemsets
from tillbook.operators.joins import lookup_join
from tillbook.operators.staging import stage

MIN_BASKETS = 3


def basket_lines(fact: DataFrame) -> DataFrame:
    """Return the distinct products of each transaction as a staged table of ``basket`` and ``item``."""
    lines = fact.select(
        F.col("transaction_id").alias("basket"), F.col("product_id").alias("item")
    )
    return stage(lines.dropna().distinct())


def _count_baskets(lines: DataFrame) -> int:
    return lines.select("basket").distinct().count()


def products_bought_together(
    fact: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with confidence in both directions and lift."""
    lines = basket_lines(fact)
    total_baskets = _count_baskets(lines)
    item_counts = lines.groupBy("item").count()
    pairs = frequent_itemsets(lines, min_baskets, max_size=2).select(
        F.col("items")[0].alias("product_a"),
        F.col("items")[1].alias("product_b"),
        "baskets",
    )
    pairs_with_counts = pairs
    for side in "ab":
        join_key = f"product_{side}"
        pairs_with_counts = lookup_join(
            pairs_with_counts,
            item_counts.toDF(join_key, f"baskets_{side}"),
            [join_key],
            spread_by=["product_a", "product_b"],
            key_counts=pairs.groupBy(join_key).count(),
        )
    confidence_a = F.col("baskets") / F.col("baskets_a")
    confidence_b = F.col("baskets") / F.col("baskets_b")
    return pairs_with_counts.select(
        *pairs.columns,
        confidence_a.alias("confidence_a"),
        confidence_b.alias("confidence_b"),
        (confidence_a * total_baskets / F.col("baskets_b")).alias("lift"),
    )


def frequent_product_sets(
    fact: DataFrame,
    max_size: int = 4,
    min_baskets: int = MIN_BASKETS,
    support_denominator: int = 10_000,
) -> DataFrame:
    """Return frequent itemsets of 2 to ``max_size`` products.

    An itemset must occur in at least ``min_baskets`` baskets and have support of at least ``1 / support_denominator``.
    """
    lines = basket_lines(fact)
    total_baskets = _count_baskets(lines)
    min_support_count = max(min_baskets, -(-total_baskets // support_denominator))
    return frequent_itemsets(lines, min_support_count, max_size).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(total_baskets)).alias("support"),
    )
