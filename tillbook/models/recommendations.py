"""Product recommendations from association rules, with best-sellers as a fallback.

A customer's candidates are limited to the products associated with their purchases and a few popular ones. This avoids
a cross join with the catalogue, so the cost scales with the purchase history rather than customers times products.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.concurrency import run_jobs_concurrently
from tillbook.functions.dates import start_of_day
from tillbook.operators.itemsets import frequent_itemsets
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import count_before, with_window_measures
from tillbook.operators.ranking import top_per_group
from tillbook.operators.staging import stage
from tillbook.products.baskets import MIN_BASKETS, basket_lines

# Pseudo-count added to the antecedent's basket count when computing a rule's confidence.
# It keeps chance co-occurrences of rarely sold products from outranking well-supported rules.
SHRINKAGE = 20
MIN_CONFIDENCE = 0.05

_PURCHASE_KEY = ["customer_id", "product_id"]


def recommend_products(fact: DataFrame, cutoff: date, picks: int = 5) -> DataFrame:
    """For each customer with purchases before ``cutoff``, return the top ``picks`` products they had not yet bought.

    ``bought_later`` flags whether the customer went on to buy the recommended product; it is not used for ranking.
    """
    is_history = (F.col("transaction_date") < start_of_day(cutoff)).alias("is_history")
    sales = stage(
        fact.dropna(subset=_PURCHASE_KEY).select(
            *_PURCHASE_KEY, "transaction_id", is_history
        )
    )
    purchases = stage(
        sales.groupBy(*_PURCHASE_KEY).agg(
            F.bool_or("is_history").alias("owned"),
            F.bool_or(~F.col("is_history")).alias("bought_later"),
        )
    )
    past_purchases = purchases.where("owned").select(*_PURCHASE_KEY)
    rules, popular_candidates = run_jobs_concurrently(
        fact.sparkSession,
        lambda: stage(association_rules(sales.where("is_history"))),
        lambda: _popular_candidates(past_purchases, picks),
    )
    candidates = (
        lookup_join(
            past_purchases, rules, ["product_id"], "inner", spread_by=["customer_id"]
        )
        .select("customer_id", F.col("partner").alias("product_id"), "confidence")
        .unionByName(popular_candidates, allowMissingColumns=True)
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy(*_PURCHASE_KEY)
        .agg(
            F.round(F.sum("confidence"), 9).alias("score"),
            F.min("popularity_rank").alias("popularity_rank"),
            *((F.count_if(flag) > 0).alias(flag) for flag in ("owned", "bought_later")),
        )
        .where(~F.col("owned"))
        .dropna(how="all", subset=["score", "popularity_rank"])
    )
    sort_order = [
        F.desc_nulls_last("score"),
        F.asc_nulls_last("popularity_rank"),
        F.col("product_id"),
    ]
    recommendations = top_per_group(
        candidates, ["customer_id"], sort_order, picks, "pick_no"
    )
    return recommendations.select(
        "customer_id", "pick_no", "product_id", "bought_later"
    )


def association_rules(sales: DataFrame) -> DataFrame:
    """Mine pairwise rules from ``product_id`` (antecedent) to ``partner`` (consequent), with smoothed ``confidence``."""
    lines = basket_lines(sales)
    a, b = F.col("items")[0], F.col("items")[1]
    both_directions = F.explode(F.create_map(a, b, b, a)).alias("product_id", "partner")
    pairs = frequent_itemsets(lines, MIN_BASKETS, max_size=2).select(
        both_directions, "baskets"
    )
    basket_counts = lines.groupBy(F.col("item").alias("product_id")).count()
    return (
        lookup_join(
            pairs, basket_counts, ["product_id"], "inner", spread_by=["partner"]
        )
        .select(
            "product_id",
            "partner",
            (F.col("baskets") / (F.col("count") + SHRINKAGE)).alias("confidence"),
        )
        .where(F.col("confidence") >= MIN_CONFIDENCE)
    )


def _popular_candidates(past_purchases: DataFrame, picks: int) -> DataFrame:
    """Return a superset of the ``picks`` most popular products that each customer has not bought.

    Such a product is at most ``picks`` ranks below either the top of the ranking or a product that the customer
    bought, whose own rank is at most the customer's product count plus ``picks``. This is exact even for a
    walk-in account that has bought nearly everything, without shuffling all its purchases into one partition.
    """
    popularity = past_purchases.groupBy("product_id").agg(
        (-F.count("*")).alias("place")
    )
    ranked = with_window_measures(
        popularity, [], ["place", "product_id"], ahead=count_before()
    )
    product_ranks = stage(
        ranked.select("product_id", (F.col("ahead") + 1).alias("popularity_rank"))
    )
    purchase_counts = past_purchases.groupBy("customer_id").count()

    rank = F.col("popularity_rank")
    purchase_ranks = lookup_join(
        past_purchases,
        product_ranks,
        ["product_id"],
        "inner",
        spread_by=["customer_id"],
    )
    with_counts = lookup_join(
        purchase_ranks,
        purchase_counts,
        ["customer_id"],
        spread_by=["product_id"],
        key_counts=purchase_counts,
    )
    top_purchase_ranks = with_counts.where(rank < F.col("count") + picks).select(
        "customer_id", rank
    )
    start_ranks = top_purchase_ranks.union(
        purchase_counts.select("customer_id", F.lit(0))
    )
    candidate_ranks = stage(start_ranks).withColumn(
        "popularity_rank", F.explode(F.sequence(rank + 1, rank + picks))
    )
    return lookup_join(
        candidate_ranks,
        product_ranks,
        ["popularity_rank"],
        "inner",
        spread_by=["customer_id"],
    )
