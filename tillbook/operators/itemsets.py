"""Exact frequent itemset mining over baskets of any size.

Itemsets grow one item at a time (Zaki, "Scalable algorithms for association mining", 2000): frequent itemsets that
share a prefix are treated as items, and each frequent pair of them forms an itemset of the next size. Within a
basket, only items already known to be frequent together with the prefix are combined.

Pairs are enumerated only for narrow baskets, whose size is bounded. A wide basket, such as a placeholder
transaction id with millions of lines, stays distributed and is probed for candidate pairs instead.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join, many_to_many_join
from tillbook.operators.ordered import count_before, with_window_measures
from tillbook.operators.staging import stage

MAX_NARROW_BASKET_SIZE = 128
MAX_SIGNATURE_LENGTH = 4

_BASKET_KEY = ["prefix", "basket"]
_PAIR_KEY = ["prefix", "a", "b"]


def frequent_itemsets(
    lines: DataFrame,
    min_support: int,
    max_size: int,
    max_narrow_size: int = MAX_NARROW_BASKET_SIZE,
) -> DataFrame:
    """Find the itemsets of 2 to ``max_size`` items that occur in at least ``min_support`` baskets.

    :param lines: distinct, non-null ``basket`` and ``item`` values, ideally already staged.
    :param max_narrow_size: the maximum basket size for enumerating all pairs. Affects performance only.
    :return: ``items`` in ascending order, and the number of ``baskets`` that contain them all.
    """
    frequent_items = lines.groupBy("item").count().where(F.col("count") >= min_support)
    empty_prefix = F.array().cast(
        f"array<{lines.schema['item'].dataType.simpleString()}>"
    )
    basket_items = lookup_join(
        lines, frequent_items, ["item"], "left_semi", spread_by=["basket"]
    )
    basket_items = basket_items.select(empty_prefix.alias("prefix"), "basket", "item")
    itemsets_by_size = []
    may_have_wide_baskets = True
    for _ in range(2, max_size + 1):
        if may_have_wide_baskets:
            basket_items = stage(basket_items)
            basket_sizes = basket_items.groupBy(*_BASKET_KEY).agg(
                F.count("*").alias("width")
            )
            wide_baskets = stage(basket_sizes.where(F.col("width") > max_narrow_size))
            # Baskets only shrink as the itemset size grows, so stop checking once none are wide.
            may_have_wide_baskets = not wide_baskets.isEmpty()
        basket_pairs = (
            _all_basket_pairs(basket_items, wide_baskets, min_support)
            if may_have_wide_baskets
            else _narrow_basket_pairs(basket_items)
        )
        frequent_pairs = stage(
            _count_pairs(basket_pairs).where(F.col("baskets") >= min_support)
        )
        itemsets_by_size.append(
            frequent_pairs.select(
                F.concat("prefix", F.array("a", "b")).alias("items"), "baskets"
            )
        )
        basket_items = lookup_join(
            basket_pairs, frequent_pairs, _PAIR_KEY, "left_semi", spread_by=["basket"]
        ).select(
            F.concat("prefix", F.array("a")).alias("prefix"),
            "basket",
            F.col("b").alias("item"),
        )
    return reduce(DataFrame.union, itemsets_by_size)


def _count_pairs(basket_pairs: DataFrame) -> DataFrame:
    return basket_pairs.groupBy(*_PAIR_KEY).agg(F.count("*").alias("baskets"))


def _narrow_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Enumerate item pairs as ``prefix``, ``basket``, ``a`` and ``b``. Assumes every basket is narrow."""
    baskets = basket_items.groupBy(*_BASKET_KEY).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.select(
        *_BASKET_KEY, "items", F.posexplode("items").alias("index", "a")
    )
    following_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return exploded.select(*_BASKET_KEY, "a", F.explode(following_items).alias("b"))


def _all_basket_pairs(
    basket_items: DataFrame, wide_baskets: DataFrame, min_support: int
) -> DataFrame:
    """Return all pairs from narrow baskets, plus the potentially frequent pairs from wide baskets."""
    narrow_items = lookup_join(
        basket_items, wide_baskets, _BASKET_KEY, "left_anti", spread_by=["item"]
    )
    wide_items = stage(
        lookup_join(
            basket_items, wide_baskets, _BASKET_KEY, "inner", spread_by=["item"]
        )
    )
    narrow_pairs = _narrow_basket_pairs(narrow_items)
    wide_candidates = _wide_basket_candidate_pairs(wide_items, min_support).withColumn(
        "baskets", F.lit(0)
    )
    all_candidates = _count_pairs(narrow_pairs).unionByName(wide_candidates)
    candidates = all_candidates.groupBy(*_PAIR_KEY).agg(
        F.max("baskets").alias("baskets")
    )
    return narrow_pairs.unionByName(
        stage(_probe_wide_baskets(stage(candidates), wide_items, min_support))
    )


def _wide_basket_candidate_pairs(wide_items: DataFrame, min_support: int) -> DataFrame:
    """Generate candidate pairs that could reach ``min_support`` in wide baskets alone.

    Each item's baskets are ordered from narrowest to widest. If two items share ``min_support`` baskets, the first k
    form a *signature* of both, and each item has at least ``min_support - k`` wider baskets left. It is therefore
    enough to pair items that share such a signature. A signature is extended by another basket when the counts show
    this is cheaper than pairing its items: two wide baskets have few items in common, and three have even fewer.
    """
    negated_widths = wide_items.withColumn("width", -F.col("width"))
    ranked = with_window_measures(
        negated_widths, ["prefix", "item"], ["width", "basket"], wider=count_before()
    )
    ranked = stage(ranked.drop("width"))
    signature_items = ranked.where(F.col("wider") >= min_support - 1).withColumn(
        "signature", F.xxhash64(*_BASKET_KEY)
    )
    pending = stage(signature_items.drop("basket"))
    completed = []
    for length in range(2, min(min_support, MAX_SIGNATURE_LENGTH) + 1):
        if pending.isEmpty():
            break
        unextended, pending = _extend_signatures(pending, ranked, min_support - length)
        completed.append(unextended)
    signature_items = stage(
        reduce(DataFrame.unionByName, completed, pending).drop("wider")
    )
    left = signature_items.withColumnRenamed("item", "a")
    right = signature_items.withColumnRenamed("item", "b")
    pairs = many_to_many_join(
        left, right, ["prefix", "signature"], left_id=["a"], right_id=["b"]
    )
    return pairs.where(F.col("a") < F.col("b")).select(*_PAIR_KEY)


def _extend_signatures(
    signature_items: DataFrame, ranked: DataFrame, min_remaining: int
) -> tuple[DataFrame, DataFrame]:
    """Extend signatures by one basket where that lowers the pairing cost. Return the unextended and extended rows."""
    pair_count = (F.count("*") / 2 * (F.count("*") - 1)).alias("pairs")
    costs = signature_items.groupBy("signature").agg(
        pair_count, F.sum(F.col("wider") - min_remaining).alias("extensions")
    )
    candidates = stage(costs.where("extensions < pairs"))

    def filter_by_signatures(
        df: DataFrame, signatures: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return lookup_join(df, signatures, ["signature"], how, spread_by=["item"])

    next_ranks = F.explode(F.sequence(F.lit(min_remaining), F.col("wider") - 1))
    extended = filter_by_signatures(signature_items, candidates).withColumn(
        "wider", next_ranks
    )
    extended = stage(extended.join(ranked, ["prefix", "item", "wider"]))
    extended_costs = (
        extended.groupBy("signature", "basket")
        .agg(pair_count)
        .groupBy("signature")
        .agg(F.sum("pairs").alias("rest"))
    )
    to_extend = stage(
        candidates.join(extended_costs, "signature").where("extensions + rest < pairs")
    )
    next_items = filter_by_signatures(extended, to_extend).withColumn(
        "signature", F.xxhash64("signature", "basket")
    )
    return filter_by_signatures(signature_items, to_extend, "left_anti"), stage(
        next_items.drop("basket")
    )


def _probe_wide_baskets(
    candidates: DataFrame, wide_items: DataFrame, min_support: int
) -> DataFrame:
    """Find the wide baskets that contain each candidate pair, joining on its less frequent item first."""
    item_support = stage(wide_items.groupBy("prefix", "item").count())
    with_support = candidates
    for item_col, other_col in (("a", "b"), ("b", "a")):
        support = item_support.toDF("prefix", item_col, f"reach_{item_col}")
        candidate_counts = candidates.groupBy("prefix", item_col).count()
        with_support = lookup_join(
            with_support,
            support,
            ["prefix", item_col],
            "inner",
            spread_by=[other_col],
            key_counts=candidate_counts,
        )
    a_is_rarer = F.col("reach_a") <= F.col("reach_b")
    viable_pairs = with_support.where(
        F.col("baskets") + F.least("reach_a", "reach_b") >= min_support
    ).select(
        *_PAIR_KEY,
        F.when(a_is_rarer, F.col("a")).otherwise(F.col("b")).alias("item"),
        F.when(a_is_rarer, F.col("b")).otherwise(F.col("a")).alias("partner"),
    )
    basket_items = wide_items.select(*_BASKET_KEY, "item")
    item_matches = lookup_join(
        stage(viable_pairs),
        basket_items,
        ["prefix", "item"],
        "inner",
        spread_by=["partner"],
    )
    partner_items = basket_items.withColumnRenamed("item", "partner")
    pair_matches = lookup_join(
        item_matches,
        partner_items,
        [*_BASKET_KEY, "partner"],
        "left_semi",
        spread_by=["item"],
    )
    return pair_matches.select(*_BASKET_KEY, "a", "b")
