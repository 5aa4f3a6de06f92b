"""Mix data sources to target weights using hash-based threshold sampling.

To upsample a source by 2.4x, every document is emitted twice, plus a third time if its hash is below a threshold. The
threshold comes from a histogram of word counts by source and hash bucket: buckets that fit within the budget are fully
included, and only the boundary bucket is refined, until it contains a single document.
Documents are never sorted. The samples are nested, so a mix with a larger budget is a superset of every smaller one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import count_before, with_window_measures
from tillbook.operators.staging import stage

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 10
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``, with one row per source.
Weights = Callable[[DataFrame], DataFrame]


def weights_by_source(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Return a transform that assigns weights by source name. The key ``None`` matches the null source."""
    if min([default_weight, *weights.values()]) < 0:
        raise ValueError("A source cannot have a negative weight")
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default_weight)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Return a transform that assigns weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.isnull("source"))
        ranked = with_window_measures(
            flagged, [], ["unnamed", "source"], rank=count_before()
        )
        return ranked.withColumn(
            "weight",
            F.lit([float(weight) for weight in weights])[F.col("rank") % len(weights)],
        )

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: staged per-document word counts and hashes (``measured``) and per-source ``quotas``."""

    measured: DataFrame
    quotas: DataFrame
    seed: int

    def takes(self) -> DataFrame:
        """Return each document's word count (``size``), source size and target, copies and sampled words (``taken``)."""
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        with_copies = self._with_copies(self.measured)
        return with_copies.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "origin.source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of ``docs`` by its planned copy count, preserving all columns."""
        hashed_docs = docs.select(
            F.struct("*").alias("document"), *_source_key_and_hash(self.seed)
        )
        copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return (
            self._with_copies(hashed_docs)
            .select("document", copies)
            .select("document.*")
        )

    def _with_copies(self, hashed_docs: DataFrame) -> DataFrame:
        extra_copy = F.when(F.col("draw") < F.col("threshold"), 1).otherwise(0)
        return _look_up(hashed_docs, self.quotas).withColumn(
            "copies", F.col("whole_copies") + extra_copy
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Build a sampling plan for documents with ``doc_id``, ``text`` and ``source`` columns.

    The budget is ``budget_share`` times the corpus word count, allocated to sources by weight. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed. Documents are never split, so a source misses
    its target by at most half a document. The result depends on ``seed`` but not on row order or partitioning.

    Null and empty texts have size 0, and sources with size or weight 0 contribute nothing. Long texts are not
    truncated. Null is treated as its own source. IDs may be null or duplicated; rows with the same ID and text are
    sampled as one unit. Other columns are ignored, regardless of name. Empty input produces an empty mix.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_stats = stage(
        docs.select("doc_id", word_count.alias("size"), *_source_key_and_hash(seed))
    )
    source_sizes = (
        doc_stats.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "origin.source")
    )
    sources = stage(weights(source_sizes).select("origin", "source_size", "weight"))
    cap = (F.col("source_size") * max_copies).cast("double")
    target = F.least(
        cap, F.col("weight") * _words_per_weight(sources, cap, budget_share)
    )
    whole_copies = F.zeroifnull(F.floor(F.try_divide(target, F.col("source_size"))))
    targets = sources.withColumns({"target": target, "whole_copies": whole_copies})
    budgets = targets.selectExpr(
        "origin", "target - whole_copies * source_size AS budget"
    ).where("budget > 0")
    return MixPlan(
        doc_stats,
        stage(
            targets.join(
                _compute_sampling_thresholds(doc_stats, budgets), "origin", "left"
            )
        ),
        seed,
    )


def _source_key_and_hash(seed: int) -> list[Column]:
    """Return a null-safe join key (the source wrapped in a struct) and the document's sampling hash."""
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - SAMPLING_HASH_BITS
    )
    return [F.struct("source").alias("origin"), sampling_hash.alias("draw")]


def _look_up(hashed_docs: DataFrame, source_lookup: DataFrame) -> DataFrame:
    return lookup_join(
        hashed_docs, source_lookup, ["origin"], "inner", spread_by=["draw"]
    )


def _words_per_weight(sources: DataFrame, cap: Column, budget_share: float) -> float:
    """Solve for the words per unit of weight at which uncapped sources absorb the budget left by capped ones."""
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= cap
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_rate,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _compute_sampling_thresholds(doc_stats: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the hash threshold that brings each source's sampled word count closest to its ``budget``."""
    preceding_buckets = (
        Window.partitionBy("origin")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = _look_up(
        doc_stats.where("size > 0").select("origin", "draw", "size"), budgets
    )
    resolved = []
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = F.shiftright("draw", shift)
        boundary_buckets = stage(
            candidates.groupBy("origin", "budget", bucket.alias("bucket"))
            .agg(
                F.sum("size").alias("size"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
            .withColumn(
                "budget",
                F.col("budget") - F.zeroifnull(F.sum("size").over(preceding_buckets)),
            )
            .where("budget >= 0 AND budget < size")
        )
        resolved.append(boundary_buckets.where("lowest = highest"))
        unresolved = boundary_buckets.where("lowest < highest").select(
            "origin", "budget", "bucket"
        )
        if unresolved.isEmpty():
            break
        boundary_docs = _look_up(candidates.drop("budget"), unresolved).where(
            bucket == F.col("bucket")
        )
        candidates = stage(boundary_docs.drop("bucket"))
    return reduce(DataFrame.union, resolved).selectExpr(
        "origin", "lowest + int(2 * budget >= size) AS threshold"
    )
