"""An exact edit-distance join on whole strings that uses blocking to avoid comparing all pairs.

If a target is split into ``k + 1`` segments, ``k`` edits leave at least one segment intact and shift it by a bounded
offset (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Segments therefore serve as blocking keys for probes and
targets. Names often share long substrings, so some blocks are oversized. Rather than being compared in full or
truncated, these are split recursively: the shared segment is removed and the same method is applied to the
substring in which the block's targets differ.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.operators.joins import lookup_join
from tillbook.operators.staging import stage

BLOCK_SIZE = 64


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    max_distance: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return every ``probe`` and ``target`` pair whose Levenshtein ``distance`` is at most ``max_distance``.

    Both inputs are single-column DataFrames of distinct strings. ``block_size`` is the number of targets above
    which a block is split again; it affects performance only.
    """
    probes = _to_single_block(probes, "probe")
    targets = _to_single_block(targets, "target")
    candidates = []
    while True:
        # Splitting multiplies rows, which Spark's size estimates miss. Staging gives both sides a measured size.
        split_inputs = (
            _split_blocks(
                probes, "probe", _probe_segment_specs(max_distance), max_distance
            ),
            _split_blocks(
                targets, "target", _target_segment_specs(max_distance), max_distance
            ),
        )
        probes, targets = run_concurrently(probes.sparkSession, stage, split_inputs)
        oversized_blocks = stage(
            _find_oversized_blocks(targets, block_size, max_distance)
        )
        leaf_targets = lookup_join(
            targets, oversized_blocks, ["block"], "left_anti", spread_by=["target"]
        )
        candidates.append(
            lookup_join(
                probes.drop("rest"),
                leaf_targets.drop("rest"),
                ["block"],
                "inner",
                spread_by=["probe"],
            )
        )
        if oversized_blocks.isEmpty():
            break
        probes = stage(
            lookup_join(
                probes, oversized_blocks, ["block"], "inner", spread_by=["probe"]
            ).distinct()
        )
        probed_blocks = probes.select(*oversized_blocks.columns).distinct()
        targets = lookup_join(
            targets, probed_blocks, ["block"], "inner", spread_by=["target"]
        )
    distance = F.levenshtein("probe", "target", max_distance).alias("distance")
    scored_pairs = reduce(DataFrame.union, candidates).select(
        "probe", "target", distance
    )
    return scored_pairs.where(F.col("distance") >= 0).distinct()


def _to_single_block(df: DataFrame, column: str) -> DataFrame:
    return df.toDF(column).selectExpr(
        "0L AS block", column, f"{column} AS rest", "0 AS head", "0 AS tail"
    )


def _target_segment_specs(k: int) -> list[tuple[int, int, int]]:
    """Return the (segment, length difference, shift) specs for a target: one per segment, unshifted."""
    return [(segment, 0, 0) for segment in range(k + 1)]


def _probe_segment_specs(k: int) -> list[tuple[int, int, int]]:
    """Return the (segment, length difference, shift) specs for a probe.

    For some intact segment ``i``, at most ``i`` edits occur before it and at most ``k - i`` after it.
    """
    return [
        (segment, shift + suffix_length_diff, shift)
        for segment in range(k + 1)
        for shift in range(-segment, segment + 1)
        for suffix_length_diff in range(segment - k, k - segment + 1)
    ]


def _split_blocks(
    df: DataFrame, column: str, segment_specs: list[tuple[int, int, int]], k: int
) -> DataFrame:
    """Assign each string to one sub-block per spec, keyed by the segment that the spec removes from ``rest``.

    Segments exclude the common prefix and suffix of the block's targets, whose lengths are ``head`` and ``tail``.
    """
    segment, length_diff, shift = (F.col("cut")[index] for index in range(3))
    remainder = F.col("rest")
    target_length = F.length(remainder) - length_diff
    trimmed_length = target_length - F.col("head") - F.col("tail")

    def get_segment_offset(segment_index: Column) -> Column:
        return (
            F.col("head")
            + F.floor(segment_index * trimmed_length / (k + 1)).cast("int")
            + shift
        )

    start = get_segment_offset(segment)
    end = get_segment_offset(segment + 1)
    return (
        df.withColumn("cut", F.explode(F.lit([list(spec) for spec in segment_specs])))
        .where((trimmed_length >= 0) & (start >= 0) & (end <= F.length(remainder)))
        .select(
            F.xxhash64(
                "block",
                target_length,
                segment,
                F.substr(remainder, start + 1, end - start),
            ).alias("block"),
            column,
            F.concat(F.left(remainder, start), F.substr(remainder, end + 1)).alias(
                "rest"
            ),
        )
    )


def _find_oversized_blocks(targets: DataFrame, block_size: int, k: int) -> DataFrame:
    """Return the blocks to split, with their targets' common prefix and suffix lengths as ``head`` and ``tail``.

    Targets that differ only within a span of ``k`` characters all match each other, so splitting cannot separate them.
    """
    remainder = F.col("rest")
    reversed_remainder = F.reverse("rest")
    block_stats = targets.groupBy("block").agg(
        F.count("*").alias("size"),
        F.array(F.min(remainder), F.max(remainder)).alias("forwards"),
        F.array(F.min(reversed_remainder), F.max(reversed_remainder)).alias(
            "backwards"
        ),
    )
    return (
        block_stats.where(F.col("size") > block_size)
        .withColumns(
            {
                "head": _common_prefix_length(F.col("forwards")),
                "tail": _common_prefix_length(F.col("backwards")),
            }
        )
        .where(F.length(F.col("forwards")[0]) - F.col("head") - F.col("tail") > k)
        .select("block", "head", "tail")
    )


def _common_prefix_length(min_max: Column) -> Column:
    """Return the length of the prefix shared by the min and max strings, and hence by all strings between them."""
    char_matches = F.zip_with(
        F.split(min_max[0], ""), F.split(min_max[1], ""), lambda x, y: x == y
    )
    return F.array_position(char_matches, False).cast("int") - 1
