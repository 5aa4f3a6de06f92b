"""Deterministic, size-bounded sampling for model training."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ranking import top_per_group

SAMPLE_HASH_RANGE = 1 << 53


def sample_per_class(
    df: DataFrame,
    label_col: str,
    class_sizes: Mapping[str | int, int],
    limit: int,
    by: Sequence[str],
) -> DataFrame:
    """Return a stratified sample of at most ``limit`` distinct rows per listed class, with a ``draw`` column added.

    ``draw`` is the sampling hash of the ``by`` columns. Rows above their class's hash threshold are filtered out at the
    scan, so little more than the sample is shuffled. The result is independent of partitioning.

    :param class_sizes: the row count for each value of ``label_col`` to sample.
    """
    thresholds = {
        label: min(1.0, (1.1 * limit + 20) / size) * SAMPLE_HASH_RANGE
        for label, size in class_sizes.items()
    }
    threshold_map = F.create_map(*map(F.lit, chain(*thresholds.items())))
    candidates = (
        df.withColumn("draw", F.pmod(F.xxhash64(*by), F.lit(SAMPLE_HASH_RANGE)))
        .where(F.col("draw") < F.try_element_at(threshold_map, F.col(label_col)))
        .distinct()
    )
    return top_per_group(candidates, [label_col], [F.col("draw")], limit, "place").drop(
        "place"
    )


def sample_rows(df: DataFrame, n_rows: int, limit: int, by: Sequence[str]) -> DataFrame:
    """Sample a DataFrame of ``n_rows`` rows without stratification. See :func:`sample_per_class`."""
    return sample_per_class(
        df.withColumn("all", F.lit(0)), "all", {0: max(n_rows, 1)}, limit, by
    ).drop("all")
