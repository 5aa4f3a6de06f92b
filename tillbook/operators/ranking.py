"""Top-N selection, overall or per group, without moving a whole group into one task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class DedupSpec(NamedTuple):
    """A deduplication rule: among rows with equal ``groups`` values, keep the first by ``order``."""

    groups: Sequence[str]
    order: Sequence[Column]


def top_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies a filter on ``row_number`` before the shuffle as well as after it (a partial
    ``WindowGroupLimit``), so each input partition sends at most ``n`` rows per group, regardless of skew.
    Unlike ``max_by`` over a struct of the whole row, this still allows column pruning at the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(rank_column, row_number).where(f"{rank_column} <= {n}")


def first_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group, reduced map-side like :func:`top_per_group`. Null keys also form a group."""
    return top_per_group(df, groups, order, 1, "_rank").drop("_rank")


def top_ranked(
    df: DataFrame, order: Sequence[Column], n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows overall, with ``rank_column`` prepended. The window only processes those rows."""
    return (
        df.orderBy(*order)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order)).alias(rank_column), "*")
    )
