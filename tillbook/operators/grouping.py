"""Aggregation for reports, excluding rows with a null in any grouping key."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates, dropping groups with a null key. Empty strings are kept.

    Null groups are dropped after aggregating. Spark would push a filter on the keys themselves below the
    expressions that clean them, evaluating those expressions twice.
    """
    non_null_marker = F.when(reduce(and_, map(F.isnotnull, keys)), F.count("*"))
    agg_exprs = (
        expr.alias(name)
        for name, expr in {**aggregates, "_complete": non_null_marker}.items()
    )
    return (
        rows.groupBy(*keys)
        .agg(*agg_exprs)
        .where("_complete IS NOT NULL")
        .drop("_complete")
    )
