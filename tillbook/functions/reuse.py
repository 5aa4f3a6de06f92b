"""Memoization of column expressions that are expensive to build."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark.sql import SparkSession

Expressions = TypeVar("Expressions")


def built_once(build: Callable[..., Expressions]) -> Callable[..., Expressions]:
    """Memoize the columns returned by ``build``, keyed by its hashable arguments and the active SparkContext.

    Each operator in an expression takes about a dozen Py4J calls. For the cleaning steps, this adds about a
    second per plan, and therefore per micro-batch. Columns are immutable and hold no data, so they are safe to
    reuse for the lifetime of their SparkContext.
    """

    @lru_cache(maxsize=256)
    def cached_build(_spark_context: Hashable, *args: Hashable) -> Expressions:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Expressions:
        return cached_build(SparkSession.active().sparkContext, *args)

    return wrapper
