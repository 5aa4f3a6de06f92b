"""Optimiser and codegen barriers that keep long chains of projections cheap. None of them changes the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_barrier(expr: Column) -> Column:
    """Wrap an expression so that downstream filters read its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter, once per reference. Spark cannot push a
    filter on a generator's output below it, so the value is passed through a generator that yields exactly one row.
    """
    return F.explode_outer(F.array(expr))


def with_expensive_column(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, behind a barrier that stops downstream filters from recomputing it."""
    return rows.withColumn(name, expr).withColumn(name, filter_barrier(F.col(name)))


def compile_apart(rows: DataFrame) -> DataFrame:
    """Insert a code generation boundary between upstream and downstream steps, leaving the rows unchanged.

    Whole-stage codegen fuses consecutive steps into one Java method. The JVM is very slow to JIT-compile a method
    with all of the cleaning logic, and skips methods over 8000 bytes. A single-row generator starts a new method.
    """
    return rows.selectExpr("*", "explode(array(0)) AS _unused").drop("_unused")
