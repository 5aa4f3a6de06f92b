"""Helpers for comparing Spark results with expected rows and SQL definitions."""

import math
from pathlib import Path

import duckdb

from tillbook.definitions import build_sql_definition

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def collect_rows(df, *columns):
    """Collect a DataFrame as a list of tuples, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual, expected, ordered=False):
    """Assert that the rows are equal as multisets, or as lists if ``ordered``.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    actual, expected = ([tuple(row) for row in rows] for rows in (actual, expected))
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row):
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [round(value, 5) for value in row if isinstance(value, float)]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-8)
    return got == wanted


def run_sql_definition(data_dir, name):
    """Return the named SQL definition as a DuckDB relation over the tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(build_sql_definition(name))


def assert_matches_sql_definition(df, data_dir, name, ordered=False):
    expected = run_sql_definition(data_dir, name)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, types)
    ), f"{df.dtypes} instead of {expected.description}"
    assert_same_rows(df.collect(), expected.fetchall(), ordered)
