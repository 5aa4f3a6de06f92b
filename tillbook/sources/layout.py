"""Map the cells of delivered files to standard columns by header name, since column order varies between files."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.headings import heading_name
from tillbook.schema import quoted

log = logging.getLogger(__name__)

# Strings that export tools use to represent missing values. Matched exactly.
MISSING_VALUE_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_missing(cell: Column) -> Column:
    """Replace empty strings and missing-value tokens with null, leaving other values unchanged."""
    return F.when(~cell.isin("", *MISSING_VALUE_TOKENS), cell)


def normalize_column_names(headers: Column) -> Column:
    """Normalize an array of headers to standard column names. Missing headers become null."""
    return F.transform(
        headers,
        lambda header: F.when(
            null_if_missing(header).isNotNull(), heading_name(header)
        ),
    )


def has_duplicate_names(names: Column) -> Column:
    """Check for duplicate non-null column names, which would make column lookup ambiguous."""
    return F.size(F.array_distinct(F.array_compact(names))) < F.size(
        F.array_compact(names)
    )


def build_schema_status_columns(
    file_error: Column, names: Column, expected: Column
) -> list[Column]:
    """Build a file's ``status`` and ``missing_columns``. A non-null ``file_error`` means it has no readable header."""
    missing = F.array_sort(F.array_except(expected, names))
    mismatch = F.when(has_duplicate_names(names), "colliding_columns").when(
        F.size(missing) > 0, "missing_columns"
    )
    return [
        F.coalesce(file_error, mismatch, F.lit("ok")).alias("status"),
        F.when(file_error.isNull(), F.array_join(missing, ",")).alias(
            "missing_columns"
        ),
    ]


def find_column_indices(columns: Sequence[str], names: Column) -> Column:
    """Return each column's index in ``names``, or -1 if it is missing. Computed once per file, not per row."""
    return F.transform(
        F.lit(list(columns)),
        lambda column: F.array_position(names, column).cast("int") - 1,
    )


def select_cells(cells: Column, indices: Column) -> Column:
    """Return the cells at ``indices`` as a string array, with missing values replaced by null."""
    return F.transform(indices, lambda index: null_if_missing(F.get(cells, index)))


def expand_cells_to_columns(array_column: str, columns: Sequence[str]) -> list[Column]:
    """Expand ``array_column`` into one column per name in ``columns``."""
    return [
        F.expr(f"{array_column}[{index}] AS {quoted(name)}")
        for index, name in enumerate(columns)
    ]


def log_schema_mismatches(report: DataFrame) -> None:
    """Log each distinct mismatch in a schema report once, with the number of affected files.

    The number of distinct mismatches collected is bounded by the expected columns, regardless of the file count.
    """
    mismatch_columns = [
        column for column in report.columns if column not in ("file_id", "file_name")
    ]
    first_file = F.min(F.struct("file_id", "file_name"))
    mismatches = (
        report.where(F.col("status") != "ok")
        .groupBy(*mismatch_columns)
        .agg(F.count("*"), first_file)
    )
    for *details, file_count, (file_id, file_name) in mismatches.collect():
        description = " ".join(filter(None, details))
        log.warning(
            "%s in %d file(s), the first being file %d (%s)",
            description,
            file_count,
            file_id,
            file_name,
        )
