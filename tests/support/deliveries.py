"""Pure-Python reference implementation of file ingestion, used to compute expected results."""

import csv
import io
import re
from fractions import Fraction

from tests.support.tables import read_rows
from tests.support.workbooks import parse_workbook_with_regex
from tillbook.schema import SALE_COLUMNS, SALE_TYPES
from tillbook.sources.layout import MISSING_VALUE_TOKENS


def present(text):
    return None if text in ("", *MISSING_VALUE_TOKENS) else text


def normalize_headers(headers):
    """Map each column position to its normalized name, skipping missing headers."""
    return {
        position: text.strip().lower().replace(" ", "_")
        for position, text in headers.items()
        if present(text)
    }


def has_duplicate_names(names):
    return len(set(names.values())) < len(names)


def map_cells_to_columns(names, cells, columns):
    values_by_name = {
        name: present(cells.get(position)) for position, name in names.items()
    }
    return {column: values_by_name.get(column) for column in columns}


def cast_sale_row(row):
    def cast_value(text, dtype):
        if dtype == "string" or text is None:
            return text
        if not re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
        ):
            return None
        number = Fraction(text.strip())
        if dtype == "double":
            return float(number)
        return (
            int(number)
            if number.denominator == 1 and -(2**63) <= number < 2**63
            else None
        )

    return {
        column: cast_value(text, SALE_TYPES[column]) for column, text in row.items()
    }


def read_sample_workbooks(data_dir):
    return {
        file["file_id"]: parse_workbook_with_regex(file["content"])
        for file in read_rows(data_dir, "workbooks")
    }


def extract_sheet_rows(workbooks, sheet, columns):
    """Yield (file ID, row number, values) from the given sheet of each workbook, in source order."""
    for file_id, workbook in sorted(workbooks.items()):
        rows = (workbook or {}).get(sheet, {})
        names = normalize_headers(rows.get(1, {}))
        for row_no, cells in sorted(rows.items()):
            values = map_cells_to_columns(names, cells, columns)
            if row_no > 1 and not has_duplicate_names(names) and any(values.values()):
                yield file_id, row_no, values


def parse_csv_rows(content):
    """Yield a typed row for each well-formed CSV record. Assumes the file has no unclosed quotes."""
    records = [
        record
        for record in csv.reader(io.StringIO(content.removeprefix("﻿"), newline=""))
        if record
    ]
    names = normalize_headers(dict(enumerate(records[0]))) if records else {}
    for record in records[1:]:
        if len(record) == len(records[0]) and not has_duplicate_names(names):
            yield cast_sale_row(
                map_cells_to_columns(names, dict(enumerate(record)), SALE_COLUMNS)
            )
