"""Extract sales and products from any number of workbooks.

Executors decode each sheet into chunks of rows that include the sheet's headers. Spark then resolves column indices
once per chunk and selects the cells of each row, so matching rows to headers needs no shuffle or join.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.operators.projection import compile_apart, with_expensive_column
from tillbook.operators.staging import stage
from tillbook.schema import FEED_NAMES, MASTER_NAME, PRODUCT_COLUMNS, SALE_COLUMNS
from tillbook.sources import layout, xlsx
from tillbook.sources.deliveries import DELIVERY_COLUMNS
from tillbook.sources.feeds import (
    RawInputs,
    conform_master,
    conform_sales,
    normalize_extra_columns,
)
from tillbook.storage.table_store import TableWriter

SHEETS = (*FEED_NAMES, MASTER_NAME)
SHEET_REPORT_TABLE = "sheet_report"

_CHUNK_SCHEMA = (
    "file_id bigint, file_name string, sheet string, chunk_no int, fault string, headings array<string>,"
    " rows array<struct<sheet_row: int, cells: array<string>>>"
)

# Pickle the decoder by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(xlsx)


def decode_workbooks(
    deliveries: DataFrame, with_rows: Sequence[str] = SHEETS
) -> DataFrame:
    """Decode every expected sheet into chunks. A sheet that cannot be read yields a single chunk with a ``fault``.

    :param with_rows: the sheets to decode in full. Only headers are decoded for the others, which is much faster.
    """
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    decode = partial(
        xlsx.decode_batches,
        sheets=SHEETS,
        with_rows=tuple(with_rows),
        schema=to_arrow_schema(schema),
    )
    return deliveries.select(*DELIVERY_COLUMNS).mapInArrow(decode, schema)


def load_workbooks(
    deliveries: DataFrame, write_table: TableWriter, sheets: Sequence[str] = SHEETS
) -> DataFrame:
    """Decode the sheets once, write their :func:`build_schema_report`, log mismatches, and return staged chunks.

    :param write_table: writes the report to the calling job's table storage.
    """
    chunks = stage(
        decode_workbooks(deliveries, sheets).where(F.col("sheet").isin(*sheets))
    )
    layout.log_schema_mismatches(
        write_table(SHEET_REPORT_TABLE, build_schema_report(chunks))
    )
    return chunks


def build_schema_report(chunks: DataFrame) -> DataFrame:
    """Return the ``status`` and ``missing_columns`` of each file and sheet.

    The status is the first match among ``hidden_file``, ``unreadable``, ``missing_sheet``, ``colliding_columns``,
    ``missing_columns`` and ``ok``. Rows are ingested only from sheets with one of the last two.
    """
    status_columns = layout.build_schema_status_columns(
        F.col("fault"), F.col("names"), _expected_columns()
    )
    return _get_sheet_headers(chunks).select(
        "file_id", "file_name", "sheet", *status_columns
    )


def build_header_report(chunks: DataFrame) -> DataFrame:
    """Return each raw header, its normalized name, and whether that name is expected or duplicated."""
    names, name = F.col("names"), F.col("column_name")
    return (
        _get_sheet_headers(chunks)
        .select(
            "file_id",
            "sheet",
            "headings",
            "names",
            F.posexplode(names).alias("index", "column_name"),
        )
        .where(name.isNotNull())
        .select(
            "file_id",
            "sheet",
            (F.col("index") + 1).alias("column_no"),
            F.get("headings", "index").alias("raw_heading"),
            name,
            F.array_contains(_expected_columns(), name).alias("is_expected"),
            (F.size(names) - F.size(F.array_remove(names, name)) > 1).alias("collides"),
        )
    )


def raw_sales(chunks: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Extract transaction sheet rows as strings, selecting the sale columns and any ``extra_columns``."""
    return _extract_sheet_rows(
        chunks, FEED_NAMES, [*SALE_COLUMNS, *normalize_extra_columns(extra_columns)]
    )


def extract_product_master(chunks: DataFrame, text_ids: bool = False) -> DataFrame:
    """Extract typed rows from all product sheets. Source order is ``file_id``, then ``row_no`` within the sheet."""
    rows = _extract_sheet_rows(chunks, [MASTER_NAME], PRODUCT_COLUMNS).drop("sheet")
    return conform_master(rows.withColumnRenamed("sheet_row", "row_no"), text_ids)


def build_workbook_inputs(
    chunks: DataFrame, extra_columns: Sequence[str] = (), text_ids: bool = False
) -> RawInputs:
    """Combine all workbooks into one set of inputs, so deduplication and product lookups apply across files."""
    rows = raw_sales(chunks, extra_columns).withColumnsRenamed(
        {"sheet": "source", "sheet_row": "row_no"}
    )
    feed_no = F.array_position(F.lit(list(FEED_NAMES)), F.col("source"))
    sales = conform_sales(
        compile_apart(rows.withColumn("feed_no", feed_no)), "workbooks", text_ids
    )
    return RawInputs(sales, extract_product_master(chunks, text_ids), FEED_NAMES)


def _expected_columns() -> Column:
    return F.when(
        F.col("sheet") == MASTER_NAME, F.lit(list(PRODUCT_COLUMNS))
    ).otherwise(F.lit(list(SALE_COLUMNS)))


def _with_normalized_names(chunks: DataFrame) -> DataFrame:
    return with_expensive_column(
        chunks, "names", layout.normalize_column_names(F.col("headings"))
    )


def _get_sheet_headers(chunks: DataFrame) -> DataFrame:
    return _with_normalized_names(chunks.where(F.col("chunk_no") == 0))


def _extract_sheet_rows(
    chunks: DataFrame, sheets: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    names = F.col("names")
    rows = (
        _with_normalized_names(chunks.where(F.col("sheet").isin(*sheets)))
        .where(~layout.has_duplicate_names(names))
        .withColumn("places", layout.find_column_indices(columns, names))
        .select("file_id", "sheet", "places", F.inline("rows"))
    )
    # Filter out blank rows using a single array column. With a filter over all the individual columns, the
    # optimizer would infer a constraint for every subset of them.
    return (
        with_expensive_column(
            rows, "values", layout.select_cells(F.col("cells"), F.col("places"))
        )
        .where(F.array_max("values").isNotNull())
        .select(
            "file_id",
            "sheet",
            "sheet_row",
            *layout.expand_cells_to_columns("values", columns)
        )
    )
