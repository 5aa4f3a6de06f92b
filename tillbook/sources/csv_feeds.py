"""Ingest sales from CSV deliveries with schema drift between files.

Spark's CSV reader applies one column order to all files and cannot distinguish a short record from one with trailing
empty fields. Each file is therefore parsed into records and fields with regular expressions that run in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.projection import with_expensive_column
from tillbook.operators.staging import stage
from tillbook.schema import SALE_COLUMNS
from tillbook.sources import layout
from tillbook.sources.csv_syntax import RECORD, fields
from tillbook.sources.feeds import conform_sales, normalize_extra_columns
from tillbook.storage.table_store import TableStore, TableWriter

CSV_SOURCE = "csv_files"
QUARANTINE_TABLE = "csv_quarantine"
SCHEMA_REPORT_TABLE = "csv_schema_report"

_FILE_COLUMNS = ("file_id", "file_name")


def ingest_csv(
    deliveries: DataFrame,
    quarantine_folder: str,
    text_ids: bool = False,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Run :func:`load_csv`, overwriting the quarantine and schema report tables in ``quarantine_folder``."""
    with TableStore(deliveries.sparkSession, quarantine_folder).update() as update:
        return load_csv(deliveries, update.replace, extra_columns, text_ids)


def load_csv(
    deliveries: DataFrame,
    write_table: TableWriter,
    extra_columns: Sequence[str] = (),
    text_ids: bool = False,
) -> DataFrame:
    """Parse once, write :func:`csv_rejects` and the schema report, log mismatches, and return :func:`csv_sales`.

    :param write_table: callback that writes a table to the calling job's output location.
    """
    columns = [*SALE_COLUMNS, *normalize_extra_columns(extra_columns)]
    records = stage(_parse_records(deliveries, columns))
    write_table(QUARANTINE_TABLE, _select_rejected_records(records))
    report = records.where("record_no = 0").select(
        *_FILE_COLUMNS, "status", "missing_columns"
    )
    layout.log_schema_mismatches(write_table(SCHEMA_REPORT_TABLE, report))
    return _extract_sales(records, columns, text_ids)


def csv_sales(deliveries: DataFrame, text_ids: bool = False) -> DataFrame:
    """Return well-formed records as a typed feed with ``file_id`` and ``row_no`` (1-based, excluding the header)."""
    return _extract_sales(
        _parse_records(deliveries, SALE_COLUMNS), SALE_COLUMNS, text_ids
    )


def csv_rejects(deliveries: DataFrame) -> DataFrame:
    """Return malformed records and rejected files, with their file, ``record_no``, ``reason`` and raw ``record``.

    A rejected file is listed once, with its header as record 0. Records are kept verbatim because their fields cannot
    be identified, so apply the same access controls as for the source files.
    """
    return _select_rejected_records(_parse_records(deliveries, SALE_COLUMNS))


def _extract_sales(
    records: DataFrame, columns: Sequence[str], text_ids: bool
) -> DataFrame:
    valid_records = records.where("record_no > 0 AND reason IS NULL")
    raw_sales = valid_records.select(
        "file_id",
        F.col("record_no").alias("row_no"),
        *layout.expand_cells_to_columns("values", columns),
    )
    return conform_sales(raw_sales, "CSV feeds", text_ids)


def _select_rejected_records(records: DataFrame) -> DataFrame:
    return records.where("reason IS NOT NULL").select(
        *_FILE_COLUMNS, "record_no", "reason", "record"
    )


def _parse_records(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's header (record 0) with its status, and accepted files' data records with their ``values``."""
    is_header = F.col("index") == 0
    field_count = F.size("cells")
    record_error = (
        F.when(F.col("cells").isNull(), "unclosed_quote")
        .when(field_count < F.col("width"), "too_few_fields")
        .when(field_count > F.col("width"), "too_many_fields")
    )
    reason = F.when(is_header, F.col("rejection")).otherwise(record_error)
    records = (
        _parse_files(deliveries, columns)
        .select("*", F.posexplode("records").alias("index", "record"))
        .where(~is_header | F.col("records_before").isNull())
        .drop("records")
    )
    return with_expensive_column(records, "cells", fields(F.col("record"))).select(
        *_FILE_COLUMNS,
        (F.col("index") + F.zeroifnull("records_before")).alias("record_no"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("record")).alias("record"),
        layout.select_cells(F.col("cells"), F.col("places")).alias("values"),
        *(
            F.when(is_header, F.col(name)).alias(name)
            for name in ("status", "missing_columns")
        ),
    )


def _parse_files(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Validate each file's header and split its content into ``records``. Rejected files keep only the header."""
    names = F.col("names")
    files = with_expensive_column(
        deliveries,
        "text",
        F.regexp_replace(F.col("content").cast("string"), r"\A\x{FEFF}", ""),
    )
    files = with_expensive_column(files, "header", F.regexp_extract("text", RECORD, 0))
    files = with_expensive_column(
        files, "names", layout.normalize_column_names(fields(F.col("header")))
    )
    file_error = (
        F.when(F.col("text").isNull(), "hidden_file")
        .when(F.col("header") == "", "empty_file")
        .when(names.isNull(), "unclosed_quote")
    )
    rejection = F.coalesce(
        file_error, F.when(layout.has_duplicate_names(names), "colliding_columns")
    )
    records = F.when(
        rejection.isNull(), F.regexp_extract_all("text", F.lit(RECORD), 0)
    ).otherwise(F.array("header"))
    return files.select(
        *_FILE_COLUMNS,
        (
            "records_before"
            if "records_before" in files.columns
            else F.lit(None).cast("int").alias("records_before")
        ),
        *layout.build_schema_status_columns(
            file_error, names, F.lit(list(SALE_COLUMNS))
        ),
        rejection.alias("rejection"),
        F.size(names).alias("width"),
        layout.find_column_indices(columns, names).alias("places"),
        records.alias("records"),
    )
