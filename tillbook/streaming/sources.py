"""Streaming file sources for landing folders."""

import posixpath
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from tillbook.functions.headings import normalize_heading
from tillbook.operators.staging import stage
from tillbook.schema import FEED_SCHEMA, SALE_COLUMNS, quoted
from tillbook.sources.deliveries import (
    DeliveryFolder,
    is_archive,
    repartition_deliveries,
)
from tillbook.sources.feeds import combine_feeds, normalize_extra_columns
from tillbook.storage.files import Location
from tillbook.storage.table_store import Snapshot

# Approximate limit on input bytes per source in each micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 1024**3

_ARCHIVE_SCHEMA = "file_id bigint, file_name string, content binary"
_FOLDER_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Sentinel values, by data type, that Spark returns instead of null when a column is missing from a file.
_MISSING_COLUMN_SENTINELS = {
    "string": "'<no such column in this file>'",
    "int": "-2147480003",
    "bigint": "-9223372036854770003L",
    "double": "-1.797693134862E308D",
    "date": "DATE'9871-02-03'",
    "timestamp_ntz": "TIMESTAMP_NTZ'9871-02-03 04:05:06'",
}


class LandingSource(NamedTuple):
    """A stream of delivered ``files``, with an optional callback that lists files Spark skips in the same location."""

    files: DataFrame
    passed_over: Callable[[SparkSession], DataFrame] | None = None

    def unreported(
        self, batch_df: DataFrame, snapshot: Snapshot, report_table: str
    ) -> DataFrame:
        """Return the batch's files and any skipped files not yet in ``report_table``, deduplicated by ``file_id``."""
        files_df = repartition_deliveries(
            batch_df.unionByName(self.passed_over(batch_df.sparkSession))
            if self.passed_over
            else batch_df
        )
        if report_table in snapshot:
            reported_df = snapshot.read(report_table).join(
                files_df.select("file_id"), "file_id", "left_semi"
            )
            files_df = files_df.join(
                stage(reported_df.select("file_id")), "file_id", "left_anti"
            )
        return files_df.dropDuplicates(["file_id"])


def stream_sales(
    spark: SparkSession,
    feed_paths: Mapping[str, str],
    bytes_per_batch: int = BYTES_PER_BATCH,
    extra_columns: Sequence[str] = (),
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read the Parquet files arriving at each source's path as a single stream of raw rows.

    Each feed's schema is inferred from the files present at startup, including all variants of each column name.
    A column missing from all of those files is null, with a warning. A file missing any other column fails the stream
    instead of producing nulls, unless the column is in ``optional_columns``. If the file only uses a new variant of the
    name, a restart picks it up. Additional columns are kept, as strings, only if listed in ``extra_columns``.

    If a feed lacks them, ``row_no`` defaults to the per-file row index and ``loaded_at`` to the file modification time.
    """
    extras = normalize_extra_columns(extra_columns)
    optional = {"file_id", "row_no", *extras, *map(normalize_heading, optional_columns)}
    read_feed = partial(
        _stream_feed,
        spark,
        extras=extras,
        optional=optional,
        bytes_per_batch=bytes_per_batch,
    )
    return combine_feeds(
        {source: read_feed(path) for source, path in feed_paths.items()}
    )


def stream_deliveries(
    spark: SparkSession,
    path: str,
    extension: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> LandingSource:
    """Stream files from an archive, or files matching ``extension`` (case-insensitive) from a landing folder.

    A file in a folder is identified by a hash of its path, so its ID is independent of arrival time. Empty and hidden
    files are listed in a warning at startup and included in the next batch for reporting.
    """
    if is_archive(path):
        return LandingSource(
            _create_stream_reader(spark, _ARCHIVE_SCHEMA, bytes_per_batch).parquet(
                _to_streaming_path(spark, path)
            )
        )

    def add_file_id(df: DataFrame) -> DataFrame:
        return df.select(
            F.xxhash64("path").alias("file_id"),
            F.col("path").alias("file_name"),
            "content",
        )

    folder = DeliveryFolder(_to_streaming_path(spark, path), extension)
    folder.passed_over(spark, warn=True)
    files_df = _create_stream_reader(spark, _FOLDER_SCHEMA, bytes_per_batch).load(
        folder.path, "binaryFile", **folder.options
    )
    return LandingSource(
        add_file_id(files_df), lambda session: add_file_id(folder.passed_over(session))
    )


def _stream_feed(
    spark: SparkSession,
    path: str,
    extras: Sequence[str],
    optional: Collection[str],
    bytes_per_batch: int,
) -> DataFrame:
    path = _to_streaming_path(spark, path)
    variants = defaultdict(list)
    for field in _infer_parquet_schema(spark, path):
        if (name := normalize_heading(field.name)) in (
            *SALE_COLUMNS,
            "file_id",
            "row_no",
            "loaded_at",
            *extras,
        ):
            sentinel = _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())
            variants[name].append(
                StructField(
                    field.name,
                    field.dataType,
                    True,
                    sentinel and {"EXISTS_DEFAULT": sentinel},
                )
            )
    for name in extras:
        variants.setdefault(name, StructType().add(name, "string").fields)
    columns = {
        name: _resolve_column_variants(name, fields, name in optional)
        for name, fields in variants.items()
    }
    columns |= {name: columns[name].cast("string") for name in extras}
    if "row_no" not in columns:
        columns = {
            "file_id": F.xxhash64("_metadata.file_path"),
            "row_no": F.col("_metadata.row_index"),
            **columns,
        }
    columns.setdefault(
        "loaded_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    )
    schema = StructType([field for fields in variants.values() for field in fields])
    raw_df = _create_stream_reader(spark, schema, bytes_per_batch).parquet(path)
    return raw_df.select(*(column.alias(name) for name, column in columns.items()))


def _infer_parquet_schema(spark: SparkSession, path: str) -> StructType:
    try:
        return spark.read.parquet(path, mergeSchema=True).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return StructType.fromDDL(FEED_SCHEMA)


def _resolve_column_variants(
    name: str, variants: Sequence[StructField], is_optional: bool
) -> Column:
    """Build an expression that selects whichever variant of the column name is present in each file."""
    cases = []
    for field in variants:
        quoted_name = quoted(field.name)
        sentinel = field.metadata.get("EXISTS_DEFAULT", "NULL")
        cases.append(f"WHEN NOT {quoted_name} <=> {sentinel} THEN {quoted_name}")
        is_optional |= sentinel == "NULL"
    error_suffix = f" has no known heading for {name}. Restart to take up a new one, or make the column optional."
    fallback = (
        "NULL"
        if is_optional
        else f"raise_error(_metadata.file_path || '{error_suffix}')"
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE {fallback} END")


def _create_stream_reader(
    spark: SparkSession, schema: StructType | str, bytes_per_batch: int
) -> DataStreamReader:
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("maxFileAge", "36500d")
    )


def _to_streaming_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob matching only that file, as Spark streams only from folders and globs."""
    location = Location(spark, path).require("Stream input")
    folder, name = posixpath.split(location.path)
    return (
        posixpath.join(folder, f"{{{name}}}") if location.is_file() else location.path
    )
