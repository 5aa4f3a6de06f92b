"""Read delivered files into a DataFrame of ``file_id``, ``file_name`` and ``content``.

Deliveries are either a folder of files or, to avoid the small files problem, a Parquet archive with those columns.
Processing is parallelized across files; only large CSV files are split.
"""

import json
import logging
import re
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import size_in_bytes
from tillbook.operators.ordered import count_before, with_window_measures
from tillbook.operators.staging import stage
from tillbook.sources.csv_parts import PART_BYTES, read_in_parts
from tillbook.storage.files import Location

log = logging.getLogger(__name__)

DELIVERY_COLUMNS = ("file_id", "file_name", "content")

# Decoding costs far more per byte than scanning, so it uses smaller partitions.
BYTES_PER_TASK = 16 * 1024**2
# Conservative upper bound: Parquet writers close row groups well below this size.
MAX_ROW_GROUP_BYTES = 1024**3
# CSV files larger than this multiple of the part size are split.
MAX_WHOLE_FILE_PARTS = 8
MAX_NAMES_PER_WARNING = 20


class DeliveryFolder(NamedTuple):
    """A folder at ``path``, searched recursively for files with a case-insensitive ``extension``."""

    path: str
    extension: str

    @property
    def options(self) -> dict[str, str]:
        """Spark reader options that select the matching files."""
        extension_glob = "".join(
            f"[{letter.lower()}{letter.upper()}]" for letter in self.extension
        )
        return {"pathGlobFilter": f"*.{extension_glob}", "recursiveFileLookup": "true"}

    def read(self, spark: SparkSession) -> DataFrame:
        """Load each file's ``path``, ``length`` and ``content`` with Spark's ``binaryFile`` reader."""
        return spark.read.load(self.path, "binaryFile", **self.options)

    def passed_over(self, spark: SparkSession, warn: bool = False) -> DataFrame:
        """Return the ``path`` and ``content`` of entries that Spark's reader skips.

        ``content`` is empty for zero-byte files. It is null for hidden files and folders (those with a leading dot
        or underscore), such as incomplete uploads.
        """
        files = self.read(spark)
        # Serialize to JSON to fetch the session's cached file listing in a single Py4J call.
        to_json = getattr(
            spark._jvm, "com.fasterxml.jackson.databind.ObjectMapper"
        )().writeValueAsString
        input_urls = json.loads(to_json(files._jdf.inputFiles()))
        hidden_paths = Location(spark, self.path).hidden_entries(f".{self.extension}")
        paths = [
            *(re.sub(r"^([\w+.-]+:)///", r"\1/", unquote(url)) for url in input_urls),
            *hidden_paths,
        ]
        contents = pa.array(
            [b""] * len(input_urls) + [None] * len(hidden_paths), pa.binary()
        )
        candidates = spark.createDataFrame(
            pa.table({"path": pa.array(paths, pa.string()), "content": contents})
        )
        skipped = stage(candidates.join(files.select("path"), "path", "left_anti"))
        if warn and (examples := skipped.orderBy("path").take(MAX_NAMES_PER_WARNING)):
            log.warning(
                "%d empty or hidden file(s): %s",
                skipped.count(),
                ", ".join(row.path for row in examples),
            )
        return skipped


def is_archive(path: str) -> bool:
    """Check whether ``path`` refers to a Parquet archive rather than a folder of delivered files."""
    return str(path).rstrip("/").endswith(".parquet")


def read_deliveries(
    spark: SparkSession, path: str, extension: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Read deliveries from a Parquet archive, or recursively from a folder by case-insensitive ``extension``.

    Files in a folder are numbered from 1 in path order, which defines their source order. Empty and hidden files
    also get a row so that they appear in reports. Large CSV files are split into one row per
    :mod:`part <tillbook.sources.csv_parts>`. Raises ``FileNotFoundError`` immediately if the path does not exist.
    """
    path = Location(spark, path).require("Deliveries").path
    if is_archive(path):
        return repartition_deliveries(
            spark.read.parquet(path).select(*DELIVERY_COLUMNS)
        )
    folder = DeliveryFolder(path, extension)
    files = folder.read(spark).unionByName(
        folder.passed_over(spark, warn=True), allowMissingColumns=True
    )
    listing = with_window_measures(
        files.select("path", "length"), [], ["path"], earlier=count_before()
    )
    file_ids = stage(
        listing.selectExpr("earlier + 1 AS file_id", "path AS file_name", "length")
    )

    def add_file_ids(df: DataFrame) -> DataFrame:
        return (
            df.withColumnRenamed("path", "file_name")
            .join(file_ids, "file_name", "left")
            .select(*DELIVERY_COLUMNS)
        )

    is_large = F.col("length") > MAX_WHOLE_FILE_PARTS * part_bytes
    if extension != "csv" or file_ids.where(is_large).isEmpty():
        return add_file_ids(files)
    lines = spark.read.text(path, lineSep="\n", **folder.options)
    parts = read_in_parts(
        lines.where(F.col("_metadata.file_size") > MAX_WHOLE_FILE_PARTS * part_bytes),
        part_bytes,
    )
    small_files = add_file_ids(files.where(F.col("length").isNull() | ~is_large))
    return small_files.unionByName(
        parts.join(file_ids.where(is_large).drop("length"), "file_name"),
        allowMissingColumns=True,
    )


def repartition_deliveries(deliveries: DataFrame) -> DataFrame:
    """Repartition files across all cores, unless the input is large enough for row groups to provide parallelism."""
    cores = deliveries.sparkSession.sparkContext.defaultParallelism
    size = size_in_bytes(deliveries)
    if size > cores * MAX_ROW_GROUP_BYTES:
        return deliveries
    return deliveries.repartition(max(cores, size // BYTES_PER_TASK), "file_id")
