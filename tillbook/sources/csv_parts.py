"""Split large CSV files into parts that can be parsed in parallel.

A quoted line break does not end a record, and a task that starts mid-file cannot know whether it is inside quotes.
Each block of lines is therefore summarized for both starting states. A sequential scan of a file's summaries, a few
bytes per block, then resolves the actual state. A block that starts inside quotes is merged with the previous one.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.staging import stage
from tillbook.sources.csv_syntax import RECORD, has_closed_quotes

PART_BYTES = 4 * 1024**2


def read_in_parts(lines: DataFrame, part_bytes: int) -> DataFrame:
    """Split files at record boundaries into ``file_name`` and ``content`` rows. Each part starts with the header.

    ``records_before`` is the number of data records in preceding parts, or null for the part with the original header.

    :param lines: output of Spark's text reader, split on line feeds only.
    """
    blocks = stage(_group_lines_into_blocks(lines, part_bytes))
    offsets = stage(_compute_record_offsets(blocks))
    with_offsets = blocks.join(offsets, ["file_name", "position"])
    sorted_texts = F.array_sort(F.collect_list(F.struct("position", "text")))["text"]
    merged = (
        with_offsets.where("shared")
        .groupBy("file_name", "earlier")
        .agg(F.array_join(sorted_texts, "").alias("text"))
    )
    parts = stage(
        with_offsets.where("NOT shared").select(*merged.columns).union(merged)
    )

    header = F.regexp_extract("text", RECORD, 0).alias("header")
    needs_header = F.col("earlier") > 0
    return parts.join(
        stage(parts.where(~needs_header).select("file_name", header)), "file_name"
    ).select(
        "file_name",
        F.concat_ws("\r\n", F.when(needs_header, F.col("header")), "text")
        .cast("binary")
        .alias("content"),
        F.when(needs_header, F.col("earlier") - 1).alias("records_before"),
    )


def _group_lines_into_blocks(lines: DataFrame, part_bytes: int) -> DataFrame:
    """Concatenate consecutive lines into ``text`` blocks, with ``position`` as the sort key within each file."""

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["line"]).cast(pa.int64())
            with_block_ids = pa.table(batch).append_column(
                "run", pc.divide(pc.cumulative_sum(sizes), part_bytes)
            )
            blocks = with_block_ids.group_by(["url", "split", "run"], use_threads=False)
            blocks = blocks.aggregate([("line_no", "min"), ("line", "list")])
            texts = pc.binary_join(blocks["line_list"], b"\n")
            yield from blocks.select(["url", "split", "line_no_min"]).append_column(
                "text", texts
            ).to_batches()

    # A single task reads each split sequentially, so the IDs increase in line order.
    numbered_lines = lines.selectExpr(
        "_metadata.file_path AS url",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_no",
        "binary(value) AS line",
    )
    return numbered_lines.mapInArrow(
        concat_lines, "url string, split long, line_no_min long, text binary"
    ).select(
        F.url_decode(F.replace("url", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.array("split", "line_no_min").alias("position"),
        F.concat(F.col("text").cast("string"), F.lit("\n")).alias("text"),
    )


def _compute_record_offsets(blocks: DataFrame) -> DataFrame:
    """Per block, count records in ``earlier`` parts (header included) and flag multi-block parts as ``shared``."""

    def summarize_block(text: Column) -> Column:
        return F.struct(
            (~has_closed_quotes(text)).alias("open"),
            F.regexp_count(text, F.lit(RECORD)).alias("records"),
        )

    def resolve_offsets(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["position"])
        in_quotes = False
        record_count = 0
        for index, row in enumerate(rows):
            row["earlier"] = rows[index - 1]["earlier"] if in_quotes else record_count
            row["shared"] = index > 0 and row["earlier"] == rows[index - 1]["earlier"]
            if row["shared"]:
                rows[index - 1]["shared"] = True
            summary = row["from_inside" if in_quotes else "from_outside"]
            in_quotes, record_count = (
                summary["open"],
                record_count + summary["records"] - in_quotes,
            )
        return pa.Table.from_pylist(rows).select(
            ["file_name", "position", "earlier", "shared"]
        )

    text = F.col("text")
    summaries = {
        "from_outside": summarize_block(text),
        "from_inside": summarize_block(F.concat(F.lit('"'), text)),
    }
    by_file = blocks.withColumns(summaries).drop("text").groupBy("file_name")
    return by_file.applyInArrow(
        resolve_offsets,
        "file_name string, position array<long>, earlier long, shared boolean",
    )
