"""Deduplicate lines shared by many documents, such as licence notices and navigation text.

Lines are counted by shuffling only their 128-bit hashes. Frequent lines are partitioned into shards, and in each shard
a minimal perfect hash function indexes three flat arrays: fingerprints, document counts and owner document ids.
Documents then probe those arrays, so the text of individual lines is never joined or shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import split_batches_by_size
from tillbook.llm.documents import (
    document_key,
    configure_arrow_batch_size,
    to_utf8_bytes,
)
from tillbook.llm.perfect_hash import PerfectHash
from tillbook.operators.joins import lookup_join
from tillbook.operators.staging import stage

SHARD_ARRAYS = ("words", "level_words", "fingerprints", "counts", "owners")
# Three 64-bit array entries plus the per-line overhead of the perfect hash function.
BYTES_PER_LINE = 25
PROBES_PER_TASK = 1_000_000
# Represents a null doc_id and sorts before all other ids.
NULL_ID_SENTINEL = -(1 << 63)
CLEANED_SCHEMA = "text binary, n_lines long, n_dropped long"

Shard = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class LineIndex:
    """Index of the repeated lines in a corpus, materialized as a table with one row of arrays per shard."""

    shards: DataFrame
    n_shards: int
    n_lines: int
    min_chars: int


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    lines_per_shard: int = 250_000,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove repeated lines from ``docs`` and add ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A to Z. A line of at least
    ``min_chars`` code points that occurs in at least ``min_documents`` rows is kept only in the row with the largest
    ``doc_id`` among them. The index is broadcast if it fits in ``max_broadcast_bytes``. Otherwise, line hashes are
    shuffled to the index shards, and documents are shuffled at most once to join with the line numbers to drop.

    Null or empty text counts as one empty line and is returned empty; long text is processed in full. Duplicate rows
    are counted separately, and rows tied for the largest id all keep the line. Null ids sort first. Other columns pass
    through unless they share a name with an output column. Empty input produces an empty DataFrame.
    """
    configure_arrow_batch_size(docs.sparkSession)
    index = index_lines(docs, min_chars, min_documents, lines_per_shard)
    probe = (
        _probe_broadcast_index
        if index.n_lines * BYTES_PER_LINE <= max_broadcast_bytes
        else _probe_partitioned_index
    )
    keyed_df = docs.select(
        F.struct("*").alias("document"),
        document_key().alias("key"),
        to_utf8_bytes("text").alias("text"),
    )
    probed_df, cleaned_col = probe(keyed_df, index, min_documents)
    document = F.col("document").withField("text", cleaned_col["text"].cast("string"))
    document = document.withField("n_lines", cleaned_col["n_lines"]).withField(
        "n_dropped", cleaned_col["n_dropped"]
    )
    return probed_df.select(document.alias("document")).select("document.*")


def index_lines(
    docs: DataFrame, min_chars: int, min_documents: int, lines_per_shard: int
) -> LineIndex:
    """Compute each distinct line's document frequency and index those in at least ``min_documents`` documents."""
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("key"), to_utf8_bytes("text").alias("text")
    )
    repeated_df = stage(
        _build_line_hash_df(texts_df, min_chars, once_per_document=True)
        .groupBy("hash", "fingerprint")
        .agg(
            F.count("*").alias("count"),
            F.coalesce(F.max("key"), F.lit(NULL_ID_SENTINEL)).alias("owner"),
        )
        .where(F.col("count") >= min_documents)
    )
    n_lines = repeated_df.count()
    n_shards = n_lines // lines_per_shard + 1
    schema = ", ".join(
        ["shard long", *(f"{name} array<long>" for name in SHARD_ARRAYS)]
    )
    by_shard = repeated_df.withColumn("shard", F.pmod("hash", F.lit(n_shards))).groupBy(
        "shard"
    )
    return LineIndex(
        stage(by_shard.applyInArrow(_build_shard, schema)), n_shards, n_lines, min_chars
    )


def _probe_broadcast_index(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> tuple[DataFrame, Column]:
    shard_table = index.shards.toArrow()
    n_shards = index.n_shards
    min_chars = index.min_chars
    shards_bc = docs.sparkSession.sparkContext.broadcast(
        {
            shard_id: _get_shard(shard_table, row)
            for row, shard_id in enumerate(shard_table["shard"].to_pylist())
        }
    )

    @F.arrow_udf(CLEANED_SCHEMA)
    def clean(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        rows, line_numbers, hashes = _hash_lines(texts, min_chars)
        line_doc_ids = _to_numeric_ids(doc_ids)[rows]
        shard_ids = hashes[:, 0] % n_shards
        drop_mask = np.zeros(len(rows), bool)
        for shard_id, shard in shards_bc.value.items():
            in_shard = shard_ids == shard_id
            drop_mask[in_shard] = _should_drop_line(
                shard, hashes[in_shard], line_doc_ids[in_shard], min_documents
            )
        offsets = np.searchsorted(rows[drop_mask], np.arange(len(texts) + 1))
        to_drop = line_numbers[drop_mask].tolist()
        return _remove_lines(
            texts, [to_drop[start:stop] for start, stop in pairwise(offsets)]
        )

    return docs, clean("key.doc_id", "text")


def _probe_partitioned_index(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> tuple[DataFrame, Column]:
    def find_lines_to_drop(probes: pa.Table, shard: pa.Table) -> pa.Table:
        lines = probes.select(["key", "line_no"])
        if not probes.num_rows or not shard.num_rows:
            return lines.slice(0, 0)
        doc_ids = _to_numeric_ids(probes["key"].combine_chunks().field("doc_id"))
        return lines.filter(
            _should_drop_line(
                _get_shard(shard, 0),
                _stack_hash_columns(probes),
                doc_ids,
                min_documents,
            )
        )

    @F.arrow_udf(CLEANED_SCHEMA)
    def clean(texts: pa.Array, lines_to_drop: pa.Array) -> pa.Array:
        return _remove_lines(texts.to_pylist(), lines_to_drop.to_pylist())

    hashes_df = _build_line_hash_df(
        docs.select("key", "text"), index.min_chars, once_per_document=False
    )
    probes_df = stage(
        hashes_df.withColumns(
            {
                "shard": F.pmod("hash", F.lit(index.n_shards)),
                "task": F.spark_partition_id(),
            }
        )
    )
    salts_df = stage(
        probes_df.groupBy("shard")
        .count()
        .withColumn("salts", F.ceil(F.col("count") / PROBES_PER_TASK))
    )
    probes_df = lookup_join(
        probes_df,
        salts_df,
        ["shard"],
        spread_by=["key", "task"],
        key_counts=salts_df.drop("salts"),
    )
    shards_df = index.shards.join(
        salts_df.selectExpr("shard", "explode(sequence(0, salts - 1)) AS salt"), "shard"
    )
    lines_to_drop_df = (
        probes_df.select(
            *hashes_df.columns,
            "shard",
            F.pmod(F.xxhash64("key", "task"), "salts").alias("salt"),
        )
        .groupBy("shard", "salt")
        .cogroup(shards_df.groupBy("shard", "salt"))
        .applyInArrow(find_lines_to_drop, probes_df.select("key", "line_no").schema)
        .groupBy("key")
        .agg(F.collect_set("line_no").alias("lost"))
    )
    return docs.join(lines_to_drop_df, "key", "left"), clean("text", "lost")


def _build_line_hash_df(
    texts_df: DataFrame, min_chars: int, once_per_document: bool
) -> DataFrame:
    """Return the document ``key``, line number and both hash halves for lines of at least ``min_chars`` characters."""
    schema = f"key {texts_df.schema['key'].dataType.simpleString()}, line_no long, hash long, fingerprint long"
    return texts_df.mapInArrow(
        partial(_hash_batches, min_chars=min_chars, once=once_per_document), schema
    )


def _hash_batches(
    batches: Iterator[pa.RecordBatch], min_chars: int, once: bool
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        rows, line_numbers, hashes = _hash_lines(
            batch["text"].to_pylist(), min_chars, once
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "line_no": line_numbers,
                "hash": hashes[:, 0],
                "fingerprint": hashes[:, 1],
            }
        )


def _hash_lines(
    texts: Sequence[bytes], min_chars: int, once: bool = False
) -> tuple[np.ndarray, ...]:
    """Return row indices, line numbers and hashes for lines of at least ``min_chars`` characters.

    If ``once`` is set, lines are deduplicated within each text.
    """
    rows, line_numbers, digests = [], [], []
    for row, text in enumerate(texts):
        lines = enumerate(map(bytes.strip, text.lower().split(b"\n")))
        long_lines = [
            (line, line_no)
            for line_no, line in lines
            if len(line.decode(errors="replace")) >= min_chars
        ]
        for line, line_no in dict(long_lines).items() if once else long_lines:
            rows.append(row)
            line_numbers.append(line_no)
            digests.append(xxhash.xxh3_128_digest(line))
    return (
        np.array(rows, np.int64),
        np.array(line_numbers, np.int64),
        np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2),
    )


def _stack_hash_columns(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["hash"].to_numpy(), lines["fingerprint"].to_numpy()])


def _to_numeric_ids(doc_ids: pa.Array) -> np.ndarray:
    return doc_ids.cast(pa.int64()).fill_null(NULL_ID_SENTINEL).to_numpy()


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = _stack_hash_columns(lines)
    perfect_hash = PerfectHash.build(hashes)
    by_slot = lines.take(np.argsort(perfect_hash.slots(hashes)))
    arrays = [
        *perfect_hash,
        *(by_slot[name].to_numpy() for name in ("fingerprint", "count", "owner")),
    ]
    return pa.table(
        {
            "shard": lines["shard"][:1],
            **{name: [array] for name, array in zip(SHARD_ARRAYS, arrays)},
        }
    )


def _get_shard(shards: pa.Table, row: int) -> Shard:
    return {name: shards[name][row].values.to_numpy() for name in SHARD_ARRAYS}


def _should_drop_line(
    shard: Shard, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
) -> np.ndarray:
    slots = PerfectHash(shard["words"], shard["level_words"]).slots(hashes)
    is_indexed = (slots >= 0) & (shard["fingerprints"][slots] == hashes[:, 1])
    return (
        is_indexed
        & (shard["counts"][slots] >= min_documents)
        & (shard["owners"][slots] != doc_ids)
    )


def _remove_lines(
    texts: Sequence[bytes], lines_to_drop: Sequence[list[int] | None]
) -> pa.StructArray:
    def drop_lines(text: bytes, to_drop: set[int]) -> bytes:
        return b"\n".join(
            line
            for line_no, line in enumerate(text.split(b"\n"))
            if line_no not in to_drop
        )

    fields = [
        pa.array(
            (
                drop_lines(text, set(to_drop)) if to_drop else text
                for text, to_drop in zip(texts, lines_to_drop)
            ),
            pa.binary(),
        ),
        pa.array([text.count(b"\n") + 1 for text in texts], pa.int64()),
        pa.array([len(to_drop or ()) for to_drop in lines_to_drop], pa.int64()),
    ]
    return pa.StructArray.from_arrays(fields, ["text", "n_lines", "n_dropped"])
