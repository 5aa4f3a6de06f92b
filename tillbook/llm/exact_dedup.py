"""Exact deduplication using content-defined chunking.

Each text is split into content-defined chunks, each identified by its hash. A document's *manifest* (the ``recipe``
column) is the ordered list of those hashes, under 1% of its size. Chunks that share a hash are compared byte for byte,
so equal manifests guarantee equal texts, and documents can be grouped by manifest without being shuffled.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import split_batches_by_size
from tillbook.llm.documents import (
    document_key,
    doc_id_sort_key,
    join_key_table,
    filter_retained_documents,
    configure_arrow_batch_size,
    to_utf8_bytes,
)
from tillbook.operators.joins import lookup_join
from tillbook.operators.staging import stage

WHITE_SPACE = b" \t\n\v\f\r"
MIN_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 16_384
# A chunk boundary is allowed wherever the hash of the preceding 8 bytes falls in the lowest 1/2048 of its range.
WINDOW_BYTES = 8
CHUNK_BOUNDARY_THRESHOLD = (1 << 64) // 2048


def exact_duplicates(docs: DataFrame, identifier_bytes: int = 12) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of the text
    without whitespace, and ``document_key``. The row with the most code points is kept; ties go to the smallest id.

    Null text is treated as empty, and long texts are compared in full. Null ids sort last. Duplicate rows count towards
    ``group_size``, and only one of any fully tied rows is ``kept``. Other columns are ignored, regardless of their
    names. Empty input gives an empty result.

    :param identifier_bytes: the length of a chunk hash in bytes. If a hash collision is detected, the computation is
        retried with twice the length.
    """
    configure_arrow_batch_size(docs.sparkSession)
    manifests = _build_chunk_manifests(docs, identifier_bytes)
    if _has_hash_collision(docs, manifests, identifier_bytes):
        return exact_duplicates(docs, 2 * identifier_bytes)
    rank_key = F.struct(
        (-F.col("n_chars")).alias("shortness"), doc_id_sort_key().alias("row")
    )
    duplicate_groups = stage(
        manifests.groupBy("recipe")
        .agg(F.count("*").alias("count"), F.min(rank_key)["row"].alias("winner"))
        .where("count > 1")
    )
    group_sizes = duplicate_groups.select("recipe", "count")
    canonical_row = F.coalesce("winner", doc_id_sort_key())
    return lookup_join(
        manifests,
        duplicate_groups,
        ["recipe"],
        spread_by=["row_no"],
        key_counts=group_sizes,
    ).select(
        "doc_id",
        canonical_row["doc_id"].alias("keep_id"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
        (canonical_row["row_no"] == F.col("row_no")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "document_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one unchanged row per group, as selected by :func:`exact_duplicates`."""
    return filter_retained_documents(docs, exact_duplicates(docs))


def split_content_defined_chunks(data: bytes) -> Iterator[bytes]:
    """Split bytes at content-defined boundaries, so that an edit changes only nearby chunks."""
    start = 0
    while len(data) - start > MIN_CHUNK_BYTES:
        min_stop = start + MIN_CHUNK_BYTES
        max_stop = min(start + MAX_CHUNK_BYTES, len(data))
        windows = np.ndarray(
            max_stop - min_stop + 1, "<u8", data, min_stop - WINDOW_BYTES, (1,)
        )
        is_boundary = windows * np.uint64(0x9E3779B97F4A7C15) < CHUNK_BOUNDARY_THRESHOLD
        is_boundary[-1] = True
        stop = min_stop + int(is_boundary.argmax())
        yield data[start:stop]
        start = stop
    if start < len(data):
        yield data[start:]


def _hash_chunk(chunk: bytes, n_bytes: int) -> bytes:
    return hashlib.sha256(chunk).digest()[:n_bytes]


def _build_chunk_manifests(docs: DataFrame, identifier_bytes: int) -> DataFrame:
    @F.arrow_udf("recipe array<binary>, digest binary")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        fingerprints = []
        for text in texts:
            data = text.as_py().translate(None, WHITE_SPACE)
            manifest = [
                _hash_chunk(chunk, identifier_bytes)
                for chunk in split_content_defined_chunks(data)
            ]
            fingerprints.append((manifest, hashlib.sha256(data).digest()))
        return pa.array(
            fingerprints,
            pa.struct({"recipe": pa.list_(pa.binary()), "digest": pa.binary()}),
        )

    df = docs.select(
        "doc_id",
        document_key().alias("document_key"),
        F.zeroifnull(F.length("text")).alias("n_chars"),
        fingerprint_texts(to_utf8_bytes("text")).alias("described"),
    )
    return stage(
        df.select(
            "*", "described.*", F.monotonically_increasing_id().alias("row_no")
        ).drop("described")
    )


def _has_hash_collision(
    docs: DataFrame, manifests: DataFrame, identifier_bytes: int
) -> bool:
    """Check for collisions by comparing the bytes of all chunks whose hash occurs more than once."""
    hash_counts = (
        manifests.select(F.explode("recipe").alias("identifier"))
        .groupBy("identifier")
        .count()
    )
    shared_hashes = stage(hash_counts.where("count > 1").select("identifier"))
    chunks = docs.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        partial(_deduplicate_chunks, identifier_bytes=identifier_bytes),
        "identifier binary, chunk binary",
    )
    distinct_counts = (
        join_key_table(chunks, shared_hashes, "identifier", "left_semi")
        .distinct()
        .groupBy("identifier")
        .count()
    )
    return distinct_counts.where("count > 1").count() > 0


def _deduplicate_chunks(
    batches: Iterator[pa.RecordBatch], identifier_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct chunks of each batch, to reduce shuffle volume for heavily duplicated input."""
    for batch in split_batches_by_size(batches, "text"):
        texts = {
            text.translate(None, WHITE_SPACE) for text in batch["text"].to_pylist()
        }
        chunks = list(
            {chunk for text in texts for chunk in split_content_defined_chunks(text)}
        )
        chunk_hashes = [_hash_chunk(chunk, identifier_bytes) for chunk in chunks]
        yield pa.record_batch(
            {
                "identifier": pa.array(chunk_hashes, "binary"),
                "chunk": pa.array(chunks, "binary"),
            }
        )
