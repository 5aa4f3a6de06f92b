"""Pack documents into training sequences that each match the target source proportions.

Each source's documents form a token queue. The queues are interleaved with deficit round-robin, and the output is split
into context windows. A document's queue offset determines the output position of all its tokens, so texts are tokenized
once and chunked within their partition. Tokens are shuffled only when full sequences are assembled.
"""

import os
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    split_at_offsets,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_size,
)
from tillbook.llm.documents import configure_arrow_batch_size, to_utf8_bytes
from tillbook.llm.round_robin import RoundRobin
from tillbook.llm.tokenizing import WordTokenizer
from tillbook.operators.joins import lookup_join
from tillbook.operators.staging import stage

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
QUEUED_SCHEMA = "doc_id long, source string, queue long, task long, before long, doc_tokens long, ids binary"
PIECE_SCHEMA = (
    "doc_id long, source string, queue_start long, doc_tokens long, "
    "start long, length long, sequence_id long, offset long, token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 1024,
    separator_id: int = 0,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = 64,
) -> DataFrame:
    """Split documents (``doc_id``, ``text``, ``source``) into pieces assigned to sequences of ``window`` tokens.

    Each piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is placed at
    ``offset`` in ``sequence_id``. Its ``token_ids`` are little-endian 32-bit integers. All sequences but the last are
    full. Each matches the target proportions to within a few tokens, until a source is exhausted and its share is
    redistributed. Queues preserve input order, so randomize the input first if needed.

    ``separator_id`` is appended to every document, so a null or empty text yields only that token. Long texts span as
    many sequences as needed. Null is treated as its own source. Rows with null or duplicate IDs are packed separately
    and can be distinguished by ``queue_start``, the document's offset in its queue. Other columns are ignored,
    regardless of name. Empty input produces no pieces.

    :param tokenizer_file: path to a ``tokenizers`` JSON file on the driver; defaults to one in ``$TOKENIZER_DIR``.
    :param weights: target proportions by source; unlisted sources are packed last. Defaults to the corpus proportions.
    :param max_queues: without ``weights``, how many top sources by document count get a queue; the rest share another.
    """
    if window < 1 or min((weights or {None: 0}).values()) < 0:
        raise ValueError("The window must hold a token, and no weight can be negative")
    configure_arrow_batch_size(docs.sparkSession)
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    id_type = np.min_scalar_type(
        max(separator_id, *Tokenizer.from_str(definition).get_vocab().values())
    )
    if weights is None:
        top_sources = (
            docs.groupBy("source")
            .count()
            .orderBy(F.desc("count"), "source")
            .take(max_queues)
        )
        sources = [row.source for row in top_sources]
    else:
        sources = sorted(weights, key=weights.get, reverse=True)
    queue_cases = (
        F.when(F.col("source").eqNullSafe(source), queue_id)
        for queue_id, source in enumerate(sources)
    )
    queue = F.coalesce(*queue_cases, F.lit(len(sources))).cast("long")

    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    enqueue = partial(
        _tokenize_and_enqueue,
        definition=broadcast_definition,
        separator_id=separator_id,
        id_type=id_type,
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        "source",
        queue.alias("queue"),
        to_utf8_bytes("text").alias("text"),
    )
    tokenized = stage(texts.mapInArrow(enqueue, QUEUED_SCHEMA))
    preceding_tasks = (
        Window.partitionBy("queue")
        .orderBy("task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    task_offsets = stage(
        tokenized.groupBy("queue", "task")
        .agg(F.sum("doc_tokens").alias("task_tokens"))
        .withColumn(
            "task_start", F.zeroifnull(F.sum("task_tokens").over(preceding_tasks))
        )
    )
    tokens_by_queue = dict(task_offsets.groupBy("queue").sum("task_tokens").collect())
    lengths = [tokens_by_queue.get(queue_id, 0) for queue_id in range(len(sources) + 1)]
    schedule = RoundRobin.over(
        lengths, lengths if weights is None else [*map(weights.get, sources), 0], window
    )
    return (
        lookup_join(
            tokenized, task_offsets, ["queue", "task"], "inner", spread_by=["before"]
        )
        .selectExpr(
            "doc_id",
            "source",
            "task_start + before AS queue_start",
            "doc_tokens",
            "queue",
            "ids",
        )
        .mapInArrow(
            partial(_split_into_pieces, turns=schedule, window=window, id_type=id_type),
            PIECE_SCHEMA,
        )
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return ``input_ids`` for each ``sequence_id``, with the ``piece_lengths`` needed to build an attention mask.

    A short sequence is padded to ``window``, unless its length is a power of two.
    """

    @F.arrow_udf("array<int>")
    def build_input_ids(sequences: pa.Array) -> pa.Array:
        concatenated = (
            np.frombuffer(b"".join(parts.as_py()), "<i4") for parts in sequences
        )
        return pa.array(
            [_pad_sequence(ids, window, padding_id) for ids in concatenated],
            pa.list_(pa.int32()),
        )

    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        build_input_ids("pieces.token_ids").alias("input_ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )


def _pad_sequence(ids: np.ndarray, window: int, padding_id: int) -> np.ndarray:
    if len(ids) == window or len(ids).bit_count() == 1:
        return ids
    return np.pad(ids, (0, window - len(ids)), constant_values=padding_id)


def _tokenize_and_enqueue(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    separator_id: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and record its partition-local queue offset, in tokens, as ``before``."""
    tokenizer, tokens_by_queue = None, {}
    for batch in split_batches_by_size(batches, "text"):
        tokenizer = tokenizer or WordTokenizer(definition.value)
        ids, counts = tokenizer.encode(batch["text"].to_pylist())
        ids = np.insert(ids, np.cumsum(counts), separator_id).astype(id_type)
        counts = counts + 1
        local_offsets = []
        for queue_id, count in zip(batch["queue"].to_pylist(), counts.tolist()):
            local_offsets.append(tokens_by_queue.get(queue_id, 0))
            tokens_by_queue[queue_id] = local_offsets[-1] + count
        partition_ids = np.full(len(counts), TaskContext.get().partitionId())
        new_columns = {
            "task": partition_ids,
            "before": local_offsets,
            "doc_tokens": counts,
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "source", "queue")}
            | new_columns
            | {"ids": split_at_offsets(ids, lengths_to_offsets(counts) * ids.itemsize)}
        )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], turns: RoundRobin, window: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "ids"):
        queue_ids = batch["queue"].to_numpy()
        for queue_id in np.unique(queue_ids):
            yield _pack_queue_chunks(
                batch.filter(queue_ids == queue_id), queue_id, turns, window, id_type
            )


def _pack_queue_chunks(
    docs: pa.RecordBatch,
    queue_id: int,
    turns: RoundRobin,
    window: int,
    id_type: np.dtype,
) -> pa.RecordBatch:
    """Split one queue's tokens into pieces at document, scheduling round and window boundaries."""
    doc_tokens = docs["doc_tokens"].to_numpy()
    doc_starts = lengths_to_offsets(doc_tokens)
    queue_offsets = concat_ranges(docs["queue_start"].to_numpy(), doc_tokens)
    boundaries = np.union1d(
        doc_starts,
        np.flatnonzero(np.diff(turns.rounds_of(queue_id, queue_offsets))) + 1,
    )
    # A queue emits at most one window of tokens per round, so each span crosses at most one window boundary.
    window_ends = (
        boundaries[:-1]
        + window
        - turns.output_positions(queue_id, queue_offsets[boundaries[:-1]]) % window
    )
    boundaries = np.union1d(boundaries, window_ends[window_ends < boundaries[1:]])

    starts = boundaries[:-1]
    doc_idx = np.searchsorted(doc_starts, starts, side="right") - 1
    positions = turns.output_positions(queue_id, queue_offsets[starts])
    ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), id_type).astype("<u4")
    return pa.record_batch(
        {
            **{
                name: docs[name].take(doc_idx)
                for name in ("doc_id", "source", "queue_start", "doc_tokens")
            },
            "start": starts - doc_starts[doc_idx],
            "length": np.diff(boundaries),
            "sequence_id": positions // window,
            "offset": positions % window,
            "token_ids": split_at_offsets(ids, boundaries * ids.itemsize),
        }
    )
