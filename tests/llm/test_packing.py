"""Tests for sequence packing against the tokenizer and a deficit round-robin simulation. All texts are synthetic."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.tables import read_rows
from tillbook.llm import queries, tokenizing
from tillbook.llm.packing import DEFAULT_TOKENIZER, assemble_sequences, pack_documents
from tillbook.llm.round_robin import UNITS_PER_TOKEN, RoundRobin


def read_tokenizer_definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(DEFAULT_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def group_pieces_by_sequence(pieces, window):
    """Group pieces by sequence, asserting that they are contiguous and that all sequences but the last are full."""
    sequences, position = defaultdict(list), 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, window)
        assert 0 < piece.length <= window - piece.offset
        position += piece.length
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 900)
    reference = Tokenizer.from_str(read_tokenizer_definition(name))
    cached = tokenizing.WordTokenizer(read_tokenizer_definition(name))
    rng = random.Random(0)
    fragments = [
        *"    \n\t\r\x85\xa0\u2003\u3000\x1c\x00aBé中😀7.'¿",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|",
    ]
    for batch_size in (0, 1, 500, 500, 500, 500):
        texts = [
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randrange(14)))
                for _ in range(batch_size)
            ),
        ]
        token_ids, counts = cached.encode([text.encode() for text in texts])
        actual = [part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]


@pytest.mark.parametrize(
    "weights", [(1, 1, 1, 1, 1), (50, 7, 0.1, 3, 2), (0, 1, 0, 5, 0)]
)
def test_output_positions_match_sequential_deficit_round_robin(weights):
    lengths, window = (400, 37, 90, 0, 5), 16
    remaining = list(lengths)
    deficits = [0] * 5
    output = []
    while any(remaining):
        shares = [
            weight * bool(n_tokens) for weight, n_tokens in zip(weights, remaining)
        ]
        shares = np.cumsum(
            shares
            if any(shares)
            else [
                length * bool(n_tokens) for length, n_tokens in zip(lengths, remaining)
            ]
        )
        for queue, quantum in enumerate(
            np.diff(np.rint(shares / shares[-1] * window * UNITS_PER_TOKEN), prepend=0)
        ):
            deficits[queue] += quantum
            while remaining[queue] and deficits[queue] >= UNITS_PER_TOKEN:
                remaining[queue], deficits[queue] = (
                    remaining[queue] - 1,
                    deficits[queue] - UNITS_PER_TOKEN,
                )
                output.append(queue)
    schedule = RoundRobin.over(lengths, weights, window)
    for queue, length in enumerate(lengths):
        expected = [
            position
            for position, source_queue in enumerate(output)
            if source_queue == queue
        ]
        assert schedule.output_positions(queue, np.arange(length)).tolist() == expected


def test_packs_all_sample_tokens_and_preserves_source_mix_per_sequence(
    spark, sample_dir, ids_of
):
    tokens_by_doc = {
        doc["doc_id"]: np.array(ids_of(doc["text"]), "<u4")
        for doc in read_rows(sample_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    packed_counts = Counter()
    source_totals = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
        source_totals[piece.source] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for sequence in group_pieces_by_sequence(pieces, 1024)[:-1]:
        for source, total in source_totals.items():
            share = (
                sum(piece.length for piece in sequence if piece.source == source) / 1024
            )
            assert share == pytest.approx(total / source_totals.total(), abs=0.01)


def test_sequences_follow_target_weights_until_source_is_exhausted(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 20), None, ("web", None, "unlisted")[n % 3])
        for n in range(60)
    ]
    pieces = pack_documents(
        documents(spark, rows), window=40, weights={"web": 1, None: 3}
    ).collect()
    source_counts = [
        Counter(p.source for p in sequence for _ in range(p.length))
        for sequence in group_pieces_by_sequence(pieces, 40)
    ]
    n_mixed_sequences = sum(counts[None] for counts in source_counts) // 30
    assert (
        source_counts[:n_mixed_sequences] == [{None: 30, "web": 10}] * n_mixed_sequences
    )
    assert source_counts[n_mixed_sequences + 2] == {"web": 40} and source_counts[
        -2
    ] == {"unlisted": 40}


def test_edge_case_documents_round_trip_through_packing(spark, as_if_large, ids_of):
    rows = make_edge_case_documents()
    pieces_df = pack_documents(
        add_conflicting_columns(documents(spark, rows)), window=500, max_queues=2
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df, 500).collect()
    }
    pieces = pieces_df.collect()
    restored = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens = sequences[piece.sequence_id].input_ids[
            piece.offset : piece.offset + piece.length
        ]
        restored[piece.doc_id, piece.source, piece.queue_start] += tokens
    actual = Counter(
        (doc_id, *token_ids) for (doc_id, *_), token_ids in restored.items()
    )
    assert actual == Counter((doc_id, *ids_of(text)) for doc_id, text, *_ in rows)
    for sequence_id, sequence in enumerate(group_pieces_by_sequence(pieces, 500)):
        assert sequences[sequence_id].piece_lengths == [
            piece.length for piece in sequence
        ]


@pytest.mark.parametrize(
    ("n_empty_texts", "expected"),
    [(0, []), (3, [[0, 0, 0, 9, 9, 9]]), (4, [[0, 0, 0, 0]])],
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_empty_texts, expected
):
    pieces_df = pack_documents(documents(spark, [(1, None)] * n_empty_texts), window=6)
    assert [
        row.input_ids
        for row in assemble_sequences(pieces_df, 6, padding_id=9).collect()
    ] == expected
