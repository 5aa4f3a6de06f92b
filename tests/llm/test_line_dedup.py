"""Tests for line deduplication and its minimal perfect hash. All texts are synthetic."""

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    add_conflicting_columns,
    write_documents,
)
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_rows,
)
from tillbook.llm import line_dedup, queries
from tillbook.llm.line_dedup import drop_repeated_lines
from tillbook.llm.perfect_hash import PerfectHash

PARAMETRIZE_LOOKUP_STRATEGIES = pytest.mark.parametrize(
    "max_bytes", [1 << 20, -1], ids=["broadcast", "routed"]
)


@pytest.mark.parametrize("n_keys", [1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.random.default_rng(n_keys).integers(-(2**63), 2**63, (n_keys, 2))
    keys[: n_keys // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert perfect_hash.slots(keys + 1).max() < n_keys
    assert 64 * len(perfect_hash.words) <= 3.5 * n_keys + 320


def test_query_matches_sql_definition(spark, sample_dir, tmp_path):
    for data_dir in (sample_dir, write_documents(tmp_path, make_edge_case_documents())):
        assert_matches_sql_definition(
            queries.line_dedup(spark, data_dir), data_dir, "line_dedup"
        )


@PARAMETRIZE_LOOKUP_STRATEGIES
def test_drops_only_lines_meeting_length_and_document_frequency_thresholds(
    spark, max_bytes
):
    shared = "x" * 39 + "é"
    short = "é" * 39
    rare = "r" * 40
    accented = "É" * 40
    rows = [
        (n, f"own {n}\n \t{shared}\r\n{short}\n{rare}\n{rare}\n{accented}\n")
        for n in range(4)
    ]
    rows += [
        (9, f"{shared}\n{short}\n{shared}\n{accented.lower()}"),
        (5, shared.replace("x", "X")),
        (None, shared),
    ]
    deduped_df = drop_repeated_lines(
        documents(spark, rows), max_broadcast_bytes=max_bytes
    )
    expected = [(n, text.replace(f" \t{shared}\r\n", ""), 7, 1) for n, text in rows[:4]]
    expected += [(*rows[4], 4, 0), (5, "", 1, 1), (None, "", 1, 1)]
    assert_same_rows(
        collect_rows(deduped_df, "doc_id", "text", "n_lines", "n_dropped"), expected
    )


def test_sharding_and_salting_do_not_change_results(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 10)
    skewed_rows = [
        (100 + n, "\n".join(f"{line:040}" for line in (0, n % 7, n % 11)))
        for n in range(90)
    ]
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_documents() + skewed_rows)
    )
    results = [
        drop_repeated_lines(
            docs, lines_per_shard=shard_size, max_broadcast_bytes=max_bytes
        )
        for shard_size, max_bytes in ((1000, 1 << 20), (1, 1 << 20), (3, 0))
    ]
    assert results[0].columns == [*docs.columns, "n_dropped"]
    unsharded, *sharded = (
        collect_rows(result, "doc_id", "text", "n_lines", "n_dropped", "key")
        for result in results
    )
    for rows in sharded:
        assert_same_rows(rows, unsharded)


@PARAMETRIZE_LOOKUP_STRATEGIES
def test_empty_input_returns_no_rows(spark, max_bytes):
    assert (
        drop_repeated_lines(
            documents(spark, []), max_broadcast_bytes=max_bytes
        ).collect()
        == []
    )
