"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison. All texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    find_connected_components,
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import read_rows
from tillbook.llm import queries, simhash
from tillbook.llm.arrays import label_connected_components
from tillbook.llm.bk_trees import Forest, hamming_distance
from tillbook.llm.simhash import (
    drop_near_duplicates,
    link_similar_fingerprints,
    simhash_groups,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(1, len(words) - 2)) if words
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_near_duplicates(rows):
    fingerprints = [reference_simhash(text) for _, text, *_ in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    member_ids = {
        n: {rows[member][0] for member in group} - {None}
        for n, group in find_connected_components(range(len(rows)), edges).items()
    }
    return [
        (row[0], f"{fingerprints[n]:016x}", min(member_ids[n], default=None))
        for n, row in enumerate(rows)
    ]


def generate_clustered_fingerprints():
    """Generate fingerprints in one dense cluster and several sparse ones."""
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(20)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for centre in centres * 10 + centres[:1] * 400
    }
    return np.array(list(fingerprints), np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_search_returns_exactly_same_tree_nodes_within_radius(radius):
    fingerprints = generate_clustered_fingerprints()
    tree_sizes = np.array([1, 200, len(fingerprints) - 201])
    tree_ids = np.repeat(np.arange(3), tree_sizes)
    actual = np.column_stack(
        Forest.grow(fingerprints, tree_sizes).search(fingerprints, tree_ids, radius)
    )
    expected = np.argwhere(
        (hamming_distance(fingerprints[:, None], fingerprints) <= radius)
        & (tree_ids[:, None] == tree_ids)
    )
    assert sorted(actual.tolist()) == expected.tolist()


def test_connected_components_are_labelled_with_min_node_id():
    edges = np.random.default_rng(0).integers(500, size=(400, 2))
    expected = [
        min(group)
        for group in find_connected_components(range(500), edges.tolist()).values()
    ]
    assert label_connected_components(500, *edges.T).tolist() == expected


@pytest.mark.parametrize(
    ("tree_size", "broadcast_limit"), [(1024, "10MB"), (150, "-1")]
)
def test_splitting_oversized_shards_preserves_connected_components(
    spark, configure, tree_size, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    fingerprints = generate_clustered_fingerprints()
    df = spark.createDataFrame(
        [(value,) for value in fingerprints.tolist()], "fingerprint long"
    )
    all_edges = fingerprints[
        np.argwhere(
            np.triu(hamming_distance(fingerprints[:, None], fingerprints) <= 3, 1)
        )
    ].tolist()
    edges = collect_rows(link_similar_fingerprints(df, 3, tree_size))
    assert find_connected_components(
        fingerprints.tolist(), edges
    ) == find_connected_components(fingerprints.tolist(), all_edges) and len(
        edges
    ) < len(
        all_edges
    )
    assert (
        max(
            len(shard.nodes)
            for shard in simhash._build_shards(df, 3, tree_size).collect()
        )
        <= tree_size
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    assert_same_rows(
        queries.simhash_near_dedup(spark, sample_dir).drop("kept").collect(),
        brute_force_near_duplicates(rows),
    )


def test_keeps_one_complete_row_per_group_on_edge_cases(spark, as_if_large):
    base_text = generate_text(random.Random(1), 800)
    rows = [
        *make_edge_case_documents(),
        *((100 + n, f"{base_text.upper()} edit{n % 9}") for n in range(30)),
        (7, "one two"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    expected = brute_force_near_duplicates(rows)
    assert_same_rows(
        collect_rows(simhash_groups(docs), "doc_id", "fingerprint", "component_id"),
        expected,
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id in expected
        if doc_id == component_id
    }
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        doc_id for doc_id, _ in representatives
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
