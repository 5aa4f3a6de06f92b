"""Tests for embedding deduplication against a brute-force pairwise comparison. All vectors are synthetic."""

import math

import numpy as np
import pytest

from tests.llm.corpus import find_connected_components, add_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import read_rows
from tillbook.llm import queries
from tillbook.llm.embedding_dedup import GraphSettings, group_similar_embeddings
from tillbook.llm.proximity_graph import (
    find_medoid,
    range_search,
    build_proximity_graph,
)
from tillbook.llm.vector_shards import NO_CORE, Clusters, normalise_rows


def generate_test_vectors(n_scattered, n_dense):
    """Generate random vectors, noisy copies straddling the threshold, a chain, and a dense cluster with outliers."""
    rng = np.random.default_rng(0)
    scattered = normalise_rows(rng.normal(size=(n_scattered, 32)))
    noisy_copies = (
        scattered[: n_scattered // 3] + rng.normal(size=(n_scattered // 3, 32)) * 0.055
    )
    chain = [
        math.cos(angle) * np.eye(32)[0] + math.sin(angle) * np.eye(32)[1]
        for angle in np.arange(12) * 0.25
    ]
    dense = scattered[-1] + rng.normal(size=(n_dense, 32)) * rng.choice(
        [0.01, 0.01, 0.01, 0.05], (n_dense, 1)
    )
    return np.vstack([scattered, 3 * noisy_copies, chain, dense, dense[:5]])


def embeddings(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )


def brute_force_groups(vectors):
    unit_vectors = normalise_rows(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = {
        node: min(group)
        for node, group in find_connected_components(
            range(len(unit_vectors)), np.argwhere(adjacency).tolist()
        ).items()
    }
    return [
        (
            node,
            int(adjacency[node].sum()),
            component_ids[node],
            component_ids[node] == node,
        )
        for node in range(len(unit_vectors))
    ]


def test_range_search_has_high_recall_on_sparse_graph():
    unit_vectors = normalise_rows(generate_test_vectors(600, 200)).astype(np.float32)
    adjacency = build_proximity_graph(unit_vectors, degree=12)
    matches = range_search(
        unit_vectors,
        adjacency,
        np.full(len(unit_vectors), find_medoid(unit_vectors)),
        beam=8,
        floor=0.95,
    )
    similarities = unit_vectors @ unit_vectors.T
    assert adjacency.shape == (len(unit_vectors), 12)
    assert (similarities[matches] >= 0.9499).all() and (matches | matches.T)[
        similarities >= 0.9501
    ].mean() >= 0.999


def test_clustering_uses_small_codebooks_and_detects_dense_core():
    unit_vectors = normalise_rows(generate_test_vectors(900, 400))
    clusters = Clusters.fit(unit_vectors, 10_000, 0.95, min_core_share=0.1)
    core = unit_vectors[clusters.core_of(unit_vectors) != NO_CORE]
    assert [len(codebook) for codebook in clusters.codebooks] == [100, 100]
    assert (np.diff(clusters.nearest(unit_vectors, 3)) > 0).all()
    assert len(core) > 250 and (core @ core.T).min() >= 0.95


def test_edges_are_counted_once_across_split_shards_and_cores(spark, as_if_large):
    vectors = generate_test_vectors(240, 160)
    full_overlap_settings = GraphSettings(cell_rows=60, overlap=4, sample_rows=8)
    result_df = group_similar_embeddings(
        embeddings(spark, vectors), settings=full_overlap_settings
    )
    assert_same_rows(
        result_df.drop("audited_recall").collect(), brute_force_groups(vectors)
    )


def test_failed_audit_increases_overlap_until_min_recall_is_met(spark, caplog):
    caplog.set_level("INFO", "tillbook")
    vectors = generate_test_vectors(1500, 60)
    high_recall_settings = GraphSettings(cell_rows=100, overlap=1, min_recall=0.97)
    results = sorted(
        group_similar_embeddings(
            embeddings(spark, vectors), settings=high_recall_settings
        ).collect()
    )
    recalls = [
        row.n_links / expected[1]
        for row, expected in zip(results, brute_force_groups(vectors))
        if expected[1] or row.n_links
    ]
    assert "With 2 shards per vector" in caplog.text
    assert max(recalls) == 1 and np.mean(recalls) >= 0.97
    assert results[0].audited_recall == pytest.approx(np.mean(recalls), abs=0.01)


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    result_df = queries.embedding_near_dedup(spark, sample_dir).drop("audited_recall")
    assert_same_rows(
        result_df.collect(),
        brute_force_groups(np.array([row["embedding"] for row in rows])),
    )


def test_invalid_vectors_have_no_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e290]),
        (None, [1e-300, 0.0]),
        (None, [0.0, 1.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_rows],
        "vec_id long, embedding array<double>",
    )
    expected = [(n, 0, n, True) for n in range(len(invalid_vectors))]
    expected += [(20, 3, 20, True)] * 2 + [
        (21, 3, 20, False),
        (None, 3, 20, False),
        (None, 0, None, True),
    ]
    assert_same_rows(
        group_similar_embeddings(add_conflicting_columns(df))
        .drop("audited_recall")
        .collect(),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_handles_empty_and_single_row_tables(spark, rows):
    result_df = group_similar_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    assert collect_rows(result_df) == [(1, 0, 1, True, 1)] * len(rows)
