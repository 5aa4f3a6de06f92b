"""Tests for source mixing against a pure-Python reference implementation. All texts are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    add_conflicting_columns,
    write_documents,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import read_rows
from tillbook.llm import queries
from tillbook.llm.mixing import weights_by_source, plan_mix, round_robin_weights


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.mark.parametrize("odd", [False, True], ids=["sample", "odd"])
def test_each_source_is_within_half_a_document_of_target(
    spark, sample_dir, tmp_path, odd
):
    data_dir = (
        write_documents(tmp_path, make_edge_case_documents()) if odd else sample_dir
    )
    sizes = defaultdict(list)
    for doc in read_rows(data_dir, "documents"):
        sizes[doc["source"]].append(len((doc["text"] or "").encode().split()))
    allocations = queries.source_mix(spark, data_dir).collect()
    for source, target in expected_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    ).items():
        source_rows = [row for row in allocations if row.source == source]
        assert sorted(row.size for row in source_rows) == sorted(sizes[source])
        assert all(
            (row.source_size, row.target) == (sum(sizes[source]), pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(sizes[source]) / 2
        )


def test_refined_thresholds_match_full_sort_and_produce_nested_samples(
    spark, as_if_large
):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randrange(9), None, rng.choice(["hot", "hot", "hot", None]))
        for n in range(6000)
    ]
    docs, samples = documents(spark, rows), []
    for share in (0.2, 0.3):
        mix = plan_mix(docs, weights_by_source({"hot": 2, None: 1}), budget_share=share)
        allocations = {row.doc_id: row for row in mix.takes().collect()}
        cumulative_sizes, expected = Counter(), set()
        for doc in mix.measured.where("size > 0").orderBy("draw").collect():
            if (
                cumulative_sizes[doc.origin] + doc.size / 2
                <= allocations[doc.doc_id].target
            ):
                expected.add(doc.doc_id)
            cumulative_sizes[doc.origin] += doc.size
        samples.append({doc_id for doc_id, row in allocations.items() if row.taken})
        assert samples[-1] == expected
    assert samples[0] < samples[1]


def test_mix_repeats_complete_rows_regardless_of_partitioning(spark):
    docs = add_conflicting_columns(documents(spark, make_edge_case_documents()))
    allocations = (
        plan_mix(docs.repartition(7), round_robin_weights((1, 2, 3))).takes().collect()
    )
    mixed_df = plan_mix(docs, round_robin_weights((1, 2, 3))).apply(docs)
    assert mixed_df.dtypes == docs.dtypes and {row.copies for row in allocations} >= {
        0,
        3,
    }
    expected = [
        (row.doc_id, row.source) for row in allocations for _ in range(row.copies)
    ]
    assert_same_rows(collect_rows(mixed_df, "doc_id", "source"), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, "a")], [(1, "two words", None, "unlisted")]]
)
def test_samples_nothing_from_empty_or_unweighted_sources(spark, rows):
    assert collect_rows(
        plan_mix(documents(spark, rows), weights_by_source({"a": 1})).takes(), "taken"
    ) == [(0,)] * len(rows)


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        weights_by_source({"a": -1})
