"""Tests for toxicity scoring on held-out documents. The insults used here are synthetic."""

import random
from statistics import mean
from zlib import crc32

import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import collect_rows
from tests.support.tables import read_rows
from tillbook.llm import queries
from tillbook.llm.toxicity import FtrlParams, fit_toxicity_model, score_toxicity


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_held_out_toxic_documents_score_higher(spark, sample_dir):
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")
    }
    results = queries.toxicity(spark, sample_dir).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in results)
    assert all(row.predicted == (row.score >= 0.3) for row in results)
    clean_rows, toxic_rows = (
        [
            row
            for row in results
            if row.held_out and label_by_id.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert (
        mean(row.predicted for row in toxic_rows) >= 0.6
        and mean(row.predicted for row in clean_rows) <= 0.03
    )


def test_sparse_model_learns_unigrams_and_skip_grams(spark):
    rng = random.Random(0)

    def make_document(n):
        """Build a document that is toxic if it contains the insult or has "you" shortly before "turnip"."""
        gap = generate_text(rng, rng.randint(1, 2))
        phrase = (
            f"you {gap} turnip",
            "Snollygoster!",
            f"turnip {gap} you",
            f"turnip {gap} you",
            "",
        )[n % 5]
        return n, f"{generate_text(rng, 20)} {phrase} {generate_text(rng, 20)}"

    docs = documents(
        spark,
        [
            *map(make_document, range(3000)),
            (3001, f"{generate_text(rng, 20) * 9000} snollygoster"),
        ],
    )
    train_labels = labels(spark, [(n, int(n % 5 < 2)) for n in range(2500)])
    model = fit_toxicity_model(docs, train_labels, documents_per_class=1000)
    results = dict(
        collect_rows(
            score_toxicity(docs.where("doc_id >= 2500"), model), "doc_id", "predicted"
        )
    )
    assert (
        mean(predicted == (n % 5 < 2) for n, predicted in results.items()) >= 0.99
        and results[3001]
    )
    assert len(model.features) < 200


def test_detects_unseen_variants_of_known_insult(spark):
    rng = random.Random(0)

    def make_document(n):
        """Build a document whose keyword has a random suffix, so each variant of the insult is unique."""
        word = ("snollygoster", "gardener")[n % 2] + "".join(
            rng.choices("aeilnrst", k=8)
        )
        return n, f"{generate_text(rng, 20)} {word} {generate_text(rng, 20)}"

    docs = documents(spark, [*map(make_document, range(400))])
    train_labels = labels(spark, [(n, 1 - n % 2) for n in range(300)])
    scored_df = score_toxicity(
        docs.where("doc_id >= 300"),
        fit_toxicity_model(docs, train_labels, learner=FtrlParams(steps=3000)),
    )
    assert sorted(collect_rows(scored_df, "doc_id", "predicted")) == [
        (n, 1 - n % 2) for n in range(300, 400)
    ]


def test_scores_all_rows_with_edge_case_documents_and_labels(spark, as_if_large):
    docs = add_conflicting_columns(documents(spark, make_edge_case_documents()))
    edge_case_labels = [
        (0, 1),
        (0, 1),
        (3, 0),
        (3, 1),
        (30, 0),
        (31, 0),
        (5, None),
        (None, 1),
        (6, 7),
        (999, 1),
    ]
    model = fit_toxicity_model(
        docs,
        add_conflicting_columns(labels(spark, edge_case_labels)),
        learner=FtrlParams(steps=500),
    )
    scores = collect_rows(score_toxicity(docs, model), "text", "score")
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        len(set(scores)) == len(dict(scores))
        and dict(scores)[None] == dict(scores)[""] < 0.3
    )


@pytest.mark.parametrize(
    ("rows", "known"), [([], [(1, 1)]), ([(1, "text")], []), ([(1, "text")], [(2, 1)])]
)
def test_scores_are_zero_without_labelled_documents(spark, rows, known):
    docs = documents(spark, rows)
    scored_df = score_toxicity(docs, fit_toxicity_model(docs, labels(spark, known)))
    assert collect_rows(scored_df, "score", "predicted") == [(0, 0)] * len(rows)
