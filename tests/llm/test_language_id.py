"""Tests for language identification on unseen texts. The languages used here are synthetic."""

import random
from statistics import mean
from zlib import crc32

import pytest

from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    write_documents,
)
from tests.support.compare import collect_rows
from tests.support.tables import read_rows
from tillbook.llm import queries
from tillbook.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)


def generate_labelled_rows(seed, docs_per_language, n_words):
    rng = random.Random(seed)
    return [
        (n, generate_text(rng, n_words, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * docs_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, generate_labelled_rows(0, 100, 30)), documents_per_language=40
    )


def test_held_out_documents_are_classified_accurately(spark, sample_dir):
    lang_by_id = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(sample_dir, "documents")
    }
    results = queries.language_id(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in results} == {
        n: crc32(b"%d" % n) % 5 == 0 for n in lang_by_id
    }
    assert (
        mean(row.lang_pred == lang_by_id[row.doc_id] for row in results if row.held_out)
        >= 0.98
    )


def test_distinguishes_languages_in_same_family(spark, model):
    assert model.languages == [["de", "en", "nl"], ["es", "fr", "pt"]]
    assert [weights.shape[1] for weights in model.tournaments] == [1, 3, 3]
    results = identify_languages(
        documents(spark, generate_labelled_rows(1, 50, 6)), model
    ).collect()
    assert mean(row.lang_pred == row.lang for row in results) >= 0.98


def test_model_is_independent_of_row_order(spark, model):
    refitted_model = fit_language_model(
        documents(spark, generate_labelled_rows(0, 100, 30)[::-1]),
        documents_per_language=40,
    )
    assert all(
        (expected == actual).all()
        for expected, actual in zip(model.tournaments, refitted_model.tournaments)
    )


def test_classifies_full_text_and_filters_low_confidence_documents(spark, model):
    rng = random.Random(2)
    texts = [
        f"{generate_text(rng, 3000)} {generate_text(rng, 300_000, 'fr')}",
        generate_text(rng, 9),
        None,
        "",
        "12 %%",
        "中文 文本",
    ]
    docs = add_conflicting_columns(documents(spark, list(enumerate(texts))))
    results = collect_rows(
        identify_languages(docs, model).orderBy("doc_id"), "lang_pred", "score"
    )
    assert [lang for lang, _ in results[:2]] == ["fr", "en"] and results[2:5] == [
        ("und", 0)
    ] * 3
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.dtypes == docs.dtypes and sorted(
        collect_rows(filtered_df, "doc_id")
    ) == [(0,), (1,)]
    assert collect_rows(
        filter_by_language(docs, model, languages=["en"]), "doc_id"
    ) == [(1,)]


def test_scores_edge_cases_and_excludes_held_out_labels_from_training(spark, tmp_path):
    held_out_id = next(n for n in range(100, 200) if crc32(b"%d" % n) % 5 == 0)
    rows = [
        *make_edge_case_documents(),
        (held_out_id, "zzz zzz", "zz"),
        (None, "yyy yyy", "yy"),
    ]
    results = queries.language_id(spark, write_documents(tmp_path, rows)).collect()
    assert len(results) == len(rows) and {row.lang_pred for row in results} == {
        "en",
        "fr",
        "und",
    }
    assert all(0 <= row.score <= 1 for row in results)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, "text")], [("und", 0)]), ([(1, "text", "en")], [("en", 1)])],
)
def test_handles_corpus_with_zero_or_one_language(spark, rows, expected):
    docs = documents(spark, rows)
    assert (
        collect_rows(
            identify_languages(docs, fit_language_model(docs)), "lang_pred", "score"
        )
        == expected
    )
