"""Tests for the URL rules and the fallback classifier. All URLs are synthetic."""

import math
import random
from collections import Counter
from statistics import mean

import pytest

from tests.llm.corpus import add_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows
from tillbook.llm import queries
from tillbook.llm.queries import URL_RULES
from tillbook.llm.url_filter import (
    Rule,
    fit_url_model,
    classify_urls,
    lexical_features,
    match_rules,
)

CASES = [
    (
        "https://WWW.Example.COM/en/a?b=/c#d",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    (
        "x\n://É.net/fr/\nhttp://b.com/",
        "É.net",
        "/fr/\nhttp://b.com/",
        "net/fr/",
        "block",
    ),
    (
        "http://a.net/es/" + "x" * 200_000,
        "a.net",
        "/es/" + "x" * 200_000,
        "net/es/",
        "block",
    ),
    ("http://a.net/es", "a.net", "/es", None, None),
    ("http://a.com?/", "a.com", "", None, None),
    ("http://a.com:80/", "a.com:80", "/", None, None),
    ("http://telecom/", "telecom", "/", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    (None, "", "", None, None),
]


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_uses_longest_matching_rule_and_falls_back_to_model(spark):
    pages_df = add_conflicting_columns(pages(spark, [case[0] for case in CASES]))
    matched_df = match_rules(pages_df, URL_RULES)
    assert_same_rows(
        collect_rows(matched_df, "url", "host", "path", "rule", "verdict"), CASES
    )
    classified_df = classify_urls(
        pages_df, URL_RULES, fit_url_model(matched_df, n_trees=2)
    )
    assert classified_df.columns == [*matched_df.columns, "block_score"]
    rule_verdicts = {case[0]: case[-1] for case in CASES}
    rows = classified_df.collect()
    assert len(rows) == len(CASES)
    assert all(
        row.verdict
        == (rule_verdicts[row.url] or ("block" if row.block_score >= 0.5 else "allow"))
        for row in rows
    )


def test_lexical_features_match_python_reference(spark):
    url = "http://a-b.example.org/x/22/😀?u=1&v=2#&w"
    features = (
        match_rules(pages(spark, [url]), []).withColumns(lexical_features()).first()
    )
    assert (
        features.length,
        features.host_depth,
        features.path_depth,
        features.parameters,
    ) == (len(url), 3, 3, 2)
    assert features.digit_ratio == 4 / len(url)
    probabilities = [count / len(url) for count in Counter(url).values()]
    assert features.entropy == pytest.approx(
        -sum(p * math.log2(p) for p in probabilities)
    )


def test_model_detects_spam_in_held_out_urls(spark):
    rng = random.Random(0)

    def make_example():
        name = "".join(rng.choices("abcdefgh", k=rng.randint(4, 12)))
        number = rng.randrange(10**9)
        spam = (
            f"http://{name}.biz/{name}",
            f"http://{name}-{number}.org/",
            f"http://{name}.org/go?a=1&b={name}&c=3",
        )
        benign = (
            f"https://{name}.org/{name}",
            f"http://www.{name}.org/news/{number % 99}.html?page=2",
        )
        return (
            (rng.choice(spam), "block")
            if rng.random() < 0.2
            else (rng.choice(benign), "allow")
        )

    training, held_out = ([make_example() for _ in range(size)] for size in (1500, 300))
    training_df = spark.createDataFrame(training, "url string, verdict string")
    model = fit_url_model(training_df, urls_per_verdict=400, n_trees=5)
    verdicts = dict(
        collect_rows(
            classify_urls(pages(spark, dict(held_out)), [], model), "url", "verdict"
        )
    )
    assert mean(verdicts[url] == verdict for url, verdict in held_out) >= 0.98


def test_url_verdicts_classifies_every_sample_page(spark, sample_dir):
    results = queries.url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in results) == list(range(len(results)))
    assert {row.verdict for row in results if row.rule is None} <= {"allow", "block"}
    assert (
        mean(
            (row.block_score >= 0.5) == (row.verdict == "block")
            for row in results
            if row.rule
        )
        >= 0.8
    )


@pytest.mark.parametrize(
    ("urls", "verdicts"),
    [
        ([], []),
        ([None], ["allow"]),
        (["http://a.org/", "http://a.net/es/"], ["block"] * 2),
    ],
)
def test_model_falls_back_to_base_rate_when_a_class_is_missing(spark, urls, verdicts):
    model = fit_url_model(match_rules(pages(spark, urls), URL_RULES))
    assert [
        row.verdict
        for row in classify_urls(pages(spark, urls), URL_RULES, model).collect()
    ] == verdicts


def test_rejects_rule_with_unknown_verdict(spark):
    with pytest.raises(ValueError):
        match_rules(pages(spark, []), [Rule("deny", "com")])
