"""Tests for article extraction on layouts unseen in training. All pages are synthetic, including malformed ones."""

import html
import re

import numpy as np
import pytest

from tests.llm.corpus import add_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import read_rows
from tillbook.llm import queries
from tillbook.llm.block_labeller import (
    Pages,
    predict_article_probabilities,
    compute_gradients,
    initialize_weights,
)
from tillbook.llm.html_blocks import extract_text_blocks
from tillbook.llm.html_examples import SyntheticPageGenerator
from tillbook.llm.html_extraction import (
    extract_article_texts,
    extract_articles,
    fit_extractor,
)

TITLE = "The harbour reopens"
FIRST_PARAGRAPH = "After three years of repairs, the old harbour opened again on Monday, and the first ferry left at dawn."
SECOND_PARAGRAPH = "Fishers say that the new wall is higher than the old one. They expect a calmer winter than the last."
BODY = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = '<ul><li><a href="/a">World</a></li><li><a href="/b">Sport</a></li><li><a href="/c">Weather</a></li></ul>'
READER_COMMENT = "<p>I was there last week and I must say that the whole thing looks much better than it used to.</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Gazette</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>"
    f"<section id=comments><h2>3 comments</h2>{READER_COMMENT}</section></main><aside>{READER_COMMENT}</aside><footer>Bye</footer>",
    "named": f'<div class="cookie-banner">{READER_COMMENT}</div><div id="topNav">{LINKS}</div><div class="post-content">{BODY}'
    f'</div><div class="right sidebar">{READER_COMMENT}</div><div class="comment-list">{READER_COMMENT * 3}</div>',
    "unnamed": f"<div>{LINKS}</div><div class=x1>{BODY}</div><div><h3>Comments</h3>{READER_COMMENT * 2}</div>"
    "<div>&copy; 2020 Gazette. All rights reserved.</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td class=footer>Made in the north</table>",
    "interrupted": f'<body class="has-sidebar"><article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}<div class="ad">'
    f"{READER_COMMENT}</div><form><p>Your name<input></form><p>{SECOND_PARAGRAPH}<footer>{READER_COMMENT}</footer></article>",
    "in_a_form": f'<form id="pageForm"><div id="menu">{LINKS}</div><div id="content">{BODY}</div></form>',
    "misleading": f'<div class="content-sidebar-wrap"><main><div class="post has-comments tag-ads">{BODY}</div></main>'
    f'<ol class="commentlist"><li>{READER_COMMENT}</ol></div>',
    "bare": BODY,
}


def pages(spark, markup):
    return spark.createDataFrame(list(enumerate(markup)), "page_id long, html string")


@pytest.fixture(scope="module")
def weights(spark):
    return fit_extractor(pages(spark, []))


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<P>a<b>b</b>\n\t c&nbsp;&amp;lt; &#233;<br/>d<p>e",
            ["ab c &lt; é", "d", "e"],
        ),
        (
            '<title>t</title><script>"</p>"</SCRIPT ><style>p{}</style><!-- <p>x --><svg/>a',
            ["a"],
        ),
        (
            "<div title='a>b'>1 < 2</span></li> and 3 > 2</div>after<p class='cut",
            ["1 < 2 and 3 > 2", "after"],
        ),
        (
            "a&#" + "9" * 5000 + ";<![if x]><!-- never closed <p>b",
            ["a\N{REPLACEMENT CHARACTER}"],
        ),
        ("<a" * 50_000, []),
        ("<script " * 50_000, []),
    ],
    ids=range(6),
)
def test_blocks_contain_only_visible_text(markup, texts):
    assert [block.text for block in extract_text_blocks(markup)] == texts


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    batch = Pages.of(
        [extract_text_blocks(LAYOUTS[name]) for name in ("bare", "semantic", "table")]
    )
    batch, labels = batch._replace(measures=batch.measures.astype(float)), rng.integers(
        2, size=len(batch.n_words)
    )
    params = {
        name: rng.normal(0, 0.2, array.shape)
        for name, array in initialize_weights(rng).items()
    }
    for name, (rows, gradient) in compute_gradients(params, batch, labels).items():
        delta = rng.normal(0, 1e-6, params[name].shape)
        perturbed_probs = (
            predict_article_probabilities(
                {**params, name: params[name] + sign * delta}, batch
            )
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            -np.log(np.where(labels, probs, 1 - probs)).sum()
            for probs in perturbed_probs
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta[rows]).sum(), rel=1e-4
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(weights, layout):
    assert extract_article_texts([LAYOUTS[layout].encode()], weights) == [
        f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ]


def test_held_out_layouts_are_labelled_accurately(weights):
    generator = SyntheticPageGenerator([], seed=99)
    blocks, labels = zip(*(generator.example() for _ in range(300)))
    assert (
        (predict_article_probabilities(weights, Pages.of(blocks)) >= 0.5)
        == np.concatenate(labels)
    ).mean() >= 0.98


def test_extracts_sample_articles_exactly(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        article = page["html"].split("<article>")[1].split("</article>")[0]
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", article)
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.article_texts(spark, sample_dir).collect(), expected)


def test_edge_case_pages_are_extracted_without_truncation(spark, weights):
    cases = [
        (None, ""),
        ("", ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        (
            "<article>" + f"<p>{FIRST_PARAGRAPH}" * 5000,
            "\n".join([FIRST_PARAGRAPH] * 5000),
        ),
        (
            f"<article>{'<div>' * 20_000}<p>{FIRST_PARAGRAPH * 3000} 😀",
            f"{FIRST_PARAGRAPH * 3000} 😀",
        ),
    ]
    articles_df = extract_articles(
        add_conflicting_columns(pages(spark, [markup for markup, _ in cases])), weights
    )
    assert collect_rows(articles_df.orderBy("page_id"), "text", "n_chars") == [
        (text, len(text)) for _, text in cases
    ]
    assert extract_articles(pages(spark, []), weights).collect() == []
