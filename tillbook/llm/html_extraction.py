"""Extract article text from web pages with a recurrent block labeller."""

from collections.abc import Sequence
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import slice_by_budget
from tillbook.llm.block_labeller import (
    Pages,
    Weights,
    predict_article_probabilities,
    train_labeller,
)
from tillbook.llm.documents import configure_arrow_batch_size, to_utf8_bytes
from tillbook.llm.html_blocks import Block, extract_text_blocks
from tillbook.llm.html_examples import (
    BOILERPLATE_MARKERS,
    SyntheticPageGenerator,
    labels_from_markup,
)
from tillbook.llm.sampling import sample_rows

HTML_BATCH_BYTES = 2 << 20
# Training unrolls the network one step per block, so long pages are truncated to their first and last blocks.
TRAINING_BLOCKS = 100


def fit_extractor(
    pages_df: DataFrame,
    sample_pages: int = 300,
    max_sample_page_bytes: int = 200_000,
    synthetic_pages: int = 3000,
    epochs: int = 3,
) -> Weights:
    """Train the labeller on up to ``sample_pages`` size-limited pages, plus synthetic pages built from their text.

    Sampled pages are used only if their markup identifies the article. If none do, only synthetic pages are used.
    """
    html_df = pages_df.select(to_utf8_bytes("html").alias("html"))
    eligible_df = html_df.where(F.length("html") <= max_sample_page_bytes)
    sample = (
        sample_rows(eligible_df, html_df.count(), sample_pages, by=["html"])
        .toArrow()
        .sort_by("draw")
    )
    examples = []
    for page in sample["html"]:
        blocks = _parse_page_blocks(page.as_py())
        del blocks[TRAINING_BLOCKS // 2 : -TRAINING_BLOCKS // 2]
        if any(labels := labels_from_markup(blocks)):
            examples.append((blocks, labels))
    generator = SyntheticPageGenerator(
        [block.text for example in examples for block in compress(*example)]
    )
    examples += [generator.example() for _ in range(synthetic_pages)]
    return train_labeller(
        [(blocks, labels) for blocks, labels in examples if blocks],
        BOILERPLATE_MARKERS,
        epochs,
    )


def extract_articles(pages_df: DataFrame, weights: Weights) -> DataFrame:
    """Add the article ``text`` extracted from each page's full ``html`` and its length ``n_chars``, without a shuffle.

    The text has one line per block, in document order, with character references decoded and whitespace collapsed.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are removed.

    Null or empty HTML and pages without an article produce empty text. Malformed, deeply nested and very long pages
    are parsed in full, and duplicate rows produce identical text. Other columns pass through unless they share a name
    with an output column. Empty input produces an empty DataFrame.
    """
    configure_arrow_batch_size(pages_df.sparkSession)
    weights_bc = pages_df.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("string")
    def extract(html_pages: pa.Array) -> pa.Array:
        chunks = slice_by_budget(
            pc.binary_length(html_pages).to_numpy(), HTML_BATCH_BYTES
        )
        return pa.array(
            (
                text
                for chunk in chunks
                for text in extract_article_texts(
                    html_pages[chunk].to_pylist(), weights_bc.value
                )
            ),
            "string",
        )

    return pages_df.withColumn("text", extract(to_utf8_bytes("html"))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def extract_article_texts(html_pages: Sequence[bytes], weights: Weights) -> list[str]:
    """Return the article text of each UTF-8 encoded HTML page."""
    pages = [_parse_page_blocks(page) for page in html_pages]
    in_article = iter(
        np.greater_equal(
            predict_article_probabilities(weights, Pages.of(pages)), 0.5
        ).tolist()
    )
    return [
        "\n".join(block.text for block in compress(page, islice(in_article, len(page))))
        for page in pages
    ]


def _parse_page_blocks(page: bytes) -> list[Block]:
    return extract_text_blocks(page.decode("utf-8-sig", errors="replace"))
