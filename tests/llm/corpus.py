"""Small test corpora. All texts are synthetic, including the edge cases."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "en": "th er on an ing ed wh ea ly sh",
    "de": "sch ung ei en ü keit ver ß tz er",
    "nl": "ij oe aa sch en ee ui ver je er",
    "fr": "eau é oi que ç eux è an elle ou",
    "es": "ción os ñ as ll ado í que rr es",
    "pt": "ção os ã as lh ado õe que nh es",
}

# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "document",
    "document_key",
    "row_no",
    "count",
    "hash",
    "shard",
    "draw",
    "size",
    "origin",
    "copies",
    "node",
    "queue",
    "features",
    "label",
    "prediction",
    "probability",
    "kept",
    "score",
    "n_lines",
    "start",
    "_salt",
    "a.b",
)


def generate_text(rng, n_words, lang="en"):
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents():
    """Return normal rows plus nulls in every column, empty and very long texts, ties, and duplicate rows and ids."""
    rng = random.Random(0)
    boilerplate = "This notice is long enough to count as a repeated line."
    long_text = generate_text(rng, 150_000)
    rows = [
        (n, f"{generate_text(rng, 40, lang)}\n{boilerplate}", lang, f"s{n % 3}")
        for n, lang in enumerate(["en", "fr"] * 10)
    ]
    return [
        *rows,
        rows[0],
        rows[19],
        (3, generate_text(rng, 30), "en", "s1"),
        (None, generate_text(rng, 30), "en", "s0"),
        (None, rows[5][1], None, None),
        (None, None, None, None),
        (30, None, "en", "s0"),
        (31, "", "fr", None),
        (32, " \t\r\n\x0b\x0c", None, "blank"),
        (33, "12 34 %%", "en", "s2"),
        (34, "É\u00a0中😀\x00", "fr", "é"),
        (35, long_text, "en", "s0"),
        (-36, long_text.replace(" ", "\t"), "en", "s1"),
    ]


def to_arrow_table(rows):
    """Convert rows to an Arrow table, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )


def documents(spark, rows):
    return spark.createDataFrame(to_arrow_table(rows)).repartition(3)


def write_documents(data_dir, rows):
    pq.write_table(to_arrow_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def add_conflicting_columns(df):
    """Add map columns whose names collide with those the operators use.

    Maps cannot be compared or grouped, so an operator that used these columns by mistake would fail.
    """
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
