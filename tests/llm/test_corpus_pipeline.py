"""End-to-end tests for the corpus pipeline. All texts are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    write_documents,
)
from tillbook.operators.staging import stage


def test_each_stage_processes_previous_stage_output(spark):
    base_text = generate_text(random.Random(3), 3000)
    rows = [
        *make_edge_case_documents(),
        (50, base_text, "en", "s2"),
        (51, f"{base_text} thing", "en", "s2"),
    ]
    docs = input_df = add_conflicting_columns(documents(spark, rows))
    id_counts = [Counter(row[0] for row in rows)]
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply_stage(spark, docs, "unused"))
        assert docs.dtypes == input_df.dtypes
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
    raw, lang_filtered, exact_deduped, near_deduped, mixed = id_counts

    assert (
        {None, 30, 31, 32, 33} <= set(raw - lang_filtered) <= {None, 30, 31, 32, 33, 34}
    )
    assert lang_filtered - exact_deduped == {0: 1, 19: 1, None: 1, 35: 1}
    assert exact_deduped - near_deduped == {51: 1}
    assert set(mixed) <= set(near_deduped) and mixed[50] == 3
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, "unused")
    assert (
        Counter(row.doc_id for row in pieces_df.where("start = 0").collect()) == mixed
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
