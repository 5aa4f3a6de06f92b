"""Tests for exact deduplication and content-defined chunking. All texts are synthetic."""

import random
from itertools import count

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    write_documents,
)
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_rows,
)
from tillbook.llm import exact_dedup, queries
from tillbook.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    split_content_defined_chunks,
    drop_exact_duplicates,
    exact_duplicates,
)


def test_insertion_changes_only_nearby_chunks():
    data = generate_text(random.Random(0), 30_000).encode()
    chunks = list(split_content_defined_chunks(data))
    edited_chunks = list(split_content_defined_chunks(b"new" + data))
    assert b"".join(chunks) == data and len(chunks) > 20
    assert len(set(edited_chunks) - set(chunks)) <= 2


@pytest.mark.parametrize(
    "data", [b"", b"a", b"a" * 513, b"a" * 100_000, b"\x00" * 5000], ids=len
)
def test_repeated_bytes_are_chunked_losslessly_within_size_limit(data):
    chunks = list(split_content_defined_chunks(data))
    assert b"".join(chunks) == data and all(
        0 < len(chunk) <= MAX_CHUNK_BYTES for chunk in chunks
    )


def test_query_matches_sql_definition(spark, sample_dir):
    assert_matches_sql_definition(
        queries.exact_dedup(spark, sample_dir), sample_dir, "exact_dedup"
    )


@pytest.mark.parametrize(
    "rows",
    [[], [*make_edge_case_documents(), *((n, "flood") for n in range(50, 90))]],
    ids=["empty", "odd"],
)
def test_query_matches_sql_definition_on_edge_cases(spark, as_if_large, tmp_path, rows):
    data_dir = write_documents(tmp_path, rows)
    assert_matches_sql_definition(
        queries.exact_dedup(spark, data_dir), data_dir, "exact_dedup"
    )


def test_hash_collisions_do_not_merge_distinct_documents(spark):
    colliding_texts = (
        str(n) for n in count() if exact_dedup._hash_chunk(b"%d" % n, 1) == b"\x00"
    )
    docs = documents(spark, [(1, next(colliding_texts)), (2, next(colliding_texts))])
    assert collect_rows(exact_duplicates(docs, identifier_bytes=1), "group_size") == [
        (1,),
        (1,),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_keeps_one_complete_row_per_duplicate_group(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    expected = [
        (2, "a  b"),
        (3, "tie"),
        (3, "other"),
        (5, "twice"),
        (None, "alone"),
        (7, None),
        (9, "a\u00a0b"),
    ]
    duplicates = [
        (1, "ab"),
        (4, "tie"),
        (None, "tie"),
        (5, "twice"),
        (None, "alone"),
        (8, ""),
        (9, "a\nb"),
    ]
    docs = add_conflicting_columns(documents(spark, expected + duplicates))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(collect_rows(deduped_df, "doc_id", "text"), expected)


def test_handles_invalid_utf8(spark):
    docs = spark.createDataFrame(
        [(1, b"\xff"), (2, b"\xfe"), (3, b"\xff")], "doc_id long, text binary"
    )
    groups_df = exact_duplicates(docs.withColumn("text", F.col("text").cast("string")))
    assert sorted(collect_rows(groups_df, "doc_id", "keep_id")) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
