"""Tests for the distributed operators against brute-force implementations on skewed inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tillbook.operators.compact import repartition_compactly
from tillbook.operators.components import connected_components
from tillbook.operators.itemsets import _wide_basket_candidate_pairs, frequent_itemsets
from tillbook.operators.joins import (
    VARIANT_COUNT_COLUMN,
    deduplicate_and_count_with_lookup,
    lookup_join,
    many_to_many_join,
    deduplicate_with_lookup,
)
from tillbook.operators.ordered import (
    as_of_join,
    first_after,
    group_total,
    last_before,
    with_window_measures,
    sum_before,
)
from tillbook.operators.ranking import DedupSpec
from tillbook.operators.similarity import edit_distance_join
from tillbook.operators.skew import HOT_KEY_SETTING
from tillbook.operators.staging import scratch_scope, get_shared_folder, stage


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    keys = [1] * 300 + [None] * 100 + list(range(50))
    df = spark.createDataFrame(
        [(key, n) for n, key in enumerate(keys)], "key int, n int"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (99, "e")],
        "key bigint, value string",
    )
    salted_df = lookup_join(
        df, lookup_df, ["key"], how, spread_by=["n"], rows_per_salt=20
    )
    assert_same_rows(salted_df.collect(), df.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") < 20_000, hot_key).otherwise(F.col("id"))
    )
    lookup_df = spark.range(30_000).toDF("key").withColumn("value", F.col("key") * 2)
    joined_df = lookup_join(df, lookup_df, ["key"], spread_by=["id"], rows_per_salt=200)
    partition_sizes = Counter(
        partition
        for partition, _ in collect_rows(joined_df, F.spark_partition_id(), "value")
    )
    assert partition_sizes.total() == 30_000
    assert max(partition_sizes.values()) < 7_500


def test_salted_many_to_many_join_matches_unsalted_join(spark, as_if_large):
    left_keys = [1] * 40 + [2] * 30 + [3, 4, None]
    right_keys = [1] * 20 + [3] * 30 + [2, 4, 5, None]
    left_df = spark.createDataFrame(list(enumerate(left_keys)), "a int, key int")
    right_df = spark.createDataFrame(list(enumerate(right_keys)), "b int, key int")
    salted_df = many_to_many_join(
        left_df, right_df, ["key"], left_id=["a"], right_id=["b"]
    )
    assert_same_rows(salted_df.collect(), left_df.join(right_df, "key").collect())
    partitions_per_key = Counter(
        key for key, _ in set(collect_rows(salted_df, "key", F.spark_partition_id()))
    )
    assert min(partitions_per_key[1], partitions_per_key[2], partitions_per_key[3]) > 1


def test_hot_key_is_distributed_even_when_inputs_are_broadcastable(spark):
    left_df, right_df = (
        stage(
            spark.range(1000, numPartitions=1).selectExpr(f"id AS {name}", "7 AS key")
        )
        for name in "ab"
    )
    joined_df = many_to_many_join(
        left_df, right_df, ["key"], left_id=["a"], right_id=["b"]
    )
    partition_sizes = dict(joined_df.groupBy(F.spark_partition_id()).count().collect())
    assert (
        sum(partition_sizes.values()) == 1_000_000
        and max(partition_sizes.values()) < 300_000
    )


@pytest.mark.parametrize("flood", [0, 300])
def test_deduplicate_with_large_lookup_distributes_hot_key(spark, as_if_large, flood):
    rows = [(1 if n < 400 else n // 2 % 7 or None, n // 2, n) for n in range(440)] + [
        (1, 0, 999)
    ] * flood
    df = spark.createDataFrame(rows, "key int, sale int, n int")
    lookup_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (99, "c")], "key int, value string"
    )
    joined_df = deduplicate_with_lookup(
        df, DedupSpec(["key", "sale"], [F.col("n")]), lookup_df, "key"
    )
    actual = collect_rows(joined_df, F.spark_partition_id(), "key", "n", "value")
    expected = [(key, n, {1: "a", 2: "b"}.get(key)) for key, _, n in rows if n % 2 == 0]
    assert_same_rows((row[1:] for row in actual), expected)
    assert len({partition for partition, key, *_ in actual if key == 1}) > 4


@pytest.mark.parametrize("flood", [0, 300])
def test_deduplication_counts_distinct_variants_in_small_and_hot_groups(
    spark, as_if_large, flood
):
    rows = [
        (1 if n < 300 else n // 3 % 7 or None, n // 3, n, "xxyz"[n % 4])
        for n in range(360)
    ]
    rows += [
        (key, None, 1000 + n, str(n % 40)) for n in range(flood) for key in (1, None)
    ]
    df = spark.createDataFrame(rows, "key int, sale int, n int, text string")
    lookup_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (99, "c")], "key int, value string"
    )
    joined_df = deduplicate_and_count_with_lookup(
        df, DedupSpec(["key", "sale"], [F.col("n")]), lookup_df, "key", F.col("text")
    )
    groups = defaultdict(dict)
    for key, sale, n, text in rows:
        groups[key, sale][n] = text
    expected = [
        (key, *min(texts.items()), len(set(texts.values())), {1: "a", 2: "b"}.get(key))
        for (key, _), texts in groups.items()
    ]
    assert_same_rows(
        collect_rows(joined_df, "key", "n", "text", VARIANT_COUNT_COLUMN, "value"),
        expected,
    )


def test_compact_repartition_is_lossless(spark):
    # Synthetic strings that include control characters and deliberately invalid UTF-8.
    texts = [
        None,
        b"",
        b" a ",
        b"\x1f",
        b"\x1b",
        b"\x1bn",
        b"\x1bs",
        b"\x1bes\x1f\x1f",
        b"\xe2\x82",
        "₹😀".encode(),
    ]
    rows = [(first, n, second) for n, first in enumerate(texts) for second in texts]
    df = spark.createDataFrame(rows, "a binary, n int, b binary").selectExpr(
        "string(a)", "n", "string(b) `b.c`"
    )
    repartitioned_df = repartition_compactly(df, "n")
    assert repartitioned_df.dtypes == df.dtypes
    assert Counter(
        collect_rows(repartitioned_df.selectExpr("binary(a)", "n", "binary(`b.c`)"))
    ) == Counter(rows)


@pytest.mark.parametrize(
    ("groups", "hot_rows"),
    [(["group"], 5), (["group"], 100), (["group"], 1000), ([], 5)],
)
def test_window_measures_match_sequential_scan(
    spark, as_if_large, configure, groups, hot_rows
):
    configure({HOT_KEY_SETTING: hot_rows})
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 8 + ["a", "z", None]),
            n,
            rng.randrange(9),
            n if n % 150 == 70 else None,
        )
        for n in range(600)
    ]
    df = spark.createDataFrame(rows, "group string, n int, amount int, mark int")
    measures = {
        "s": sum_before("amount"),
        "t": group_total("amount"),
        "p": last_before("mark"),
        "f": first_after("mark"),
    }

    def compute_expected_row(row):
        group_rows = [other for other in rows if not groups or other[0] == row[0]]
        marks = [other[3] for other in group_rows if other[3] is not None]
        return (
            *row,
            sum(other[2] for other in group_rows if other[1] < row[1]),
            sum(other[2] for other in group_rows),
            max((mark for mark in marks if mark < row[1]), default=None),
            min((mark for mark in marks if mark > row[1]), default=None),
        )

    assert_same_rows(
        with_window_measures(df, groups, ["n"], **measures).collect(),
        map(compute_expected_row, rows),
    )


def test_window_measures_split_single_group_across_partitions(spark, as_if_large):
    result_df = with_window_measures(
        spark.range(8000), [], ["id"], before=sum_before("id")
    )
    assert (
        len(
            {
                partition
                for partition, _ in collect_rows(
                    result_df, F.spark_partition_id(), "before"
                )
            }
        )
        > 3
    )


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_as_of_join_matches_linear_search(spark, as_if_large, direction):
    rng = random.Random(2)
    keys = [1] * 6 + [2, 3, None]
    times = [*range(40), None]
    rows = [(rng.choice(keys), rng.choice(times), n) for n in range(400)]
    events = [(rng.choice(keys), rng.choice(times), n) for n in range(40)]

    def find_nearest_event(key, time):
        if key is None or time is None:
            return None
        candidates = sorted(
            (ts, n)
            for event_key, ts, n in events
            if event_key == key and ts is not None
        )
        if direction == "forward":
            return next((n for ts, n in candidates if ts >= time), None)
        return next((n for ts, n in reversed(candidates) if ts <= time), None)

    joined_df = as_of_join(
        spark.createDataFrame(rows, "key int, time int, n int"),
        spark.createDataFrame(events, "key int, at int, event_no int"),
        ["key"],
        row_time="time",
        event_time="at",
        row_order=["n"],
        event_order=["event_no"],
        direction=direction,
        into="event",
    )
    assert_same_rows(
        collect_rows(joined_df, "n", "event.event_no"),
        [(n, find_nearest_event(key, time)) for key, time, n in rows],
    )


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1400)),
        (-1, -2),
        (-2, -1),
        (-9, -9),
        (-8, None),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(spark.createDataFrame(edges, "x bigint, y bigint"))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-1, -2},
        set(chain),
        set(range(1000, 1400)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def edit_distance(source, target):
    costs = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (source_char != target_char),
                )
            )
    return costs[-1]


def make_text_df(spark, texts):
    return spark.createDataFrame([(value,) for value in texts], "text string")


@pytest.mark.parametrize(("max_distance", "block_size"), [(1, 3), (2, 6), (2, 1000)])
def test_edit_distance_join_matches_brute_force(spark, max_distance, block_size):
    rng = random.Random(5)

    def generate_texts():
        return {
            rng.choice(["", "", "sofa "])
            + "".join(rng.choices("abé中😀", k=rng.randrange(6)))
            for _ in range(150)
        }

    probes = generate_texts()
    targets = generate_texts()
    distances = (
        (probe, target, edit_distance(probe, target))
        for probe in probes
        for target in targets
    )
    matches_df = edit_distance_join(
        make_text_df(spark, probes),
        make_text_df(spark, targets),
        max_distance,
        block_size,
    )
    assert_same_rows(
        matches_df.collect(), [pair for pair in distances if pair[2] <= max_distance]
    )


def test_edit_distance_join_does_not_truncate_long_strings(spark):
    long_text = "".join(random.Random(6).choices("abcdef ", k=20_000))
    probes_df = make_text_df(
        spark, [long_text + "xy", long_text + "xyz", "x" + long_text[:-1]]
    )
    matches_df = edit_distance_join(probes_df, make_text_df(spark, [long_text]), 2)
    assert_same_rows(
        collect_rows(matches_df, "probe", "distance"),
        [(long_text + "xy", 2), ("x" + long_text[:-1], 2)],
    )


@pytest.mark.parametrize("layout", ["{code} {blurb}", "{blurb} {code} 😀 {blurb}"])
def test_edit_distance_join_distinguishes_targets_with_long_common_substring(
    spark, layout
):
    rng = random.Random(12)
    common_text = "".join(rng.choices("abcdef ", k=500))
    targets = {"".join(rng.choices("0123😀", k=7)) for _ in range(400)}
    probes = {
        "".join(rng.choices("0123😀", k=rng.randrange(5, 10))) for _ in range(100)
    }
    name_by_code = {
        code: layout.format(code=code, blurb=common_text) for code in probes | targets
    }
    matches_df = edit_distance_join(
        *(
            make_text_df(spark, map(name_by_code.get, codes))
            for codes in (probes, targets)
        ),
        2,
    )
    distances = (
        (name_by_code[probe], name_by_code[target], edit_distance(probe, target))
        for probe in probes
        for target in targets
    )
    assert_same_rows(matches_df.collect(), [pair for pair in distances if pair[2] <= 2])


@pytest.mark.parametrize("narrow_basket", [4, 100])
def test_frequent_itemsets_match_brute_force(spark, narrow_basket):
    rng = random.Random(8)
    baskets = [
        rng.sample(range(14), rng.choice([1, 2, 3, 3, 4, 4, 6, 9])) for _ in range(50)
    ]
    baskets += (
        [[*range(20, 26), extra] for extra in range(3)]
        + [list(range(30, 40))] * 2
        + [[30, 31, 32]]
    )
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(sorted(basket), size)
    )
    basket_items_df = spark.createDataFrame(
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket int, item int",
    )
    itemsets_df = frequent_itemsets(stage(basket_items_df), 3, 4, narrow_basket)
    assert_same_rows(
        itemsets_df.collect(),
        [(list(items), count) for items, count in counts.items() if count >= 3],
    )


def test_wide_baskets_count_toward_support_without_pair_expansion(spark):
    """Enumerating all item pairs in these two baskets would produce ten billion rows."""
    items_df = spark.range(100_000).toDF("item")
    wide_df = items_df.select(F.explode(F.lit([-1, -2])).alias("basket"), "item")
    singletons_df = items_df.select(F.col("item").alias("basket"), "item")
    basket_items_df = wide_df.union(singletons_df).union(
        spark.createDataFrame([(5, 99_999)], "basket bigint, item bigint")
    )
    assert collect_rows(frequent_itemsets(stage(basket_items_df), 3, 3)) == [
        ([5, 99_999], 3)
    ]


def test_candidate_pair_count_is_bounded_for_many_wide_baskets(spark):
    """Enumerating all item pairs in each basket would produce 32 million candidates."""
    rng = np.random.default_rng(0)
    baskets = [set(rng.choice(20_000, 800, replace=False).tolist()) for _ in range(100)]
    rows = [
        {"prefix": 0, "basket": n, "item": item, "width": 800}
        for n in range(100)
        for item in baskets[n]
    ]
    pair_intersections = {
        (a, b): baskets[a] & baskets[b] for a, b in combinations(range(100), 2)
    }
    triple_intersections = (
        pair_intersections[a, b] & baskets[c] for a, b, c in combinations(range(100), 3)
    )
    frequent_pairs = {
        pair
        for items in triple_intersections
        for pair in combinations(sorted(items), 2)
    }
    candidates = _wide_basket_candidate_pairs(
        stage(spark.createDataFrame(pa.Table.from_pylist(rows))), 3
    ).toArrow()
    assert frequent_pairs <= set(
        zip(candidates["a"].to_pylist(), candidates["b"].to_pylist())
    )
    assert len(candidates) <= len(rows) + len(frequent_pairs)


def test_staged_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    unscoped_file = get_first_input_file(stage(spark.range(3)))
    with scratch_scope():
        scoped_file = get_first_input_file(stage(spark.range(3)))
        assert scoped_file.exists()
    assert scoped_file.is_relative_to(urlparse(get_shared_folder(spark).path).path)
    assert unscoped_file.exists() and not scoped_file.exists()
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir
