"""Tests for the physical plan properties that the jobs rely on to scale."""

import random
import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.tables import sale, write_data_dir
from tillbook.catalog import get_all_queries
from tillbook.cleaning.dedup import dedup_by_status, dedup_exact
from tillbook.cleaning.fact import clean_sales, read_fact
from tillbook.operators.skew import MAX_HOT_KEYS
from tillbook.operators.staging import stage
from tillbook.plans.batch_run import materialise_assessed_sales
from tillbook.reporting import kpis
from tillbook.reporting.slicers import apply_slicer
from tillbook.sources.feeds import combine_feeds
from tillbook.sources.tables import read_inputs, read_workbooks
from tillbook.sources.workbooks import decode_workbooks, build_workbook_inputs

QUERIES = get_all_queries()
JIT_LIMIT_IN_BYTES = 8000
LONGEST_CHAIN_QUERIES = (
    "retail_cleaned",
    "slicer_cube",
    "ingest_csv_feeds",
    "workbook_quality_audit",
)


@pytest.fixture
def plan_of(configure, capsys):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_shuffles_feeds_once_without_python_udfs(spark, sample_dir, plan_of):
    plan = plan_of(read_fact(spark, sample_dir))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "transaction_id",
        "product_id",
    ]
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"]
    assert plan.count("FileScan") == 3 and "Python" not in plan


def test_master_above_broadcast_threshold_reuses_dedup_shuffle(
    spark, sample_dir, plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    fact = read_fact(spark, sample_dir)

    def get_shuffle_depth(node):
        if "BroadcastExchange" in node.nodeName():
            return 0
        children = (node.children().apply(n) for n in range(node.children().size()))
        return (node.nodeName() == "Exchange") + max(
            map(get_shuffle_depth, children), default=0
        )

    plan = plan_of(fact)
    assert re.search(r"(SortMerge|ShuffledHash)Join \[_place#\d+L]", plan)
    assert len(re.findall(r"FileScan .*retail_data\d", plan)) == 2
    assert f"TakeOrderedAndProject(limit={MAX_HOT_KEYS}" in plan
    assert get_shuffle_depth(fact._jdf.queryExecution().executedPlan()) == 1


def test_kpi_prunes_columns_and_avoids_date_parsing_in_filters(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["kpi_revenue_by_city"](spark, sample_dir))
    assert not re.search("email|phone|customer_name|product_name|payment_method", plan)
    assert not re.search(r"Filter .*RLIKE", plan)
    assert "GreaterThanOrEqual(payment_status,SUCCESSFUL)" in plan


def test_slicer_filters_are_pushed_down_to_stored_fact_scan(spark, odd_dir, plan_of):
    plan = plan_of(
        apply_slicer(
            stage(read_fact(spark, odd_dir)), date(2024, 1, 1), cities=["Pune", "Goa"]
        )
    )
    assert "GreaterThanOrEqual(transaction_date" in plan and "In(city" in plan


@pytest.mark.parametrize(
    "name",
    ["slice_sales", "match_products_by_name", "quality_audit", "price_at_sale_time"],
)
def test_plan_has_no_cartesian_or_nested_loop_joins(spark, odd_dir, plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan_of(QUERIES[name](spark, odd_dir))
    )


def fact_from_workbooks(spark, data_dir):
    return clean_sales(
        build_workbook_inputs(stage(decode_workbooks(read_workbooks(spark, data_dir))))
    )


@pytest.mark.parametrize(
    "query", [*map(QUERIES.get, LONGEST_CHAIN_QUERIES), fact_from_workbooks]
)
def test_codegen_methods_stay_within_jit_limit(
    spark, sample_dir, plan_of, configure, query
):
    configure({"spark.sql.codegen.hugeMethodLimit": "65535"})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(query(spark, sample_dir), "codegen")
    )
    assert 0 < max(map(int, method_sizes)) <= JIT_LIMIT_IN_BYTES


@pytest.mark.parametrize("deduplicate", [dedup_exact, dedup_by_status])
def test_duplicates_are_combined_before_shuffle(spark, configure, deduplicate):
    configure({"spark.sql.adaptive.enabled": "false"})
    duplicates = spark.range(200_000, numPartitions=4).select(
        F.col("id").alias("row_no"), F.floor(F.col("id") / 1e6).alias("transaction_id")
    )
    deduplicated = deduplicate(combine_feeds({"till": duplicates}))
    assert [row.row_no for row in deduplicated.collect()] == [0]
    node = deduplicated._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert node.metrics().apply("shuffleRecordsWritten").value() == 4


def get_shuffle_bytes(df):
    def sum_shuffle_bytes(node):
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def test_cleaning_and_audit_shuffle_fewer_bytes_than_raw_repartition(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.enabled": "false"})
    rng = random.Random(3)
    columns = ("customer_name", "product_name", "category", "city", "payment_method")
    # Synthetic sales data.
    sales = [
        sale(
            n,
            **{name: rng.choice(["upi", "mumbai", "net banking"]) for name in columns},
        )
        for n in range(5000)
    ]
    inputs = read_inputs(spark, write_data_dir(tmp_path, retail_data1=sales))
    run = SimpleNamespace(
        keep_together=lambda _, build: {
            name: get_shuffle_bytes(df) for name, df in build().items()
        }
    )
    assert sum(materialise_assessed_sales(run, inputs)) < get_shuffle_bytes(
        inputs.sales.repartition("transaction_id")
    )


@pytest.mark.parametrize("report", [kpis.summary, kpis.quarterly])
def test_distinct_customer_count_does_not_shuffle_per_customer_amounts(
    spark, configure, report
):
    configure({"spark.sql.adaptive.enabled": "false"})
    fact = spark.range(20_000, numPartitions=2).selectExpr(
        "id % 10007 customer_id",
        "id transaction_id",
        "2024 year",
        "1 quarter",
        "sqrt(id) revenue",
        "sin(id) discount",
    )
    assert get_shuffle_bytes(report(fact)) < 2 * get_shuffle_bytes(
        fact.select("customer_id").distinct()
    )
