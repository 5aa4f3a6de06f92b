"""Tests for tie-breaking, slicers and drill-through on synthetic fact tables."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import read_rows
from tillbook.cleaning.fact import read_fact
from tillbook.operators.skew import HOT_KEY_SETTING
from tillbook.operators.staging import stage
from tillbook.reporting import kpis, slicers
from tillbook.reporting.slicers import (
    apply_slicer,
    drill_through,
    drill_through_feeds,
    sales_by_slicer,
)
from tillbook.sources.tables import SLICER_TABLE, read_inputs, read_table


@pytest.fixture(scope="module")
def fact(spark, odd_dir):
    return stage(read_fact(spark, odd_dir))


def test_top_customers_breaks_ties_by_id_and_name(spark):
    rows = [(n, "Ann", 0.3 + n * 1e-9) for n in range(30)] + [
        (5, "ann", 0.3),
        (None, "Nobody", 9.0),
        (40, None, 9.0),
    ]
    fact = spark.createDataFrame(
        rows, "customer_id bigint, customer_name string, revenue double"
    )
    expected = sorted([(n, "Ann") for n in range(19)] + [(5, "ann")])
    assert collect_rows(kpis.top_customers(fact), *kpis.CUSTOMER_KEYS) == expected


@pytest.mark.parametrize("name", ["kpi_revenue_by_product", "kpi_revenue_by_city"])
def test_feed_drill_through_matches_fact_drill_through(spark, odd_dir, fact, name):
    table = kpis.KPI_TABLES[name]
    kpi_rows = table.build(fact).limit(3)
    from_feeds = drill_through_feeds(read_inputs(spark, odd_dir), kpi_rows, table.keys)
    assert_same_rows(
        from_feeds.collect(), drill_through(fact, kpi_rows, table.keys).collect()
    )


def test_ad_hoc_slicer_matches_saved_slicer(spark, odd_dir, fact):
    saved = collect_rows(
        sales_by_slicer(fact, read_table(spark, odd_dir, SLICER_TABLE)),
        "slicer_id",
        "source",
        "row_no",
    )
    for slicer in read_rows(odd_dir, SLICER_TABLE):
        slicer_id = slicer.pop("slicer_id")
        selected = collect_rows(apply_slicer(fact, **slicer), "source", "row_no")
        assert_same_rows(selected, [row[1:] for row in saved if row[0] == slicer_id])


@pytest.mark.parametrize(
    "customers", [1000, 3], ids=["small_customers", "hot_customers"]
)
def test_cube_task_count_scales_with_input_size(
    spark, configure, monkeypatch, customers
):
    monkeypatch.setattr(slicers, "CUBE_SALES_PER_TASK", 100, raising=False)
    configure({HOT_KEY_SETTING: "100"})
    sc = spark.sparkContext
    min_tasks = spark.sparkContext.defaultParallelism + 20
    sales = spark.range(100 * min_tasks).selectExpr(
        f"nullif(id % {customers}, 0) AS customer_id",
        "make_timestamp_ntz(2024, id % 11 + 1, 15, 0, 0, 0) AS transaction_date",
        "string(nullif(id % 7, 0)) AS city",
        "string(id % 13) AS category",
        "if(id % 2 = 0, 'UPI', '') AS payment_method",
        "double(id) AS revenue",
    )
    cube = slicers.slicer_cube(sales)
    job_group = f"cube-{customers}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    cells = cube.collect()
    sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    stage_ids = {
        n
        for job_id in tracker.getJobIdsForGroup(job_group)
        for n in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        >= min_tasks
    )
    expected = (
        sales.withColumn("month_start", F.trunc("transaction_date", "month"))
        .cube(*slicers.CUBE_DIMENSIONS)
        .agg(
            F.sum("revenue"),
            F.count("*"),
            F.count_distinct("customer_id"),
            F.grouping_id(),
        )
    )
    assert_same_rows(
        cells, [(grouping_id, *cell) for *cell, grouping_id in expected.collect()]
    )


@pytest.mark.parametrize("name", kpis.KPI_TABLES)
def test_drill_through_revenue_reconciles_with_kpi_rows(fact, name):
    table = kpis.KPI_TABLES[name]
    sliced = apply_slicer(fact, payment_methods=["UPI", "Card", ""])
    kpi_rows = table.build(sliced).limit(2)
    kpi_revenue = sum(
        revenue for (revenue,) in collect_rows(kpi_rows, table.revenue_column)
    )
    detail_rows = drill_through(sliced, kpi_rows, table.keys)
    assert detail_rows.columns == fact.columns
    assert kpi_revenue > 0
    assert sum(
        revenue for (revenue,) in collect_rows(detail_rows, "revenue")
    ) == pytest.approx(kpi_revenue, abs=0.01)
