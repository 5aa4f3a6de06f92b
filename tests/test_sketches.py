"""Tests that sketch estimates stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import run_sql_definition, collect_rows
from tillbook.reporting import queries, sketches


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, sql):
    return run_sql_definition(data_dir, "retail_cleaned").query("fact", sql).fetchall()


def test_unique_customers_at_every_level(spark, data_dir):
    levels = ("city_quarter", "city", "quarter", "all")
    sql = """
        SELECT grouping(city, quarter), city, year, quarter, count(*), count(DISTINCT customer_id)
        FROM fact WHERE city IS NOT NULL GROUP BY CUBE (city, (year, quarter)) HAVING count(*) > 0
    """
    expected = {(levels[row[0]], *row[1:4]): row[4:] for row in exact(data_dir, sql)}
    estimates = collect_rows(queries.approx_unique_customers(spark, data_dir))
    assert len(estimates) == len(expected)
    for *group_key, row_count, estimate in estimates:
        expected_row_count, expected_customers = expected[tuple(group_key)]
        assert row_count == expected_row_count and estimate == pytest.approx(
            expected_customers, rel=0.03
        )


def test_order_value_quantiles(spark, data_dir):
    values = dict(
        exact(
            data_dir,
            "SELECT category, list(revenue) FROM fact WHERE category IS NOT NULL GROUP BY ALL",
        )
    )
    estimates = collect_rows(queries.approx_order_value_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == [
        (name, p) for name in sorted(values) for p in sketches.PERCENTILES
    ]
    for category, percentile, row_count, estimate in estimates:
        category_values = values[category]
        assert row_count == len(category_values) and estimate in category_values
        assert (
            sum(value < estimate for value in category_values) / row_count
            <= percentile / 100 + 0.002
        )
        assert (
            sum(value <= estimate for value in category_values) / row_count
            >= percentile / 100 - 0.002
        )


def test_frequent_products(spark, data_dir):
    sql = """
        SELECT year, product_id, sum(count(*)) OVER (PARTITION BY year), count(*)
        FROM fact WHERE product_id IS NOT NULL GROUP BY year, product_id
    """
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_frequent_products(spark, data_dir))
    }
    for year, product_id, year_rows, product_rows in exact(data_dir, sql):
        if (year, product_id) in estimates:
            assert product_rows >= 0.004 * year_rows
            assert estimates.pop((year, product_id)) == (
                year_rows,
                pytest.approx(product_rows, abs=0.001 * year_rows),
            )
        else:
            assert product_rows < 0.005 * year_rows
    assert not estimates


def test_sketches_stay_accurate_at_high_cardinality(spark):
    bucket = F.col("id") % 1000
    product_id = (
        F.when(bucket < 330, -1)
        .when(bucket < 335, -2)
        .when(bucket < 338, -3)
        .otherwise(F.col("id"))
    )
    fact = spark.range(1_000_000).withColumns(
        {
            "year": F.lit(2024),
            "quarter": F.col("id") % 3,
            "city": F.lit("Pune"),
            "customer_id": F.col("id") % 400_000,
            "product_id": product_id,
        }
    )
    product_counts = dict(
        collect_rows(sketches.frequent_products(fact), "product_id", "approx_rows")
    )
    assert product_counts == pytest.approx({-1: 330_000, -2: 5_000}, abs=500)
    customer_sketches = sketches.customer_sketches(fact)
    assert all(
        len(sketch) < 17_000
        for (sketch,) in collect_rows(customer_sketches, "customers")
    )
    estimates = dict(
        collect_rows(
            sketches.estimate_unique_customers(customer_sketches),
            "level",
            "approx_customers",
        )
    )
    assert estimates["all"] == pytest.approx(400_000, rel=0.03)
