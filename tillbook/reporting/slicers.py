"""Dashboard interaction: slicer filters, precomputed subtotals, and drill-through from KPI rows to sales."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.cleaning.fact import DEFAULT_OPTIONS, CleaningOptions, clean_sales
from tillbook.functions.dates import start_of_day, month_start
from tillbook.operators.joins import fits_broadcast, lookup_join
from tillbook.operators.skew import transform_by_group_size
from tillbook.operators.staging import stage
from tillbook.reporting.kpis import summary_aggregates
from tillbook.schema import ID_COLUMNS, quoted
from tillbook.sources.feeds import RawInputs

CUBE_DIMENSIONS = ("month_start", "city", "category", "payment_method")
# A task holds up to 16 cube cells in memory per sale. This setting affects performance only, not results.
CUBE_SALES_PER_TASK = 50_000


def apply_slicer(
    fact: DataFrame,
    date_from: date | None = None,
    date_to: date | None = None,
    cities: Sequence[str | None] | None = None,
    categories: Sequence[str | None] | None = None,
    payment_methods: Sequence[str | None] | None = None,
) -> DataFrame:
    """Filter the fact table by one slicer before computing KPIs. On a stored table, the filters are pushed down.

    ``date_to`` is exclusive. Filters that are ``None`` or an empty list are ignored.
    """
    if date_from is not None:
        fact = fact.where(F.col("transaction_date") >= start_of_day(date_from))
    if date_to is not None:
        fact = fact.where(F.col("transaction_date") < start_of_day(date_to))
    for column, values in {
        "city": cities,
        "category": categories,
        "payment_method": payment_methods,
    }.items():
        if values:
            fact = fact.where(F.col(column).isin(*values))
    return fact


def sales_by_slicer(fact: DataFrame, slicers: DataFrame) -> DataFrame:
    """Return each fact row once per matching saved slicer, with its ``slicer_id``, in a single fact table scan.

    City is the join key, so sales are never compared with slicers for other cities. Slicers without a city filter
    use a wildcard key, and each sale is joined on both the wildcard and its own city.
    """

    def build_city_key(is_wildcard: Column, city: Column) -> Column:
        return F.struct(
            is_wildcard.alias("is_wildcard"), F.when(~is_wildcard, city).alias("city")
        )

    city = F.col("city")
    slicers_by_city = (
        slicers.withColumn("city", F.explode_outer(F.array_distinct("cities")))
        .where(_is_unfiltered("cities") | city.isNotNull())
        .withColumn("_city_key", build_city_key(_is_unfiltered("cities"), city))
        .drop("city", "cities")
    )
    join_keys = F.explode(
        F.array(build_city_key(F.lit(True), city), build_city_key(F.lit(False), city))
    )
    keyed_fact = fact.withColumn(
        "_day", F.col("transaction_date").cast("date")
    ).withColumn("_city_key", join_keys)
    day = F.col("_day")
    post_join_filters = [
        F.col("date_from").isNull() | (day >= F.col("date_from")),
        F.col("date_to").isNull() | (day < F.col("date_to")),
        _is_unfiltered("categories")
        | F.array_contains("categories", F.col("category")),
        _is_unfiltered("payment_methods")
        | F.array_contains("payment_methods", F.col("payment_method")),
    ]
    matched = lookup_join(
        keyed_fact, slicers_by_city, ["_city_key"], "inner", spread_by=["row_no"]
    )
    return matched.where(reduce(and_, post_join_filters)).select(
        *map(quoted, fact.columns), "slicer_id"
    )


def _is_unfiltered(filter_column: str) -> Column:
    return F.col(filter_column).isNull() | (F.size(filter_column) == 0)


def slicer_cards(fact: DataFrame, slicers: DataFrame) -> DataFrame:
    """Return unrounded summary KPIs for every saved slicer, including slicers that match no rows."""
    kpis = (
        sales_by_slicer(fact, slicers).groupBy("slicer_id").agg(*summary_aggregates())
    )
    all_slicer_kpis = slicers.select("slicer_id").join(kpis, "slicer_id", "left")
    zero_fill_columns = ("total_revenue", "total_transactions", "unique_customers")
    return all_slicer_kpis.withColumns(
        {name: F.zeroifnull(name) for name in zero_fill_columns}
    )


def slicer_cube(fact: DataFrame) -> DataFrame:
    """Compute revenue, row count and exact distinct customer count for every subset of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with the first dimension as the most significant bit.

    ``cube`` with a distinct count would shuffle every sale 16 times. Instead, sales are partitioned by customer, so
    cube expansion and customer deduplication happen within one task and only per-cell aggregates are shuffled.
    Skewed customer keys, such as a walk-in account, are partitioned by cell instead. The partition count scales
    with the number of sales, so memory per task stays constant as the fact table grows.
    """
    with_month = fact.withColumn("month_start", month_start(F.col("transaction_date")))
    customer_cubes = transform_by_group_size(
        with_month.select("customer_id", *CUBE_DIMENSIONS, "revenue"),
        ["customer_id"],
        small=lambda sales: _cube_per_customer(
            _aggregate_base_grain(
                _repartition_for_expansion(sales, F.col("customer_id"), sales.count())
            )
        ),
        hot=lambda sales: _cube_per_customer(
            _repartition_for_expansion(
                _aggregate_base_grain(sales),
                F.xxhash64("customer_id", *CUBE_DIMENSIONS),
                sales.count(),
            )
        ),
    )
    customer_count = F.count("customer_id").alias("unique_customers")
    return customer_cubes.groupBy("rolled_up", *CUBE_DIMENSIONS).agg(
        *_subtotal_aggregates(), customer_count
    )


def _repartition_for_expansion(
    rows: DataFrame, key: Column, sale_count: int
) -> DataFrame:
    """Repartition by ``key``. Large inputs get an explicit partition count, as AQE would use the pre-expansion size."""
    if sale_count <= CUBE_SALES_PER_TASK:
        return rows.repartition(key)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, ceil(sale_count / CUBE_SALES_PER_TASK)), key)


def _aggregate_base_grain(sales: DataFrame) -> DataFrame:
    aggregates = F.sum("revenue").alias("total_revenue"), F.count("*").alias(
        "total_transactions"
    )
    return sales.groupBy("customer_id", *CUBE_DIMENSIONS).agg(*aggregates)


def _cube_per_customer(base_totals: DataFrame) -> DataFrame:
    masked_dimensions = {
        name: F.when(F.getbit("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    return (
        base_totals.withColumn(
            "rolled_up",
            F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CUBE_DIMENSIONS) - 1))),
        )
        .withColumns(masked_dimensions)
        .groupBy("customer_id", "rolled_up", *CUBE_DIMENSIONS)
        .agg(*_subtotal_aggregates())
    )


def _subtotal_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("total_revenue", "total_transactions")]


def drill_through(
    fact: DataFrame, kpi_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join the fact table to ``kpi_rows`` on ``keys``. With no keys, as for the summary KPIs, return all rows."""
    if not keys:
        return fact
    matched = lookup_join(
        fact, kpi_rows.select(*keys), keys, "left_semi", spread_by=["row_no"]
    )
    return matched.select(*map(quoted, fact.columns))


def drill_through_feeds(
    inputs: RawInputs,
    kpi_rows: DataFrame,
    keys: Sequence[str],
    options: CleaningOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run :func:`drill_through` from raw feeds when there is no stored fact table.

    All duplicates of a sale share the same IDs. If the KPI rows are keyed by ID (such as customer or product) and
    small enough to broadcast, only the raw rows with matching IDs are shuffled and cleaned.
    """
    staged_kpis = stage(kpi_rows)
    id_keys = [key for key in keys if key in ID_COLUMNS]
    if id_keys and fits_broadcast(staged_kpis):
        sales = inputs.sales.join(
            F.broadcast(staged_kpis.select(*id_keys)), id_keys, "left_semi"
        )
        inputs = replace(inputs, sales=sales.select(*map(quoted, inputs.sales.columns)))
    return drill_through(clean_sales(inputs, options), staged_kpis, keys)
