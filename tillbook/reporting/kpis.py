"""The KPI summary and the nine grouped KPI tables.

Grouped tables exclude rows with a null grouping key, so their totals may be lower than the summary;
:func:`tillbook.quality.reconciliation.reconcile_kpis` reports the difference.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import (
    comparable,
    format_count,
    format_money,
    format_percent,
    round_kpi,
    sum_or_zero,
)
from tillbook.operators.grouping import aggregate_by

TOP_CUSTOMERS = 20

CUSTOMER_KEYS = ("customer_id", "customer_name")
PRODUCT_KEYS = ("product_id", "product_name", "category")


def revenue_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Return ``total_revenue`` grouped by ``keys``, unsorted."""
    return aggregate_by(fact, keys, total_revenue=F.sum("revenue"))


def revenue_sort_order(keys: Sequence[str]) -> list[Column]:
    """Return sort expressions for descending revenue, breaking ties by ``keys`` for deterministic results."""
    return [comparable(F.col("total_revenue")).desc(), *map(F.col, keys)]


def ranked_revenue(fact: DataFrame, *keys: str) -> DataFrame:
    """Return the result of :func:`revenue_by`, highest revenue first."""
    return revenue_by(fact, *keys).orderBy(*revenue_sort_order(keys))


def _unique_customers() -> Column:
    """Count distinct customers.

    The filter makes Spark compute the other aggregates separately instead of shuffling them once per customer.
    """
    return F.expr("count(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL)")


def summary_aggregates() -> list[Column]:
    """Return the five unrounded KPI card aggregates. Each fact row counts as one transaction and one order."""
    return [
        sum_or_zero("revenue").alias("total_revenue"),
        F.count("*").alias("total_transactions"),
        _unique_customers().alias("unique_customers"),
        F.avg("revenue").alias("avg_order_value"),
        (F.avg("discount") * 100).alias("avg_discount_pct"),
    ]


def summary(fact: DataFrame) -> DataFrame:
    """Return one row of summary metrics, rounded to two decimals."""
    columns_to_round = ("total_revenue", "avg_order_value", "avg_discount_pct")
    return fact.agg(*summary_aggregates()).withColumns(
        {name: round_kpi(F.col(name)) for name in columns_to_round}
    )


def formatted_summary(fact: DataFrame) -> DataFrame:
    """Return one row of summary metrics formatted for display."""
    return format_kpi_cards(fact.agg(*summary_aggregates()))


def format_kpi_cards(metrics: DataFrame) -> DataFrame:
    """Format the :func:`summary_aggregates` columns as display strings."""
    formatters = {
        "total_revenue": format_money,
        "total_transactions": format_count,
        "unique_customers": format_count,
        "avg_order_value": format_money,
        "avg_discount_pct": format_percent,
    }
    return metrics.withColumns(
        {name: formatter(F.col(name)) for name, formatter in formatters.items()}
    )


def revenue_by_category(fact: DataFrame) -> DataFrame:
    """Return revenue per category, including ``Unknown``, highest first."""
    return ranked_revenue(fact, "category")


def revenue_by_city(fact: DataFrame) -> DataFrame:
    """Revenue per city, highest first."""
    return ranked_revenue(fact, "city")


def revenue_by_product(fact: DataFrame) -> DataFrame:
    """Return revenue per product id, name and category, highest first. One product may span several rows."""
    return ranked_revenue(fact, *PRODUCT_KEYS)


def revenue_by_payment(fact: DataFrame) -> DataFrame:
    """Return revenue per payment method, highest first."""
    return ranked_revenue(fact, "payment_method")


def revenue_by_channel(fact: DataFrame) -> DataFrame:
    """Return revenue per sales channel, sorted by channel name."""
    return revenue_by(fact, "purchase_location").orderBy("purchase_location")


def revenue_monthly(fact: DataFrame) -> DataFrame:
    """Return revenue for each month with sales, oldest first."""
    return revenue_by(fact, "year", "month", "month_name").orderBy("year", "month")


def city_category(fact: DataFrame) -> DataFrame:
    """Return transaction count and revenue per city and category. The count excludes null transaction ids."""
    return aggregate_by(
        fact, ["city", "category"], **_transactions_and_revenue()
    ).orderBy("city", "category")


def quarterly(fact: DataFrame) -> DataFrame:
    """Return transaction count, revenue, distinct customers and mean discount fraction per calendar quarter."""
    return aggregate_by(
        fact,
        ["year", "quarter"],
        **_transactions_and_revenue(),
        unique_customers=_unique_customers(),
        avg_discount=F.avg("discount"),
    ).orderBy("year", "quarter")


def top_customers(fact: DataFrame, n: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top ``n`` (customer id, name) pairs by revenue. Each spelling of a name is ranked separately."""
    return ranked_revenue(fact, *CUSTOMER_KEYS).limit(n)


def _transactions_and_revenue() -> dict[str, Column]:
    return {"transactions": F.count("transaction_id"), "revenue": F.sum("revenue")}


class KpiTable(NamedTuple):
    """Definition of a published KPI table: its builder function, grouping keys and revenue column."""

    build: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    revenue_column: str = "total_revenue"


KPI_TABLES = {
    "kpi_summary": KpiTable(summary, ()),
    "kpi_revenue_by_category": KpiTable(revenue_by_category, ("category",)),
    "kpi_revenue_by_city": KpiTable(revenue_by_city, ("city",)),
    "kpi_revenue_by_product": KpiTable(revenue_by_product, PRODUCT_KEYS),
    "kpi_revenue_monthly": KpiTable(revenue_monthly, ("year", "month")),
    "kpi_revenue_by_payment": KpiTable(revenue_by_payment, ("payment_method",)),
    "kpi_revenue_by_channel": KpiTable(revenue_by_channel, ("purchase_location",)),
    "kpi_city_category": KpiTable(city_category, ("city", "category"), "revenue"),
    "kpi_quarterly": KpiTable(quarterly, ("year", "quarter"), "revenue"),
    "kpi_top_customers": KpiTable(top_customers, CUSTOMER_KEYS),
}

# All fact columns required to build the KPI tables.
KPI_INPUT_COLUMNS = (
    *dict.fromkeys(key for table in KPI_TABLES.values() for key in table.keys),
    "month_name",
    "transaction_id",
    "discount",
    "revenue",
)


def build_kpi_tables(fact: DataFrame) -> dict[str, DataFrame]:
    """Build all ten KPI tables, keyed by name. Pass a materialized fact table to avoid rerunning cleaning for each."""
    return {name: table.build(fact) for name, table in KPI_TABLES.items()}
