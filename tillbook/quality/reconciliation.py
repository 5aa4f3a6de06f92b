"""Reconciliation checks: differences between feeds, double-counted sales, and KPI totals against the fact table."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.cleaning.dedup import dedup_priority
from tillbook.functions.money import sum_or_zero
from tillbook.operators.staging import stage
from tillbook.reporting.kpis import CUSTOMER_KEYS, KPI_TABLES, top_customers
from tillbook.schema import ID_COLUMNS, SALE_COLUMNS, SALE_KEY
from tillbook.sources.feeds import get_source_order_columns


def reconcile_feeds(sales: DataFrame, left_source: str, right_source: str) -> DataFrame:
    """Report which of two sources contain each sale and which columns differ between their deduplicated records.

    Both sources are deduplicated and paired in one aggregation, so the feeds are shuffled once and never joined.
    """
    non_key_columns = [name for name in SALE_COLUMNS if name not in SALE_KEY]

    def get_preferred_record(source: str) -> Column:
        return F.max_by(
            F.struct("row_no", *non_key_columns),
            F.when(F.col("source") == source, dedup_priority(sales)),
        )

    left = F.col("one")
    right = F.col("two")
    differing_columns = F.col("differing_columns")
    diff_expr = F.concat_ws(
        ",",
        *(
            F.when(~left[name].eqNullSafe(right[name]), name)
            for name in non_key_columns
        ),
    )
    outcome = (
        F.when(right.isNull(), "only_1")
        .when(left.isNull(), "only_2")
        .when(differing_columns == "", "identical")
        .when(
            ~left["payment_status"].eqNullSafe(right["payment_status"]),
            "status_differs",
        )
        .otherwise("details_differ")
    )
    return (
        sales.where(F.col("source").isin(left_source, right_source))
        .groupBy(*SALE_KEY)
        .agg(
            get_preferred_record(left_source).alias("one"),
            get_preferred_record(right_source).alias("two"),
        )
        .withColumn(
            "differing_columns", F.when(left.isNotNull() & right.isNotNull(), diff_expr)
        )
        .withColumns(
            {
                "row_no_1": left["row_no"],
                "row_no_2": right["row_no"],
                "outcome": outcome,
            }
        )
        .select(
            "row_no_1", "row_no_2", "transaction_id", "outcome", "differing_columns"
        )
    )


def find_double_counted_sales(fact: DataFrame) -> DataFrame:
    """Return sales duplicated in the fact table because their source records format the same date differently.

    The fact table has one row per raw date string for a sale, so the number of date formats bounds its row count.
    """
    sale_keys = [*ID_COLUMNS, "quantity", "sale_day"]
    is_first = (
        F.row_number().over(
            Window.partitionBy(*sale_keys).orderBy(*get_source_order_columns(fact))
        )
        == 1
    )
    return (
        fact.where(F.col("transaction_id").isNotNull())
        .withColumn("sale_day", F.col("transaction_date").cast("date"))
        .withColumn("is_first", is_first)
        .groupBy(*sale_keys)
        .agg(
            *(
                F.max(F.when(F.col("is_first"), F.col(name))).alias(name)
                for name in ("source", "row_no")
            ),
            F.count("*").alias("copies"),
            F.sum(F.when(~F.col("is_first"), F.col("revenue"))).alias("excess_revenue"),
            (F.min("source") != F.max("source")).alias("cross_system"),
        )
        .where(F.col("copies") > 1)
        .select(
            "source",
            "row_no",
            "transaction_id",
            "sale_day",
            "copies",
            "excess_revenue",
            "cross_system",
        )
    )


def reconcile_kpis(fact: DataFrame) -> DataFrame:
    """Return the reported revenue, omitted rows and omitted revenue of each grouped KPI table.

    A single pass aggregates the fact table by customer and per-table inclusion flags, without building the KPI tables.
    """
    keys_by_table = {
        name: table.keys for name, table in KPI_TABLES.items() if table.keys
    }
    inclusion_flags = (
        reduce(and_, map(F.isnotnull, keys)).alias(name)
        for name, keys in keys_by_table.items()
    )
    subtotals = stage(
        fact.groupBy(*CUSTOMER_KEYS, *inclusion_flags).agg(
            F.count("*").alias("rows"), F.sum("revenue").alias("revenue")
        )
    )

    def reconcile_table(table_name: str) -> Column:
        is_included = F.col(table_name)
        return F.struct(
            F.lit(table_name).alias("output_name"),
            sum_or_zero(F.when(is_included, F.col("revenue"))).alias(
                "reported_revenue"
            ),
            sum_or_zero(F.when(~is_included, F.col("rows"))).alias("omitted_rows"),
            sum_or_zero(F.when(~is_included, F.col("revenue"))).alias(
                "omitted_revenue"
            ),
        )

    return (
        subtotals.join(
            F.broadcast(top_customers(subtotals)), list(CUSTOMER_KEYS), "left"
        )
        .withColumn("kpi_top_customers", F.col("total_revenue").isNotNull())
        .agg(F.array(*map(reconcile_table, keys_by_table)).alias("accounts"))
        .select(F.inline("accounts"))
    )
