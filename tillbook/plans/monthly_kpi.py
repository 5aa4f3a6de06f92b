"""Maintain the monthly revenue KPI table incrementally from new deliveries.

New rows are merged into a narrow sales :mod:`ledger <tillbook.plans.ledger>`, whose inserts and deletes update the
stored monthly totals. Sales priced from the product master are aggregated per product at a unit price of 1, so a list
price change can restate months from those totals without reading any sales.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.cleaning import steps
from tillbook.cleaning.fact import DEFAULT_OPTIONS, CleaningOptions, is_valid
from tillbook.functions.dates import month_key, month_name
from tillbook.operators.joins import filter_by_keys, lookup_join
from tillbook.operators.ranking import DedupSpec, first_per_group
from tillbook.operators.staging import scratch_scope
from tillbook.plans.ledger import Ledger
from tillbook.plans.product_dimension import apply_product_upsert
from tillbook.plans.running_totals import merge_changes, read_totals
from tillbook.sources.feeds import RawInputs
from tillbook.storage.keyed_table import KeyedTable
from tillbook.storage.table_store import (
    Snapshot,
    TableStore,
    Update,
    collect_partitions,
)

MONTHLY_TABLE = "monthly_revenue"
SALES_LEDGER = Ledger(
    "monthly_sales",
    "monthly_deleted",
    "monthly_purged",
    ("transaction_date", "at_list_price", "revenue"),
)
# The ``line`` key is a struct of the month and, for sales at list price, the product ID.
TOTALS = KeyedTable("monthly_totals", "monthly_total_changes", ["line"])
PRICES = KeyedTable("monthly_prices", "monthly_price_changes", ["product_id"])

# A month does not count as restated if its row count is unchanged and its revenue differs by at most this amount.
MATERIAL_CHANGE_THRESHOLD = 0.001


def publish_monthly_kpi(
    store: TableStore, inputs: RawInputs, options: CleaningOptions = DEFAULT_OPTIONS
) -> None:
    """Fully rebuild the KPI table and the state tables used by incremental refreshes."""
    with scratch_scope(), store.update() as update:
        for table in (
            MONTHLY_TABLE,
            *SALES_LEDGER.tables,
            *TOTALS.tables,
            *PRICES.tables,
        ):
            update.forget(table)
        _merge_new_rows(update, inputs, options)


def refresh_monthly_kpi(
    store: TableStore,
    inputs: RawInputs,
    is_new: Column,
    options: CleaningOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Incrementally refresh the KPI table, and return each month's old and new totals with its ``status``.

    :param is_new: predicate selecting the sales and master rows that arrived since the table was last written. No
        other rows are read, and it is safe to include rows that have already been merged.
    """
    with scratch_scope(), store.update() as update:
        before = update.read(MONTHLY_TABLE)
        _merge_new_rows(update, inputs.where(is_new), options)
        return _compare_monthly_totals(before, update.read(MONTHLY_TABLE))


def _merge_new_rows(
    update: Update, new_inputs: RawInputs, options: CleaningOptions
) -> None:
    changes = SALES_LEDGER.enter(
        update, None, new_inputs.sales, partial(_assess_sales, options=options), options
    )
    product_id = F.when(F.col("at_list_price"), F.col("product_id"))
    line_key = F.struct(
        month_key(F.col("transaction_date")).alias("month_key"),
        product_id.alias("product_id"),
    )
    changed_lines = merge_changes(
        update, TOTALS, changes.withColumn("line", line_key)
    ).select("line.*")
    repriced = apply_product_upsert(update, PRICES, new_inputs.master).where("repriced")
    SALES_LEDGER.compact(update)

    totals = read_totals(update, TOTALS).select("*", "line.*")
    if MONTHLY_TABLE not in update:
        update.replace(MONTHLY_TABLE, _compute_monthly_revenue(update, totals))
        return
    repriced_lines = filter_by_keys(totals, repriced, ["product_id"]).select("line.*")
    if months := collect_partitions(
        changed_lines.union(repriced_lines), F.col("month_key")
    ):
        unchanged = update.read(MONTHLY_TABLE).where(
            ~(F.col("year") * 100 + F.col("month")).isin(months)
        )
        recomputed = _compute_monthly_revenue(
            update, totals.where(F.col("month_key").isin(months))
        )
        update.replace(MONTHLY_TABLE, unchanged.unionByName(recomputed))


def _assess_sales(
    reports: DataFrame, contest: DedupSpec, options: CleaningOptions
) -> DataFrame:
    at_list_price = F.col("price").isNull() & F.col("product_id").isNotNull()
    return (
        first_per_group(reports, *contest)
        .withColumns(
            {
                "at_list_price": at_list_price,
                "price": F.when(at_list_price, 1.0).otherwise(F.col("price")),
            }
        )
        .transform(steps.normalize_dates, options.date_layouts, options.free_form_dates)
        .transform(steps.normalize_discounts)
        .transform(steps.add_revenue)
        .withColumn("valid", is_valid())
        .transform(SALES_LEDGER.essentials)
    )


def _compute_monthly_revenue(snapshot: Snapshot, totals: DataFrame) -> DataFrame:
    """Apply list prices to ``totals`` and aggregate by month, excluding sales with neither a price nor a list price."""
    prices = PRICES.read(snapshot).select("product_id", "price")
    factor = F.when(F.col("product_id").isNull(), 1.0).otherwise(F.col("price"))
    year = F.expr("int(month_key div 100)")
    month = F.expr("month_key % 100")
    return (
        lookup_join(totals, prices, ["product_id"], spread_by=["month_key"])
        .where(factor.isNotNull())
        .groupBy(year.alias("year"), month.alias("month"))
        .agg(
            F.sum(factor * F.col("total_revenue")).alias("total_revenue"),
            F.sum("sale_rows").alias("sale_rows"),
        )
        .withColumn("month_name", month_name(F.make_date("year", "month", F.lit(1))))
        .select("year", "month", "month_name", "total_revenue", "sale_rows")
    )


def _compare_monthly_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.selectExpr(
        "year", "month", "total_revenue AS old_revenue", "sale_rows AS old_rows"
    )
    new = after.selectExpr(
        "year", "month", "total_revenue AS new_revenue", "sale_rows AS new_rows"
    )
    revenue_changed = (
        F.abs(F.col("new_revenue") - F.col("old_revenue")) > MATERIAL_CHANGE_THRESHOLD
    )
    status = (
        F.when(F.col("old_rows") == 0, "new")
        .when(F.col("new_rows") == 0, "removed")
        .when((F.col("old_rows") != F.col("new_rows")) | revenue_changed, "restated")
        .otherwise("unchanged")
    )
    return (
        old.join(new, ["year", "month"], "full")
        .fillna(0, ["old_rows", "new_rows"])
        .select(
            "year",
            "month",
            "old_revenue",
            "new_revenue",
            "old_rows",
            "new_rows",
            status.alias("status"),
        )
    )
