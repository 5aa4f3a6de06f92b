"""Maintain per-key sales totals incrementally from a ledger's change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.grouping import aggregate_by
from tillbook.operators.staging import stage
from tillbook.storage.keyed_table import KeyedTable
from tillbook.storage.table_store import Snapshot, Update


def merge_changes(update: Update, totals: KeyedTable, changes: DataFrame) -> DataFrame:
    """Add the inserts in ``changes`` to the totals, subtract the deletes, and return the materialised deltas per key.

    Only the affected keys are re-aggregated. Changes with a null key column are ignored.
    """
    deltas = _sum_deltas(_to_signed_deltas(changes), totals)
    if totals.name not in update:
        return update.replace(totals.name, deltas)
    deltas = stage(deltas)
    if not deltas.isEmpty():
        totals.upsert(
            update,
            stage(
                _sum_deltas(totals.look_up(update, deltas).unionByName(deltas), totals)
            ),
        )
    return deltas


def read_totals(snapshot: Snapshot, totals: KeyedTable) -> DataFrame:
    """Return ``sale_rows`` and ``total_revenue`` for each key with at least one remaining sale."""
    revenue = F.zeroifnull("exact").cast("double") + F.zeroifnull("oversized")
    return (
        totals.read(snapshot)
        .where("sale_rows > 0")
        .select(*totals.keys, "sale_rows", revenue.alias("total_revenue"))
    )


def _to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Convert changes to signed deltas. Revenue is a decimal, so a delete cancels its insert exactly, in any order."""
    sign = F.when(F.col("change") == "insert", 1).otherwise(-1)
    revenue = F.col("revenue") * sign
    fits_decimal = F.abs(revenue) < 1e15
    return changes.withColumns(
        {
            "sale_rows": sign,
            "exact": F.when(fits_decimal, revenue).cast("decimal(38, 14)"),
            "oversized": F.when(~fits_decimal, revenue),
        }
    )


def _sum_deltas(deltas: DataFrame, totals: KeyedTable) -> DataFrame:
    return aggregate_by(
        deltas,
        totals.keys,
        **{name: F.sum(name) for name in ("sale_rows", "exact", "oversized")}
    )
