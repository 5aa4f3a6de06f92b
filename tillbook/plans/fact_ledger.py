"""Maintain the fact table as a :mod:`ledger <tillbook.plans.ledger>`: merge loads and withdraw faulty deliveries."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.cleaning.fact import (
    DEFAULT_OPTIONS,
    CleaningOptions,
    is_valid,
    repair_sales,
)
from tillbook.cleaning.master import REPAIR_FLAGS, join_product_master
from tillbook.functions.dates import start_of_day
from tillbook.operators.joins import filter_by_keys, fits_broadcast
from tillbook.operators.ranking import DedupSpec
from tillbook.operators.staging import scratch_scope, stage
from tillbook.plans.ledger import MAX_FOLDERS_PER_MONTH, RAW_SALE_KEY, Ledger
from tillbook.schema import LEDGER_COLUMNS, SALE_KEY
from tillbook.storage.table_store import Snapshot, TableStore, Update

LEDGER_TABLE = "fact_ledger"
DELETED_TABLE = "fact_deleted"
WITHDRAWALS_TABLE = "withdrawn_deliveries"
FACT_LEDGER = Ledger(
    LEDGER_TABLE,
    DELETED_TABLE,
    "fact_purged",
    ("customer_name", "category", "transaction_date", "revenue"),
)

# A range of deliveries: (source, inclusive start date, exclusive end date).
Deliveries = tuple[str, date, date]


def merge_load(
    store: TableStore,
    load_no: int,
    sales: DataFrame,
    products: DataFrame,
    options: CleaningOptions = DEFAULT_OPTIONS,
) -> bool:
    """Atomically merge raw ``sales`` into the fact table, and return whether the load was new.

    Loads may arrive in any order. A load whose number is already committed is skipped. Replaying its rows under a new
    number is also safe, because they never supersede the stored rows.
    """
    if store.has_load(load_no):
        return False
    with scratch_scope(), store.update(load_no) as update:
        apply_load(update, load_no, sales, products, options)
    return True


def apply_load(
    update: Update,
    load_no: int | None,
    sales: DataFrame,
    products: DataFrame,
    options: CleaningOptions = DEFAULT_OPTIONS,
    totals_only: bool = False,
) -> DataFrame:
    """Write a load within an existing update, and return the changes it makes (see :func:`read_change_log`).

    :param totals_only: store only the columns needed for running totals, for a ledger never read as a fact table.
    """
    if withdrawals := _read_withdrawals(update):
        sales = sales.where(~_is_delivered_in(withdrawals))
    if not fits_broadcast(products):
        sold_product_ids = stage(sales.select("product_id").distinct())
        products = stage(filter_by_keys(products, sold_product_ids, ["product_id"]))

    def assess(records: DataFrame, dedup_spec: DedupSpec) -> DataFrame:
        entries = repair_sales(
            join_product_master(records, products, dedup_spec), options
        ).withColumn("valid", is_valid())
        return (
            FACT_LEDGER.essentials(entries)
            if totals_only
            else entries.drop(*REPAIR_FLAGS)
        )

    return FACT_LEDGER.enter(update, load_no, sales, assess, options)


def withdraw_deliveries(
    store: TableStore,
    deliveries: Deliveries,
    sales: DataFrame,
    products: DataFrame,
    options: CleaningOptions = DEFAULT_OPTIONS,
) -> None:
    """Atomically and permanently remove one source's deliveries in a date range from the fact table.

    Each withdrawn entry is replaced by the top-ranked remaining record of that sale in the raw ``sales``, if any. These
    changes are logged with a null ``load_no``. Withdrawals are idempotent, and later loads ignore the withdrawn rows.
    """
    with scratch_scope(), store.update() as update:
        withdrawals = _read_withdrawals(update)
        if deliveries in withdrawals:
            return
        periods = sales.sparkSession.createDataFrame(
            [*withdrawals, deliveries], "source string, start date, end date"
        )
        update.replace(WITHDRAWALS_TABLE, periods.coalesce(1))
        withdrawn = stage(
            FACT_LEDGER.essentials(
                FACT_LEDGER.current(update).where(_is_delivered_in([deliveries]))
            )
        )
        FACT_LEDGER.delete(update, None, withdrawn)
        withdrawn_keys = withdrawn.select(*RAW_SALE_KEY).toDF(*SALE_KEY)
        apply_load(
            update,
            None,
            stage(filter_by_keys(sales, withdrawn_keys, SALE_KEY)),
            products,
            options,
        )


def read_current_fact(store: TableStore, months: set[int] | None = None) -> DataFrame:
    """Read the fact table as of the last load, optionally limited to ``months`` (yyyyMM integers such as 202403)."""
    return (
        FACT_LEDGER.current(store.snapshot(), months)
        .where("valid")
        .drop(*LEDGER_COLUMNS)
    )


def read_change_log(store: TableStore) -> DataFrame:
    """Return every row inserted into or deleted from the fact table, with its ``load_no`` and ``change`` type."""
    return FACT_LEDGER.changes(store.snapshot())


def compact_ledger(store: TableStore, max_folders: int = MAX_FOLDERS_PER_MONTH) -> None:
    """Compact month partitions with more than ``max_folders`` folders in a separate commit. Run this between loads."""
    with store.update() as update:
        FACT_LEDGER.compact(update, max_folders)


def _read_withdrawals(snapshot: Snapshot) -> list[Deliveries]:
    """Collect the withdrawn delivery ranges. The table has just one row per withdrawal."""
    return (
        list(map(tuple, snapshot.read(WITHDRAWALS_TABLE).collect()))
        if WITHDRAWALS_TABLE in snapshot
        else []
    )


def _is_delivered_in(periods: list[Deliveries]) -> Column:
    conditions = (
        (F.col("source") == source)
        & (F.col("loaded_at") >= start_of_day(start))
        & (F.col("loaded_at") < start_of_day(end))
        for source, start, end in periods
    )
    return reduce(or_, conditions).eqNullSafe(True)
