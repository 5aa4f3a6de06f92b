"""Incremental maintenance of the cleaned fact table and its KPI views as sales and reversals arrive."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.cleaning.fact import DEFAULT_OPTIONS, CleaningOptions
from tillbook.cleaning.master import product_lookup
from tillbook.operators.ranking import top_ranked
from tillbook.operators.staging import stage
from tillbook.plans.fact_ledger import FACT_LEDGER, apply_load
from tillbook.plans.running_totals import merge_changes, read_totals
from tillbook.reporting.kpis import CUSTOMER_KEYS, TOP_CUSTOMERS, revenue_sort_order
from tillbook.sources.csv_feeds import CSV_SOURCE, SCHEMA_REPORT_TABLE, load_csv
from tillbook.sources.feeds import combine_feeds
from tillbook.storage.keyed_table import KeyedTable
from tillbook.storage.table_store import Update
from tillbook.streaming.sinks import BatchHandler, start_stream_to_store
from tillbook.streaming.sources import LandingSource


class LiveView(NamedTuple):
    """A view materialized as ``table``, built from running ``sale_rows`` and ``total_revenue`` grouped by ``keys``."""

    table: str
    keys: tuple[str, ...]
    present: Callable[[DataFrame], DataFrame]

    @property
    def totals(self) -> KeyedTable:
        return KeyedTable(f"{self.table}_totals", f"{self.table}_changes", self.keys)


DAILY_REVENUE = LiveView(
    "daily_revenue",
    ("sale_day", "category"),
    lambda df: df.withColumnsRenamed(
        {"sale_rows": "transactions", "total_revenue": "revenue"}
    ),
)
# Keep totals for all customers: totals can decrease, so anyone may enter the top N. Ranking does not shuffle them.
LEADING_CUSTOMERS = LiveView(
    "top_customers",
    CUSTOMER_KEYS,
    lambda df: top_ranked(
        df.drop("sale_rows"),
        revenue_sort_order(CUSTOMER_KEYS),
        TOP_CUSTOMERS,
        "revenue_rank",
    ),
)


def maintain_fact(
    sales: DataFrame,
    master: DataFrame,
    folder: str,
    views: Sequence[LiveView] = (),
    options: CleaningOptions = DEFAULT_OPTIONS,
    every: str | None = None,
    views_only: bool = False,
) -> StreamingQuery:
    """Merge a stream of raw sales into the ledger under ``folder``, and update the ``views`` in the same commit.

    The product master is read once, at startup. Use the same options for every run on a given folder. A view that is
    stale, because it is new or because another job wrote to the fact table, is rebuilt in the next micro-batch.

    :param views_only: clean and store only the columns that views need. Use when the fact table itself is never read.
    """
    return start_stream_to_store(
        sales, folder, _make_merge_handler(master, views, options, views_only), every
    )


def maintain_fact_from_csv(
    deliveries: LandingSource,
    master: DataFrame,
    folder: str,
    extra_columns: Sequence[str] = (),
    views: Sequence[LiveView] = (),
    options: CleaningOptions = DEFAULT_OPTIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Like :func:`maintain_fact`, but for incoming CSV files. Each is parsed using its own header and loaded once.

    The schema report and quarantine table are written in each commit. The quarantine holds raw malformed records,
    including contact details, so give its folder the same access controls as the source files.
    """
    merge_batch = _make_merge_handler(master, views, options, views_only=False)

    def load_batch(update: Update, batch_id: int, files_df: DataFrame) -> None:
        records_df = load_csv(
            deliveries.unreported(files_df, update, SCHEMA_REPORT_TABLE),
            update.accumulate,
            extra_columns,
        )
        merge_batch(update, batch_id, combine_feeds({CSV_SOURCE: records_df}))

    return start_stream_to_store(deliveries.files, folder, load_batch, every)


def _make_merge_handler(
    master: DataFrame,
    views: Sequence[LiveView],
    options: CleaningOptions,
    views_only: bool,
) -> BatchHandler:
    products_df = stage(product_lookup(master))

    def merge_batch(update: Update, batch_id: int, sales: DataFrame) -> None:
        stale_views = [
            view
            for view in views
            if update.written_in(view.table) < update.written_in(FACT_LEDGER.entries)
        ]
        changes_df = apply_load(
            update, batch_id, sales, products_df, options, totals_only=views_only
        )
        for view in stale_views:
            for table in view.totals.tables:
                update.forget(table)
        for view in views:
            _refresh_view(
                update,
                view,
                FACT_LEDGER.changes(update) if view in stale_views else changes_df,
            )
        FACT_LEDGER.compact(update)

    return merge_batch


def _refresh_view(update: Update, view: LiveView, changes_df: DataFrame) -> None:
    merge_changes(
        update,
        view.totals,
        changes_df.withColumn("sale_day", F.col("transaction_date").cast("date")),
    )
    update.replace(view.table, view.present(read_totals(update, view.totals)))
