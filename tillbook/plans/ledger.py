"""An incrementally maintained, merge-on-read table holding the top-ranked record of each sale.

A record that ranks first for its sale is appended as an *entry*, and the entry it supersedes gets a tombstone. A load
therefore writes only its changes, even when late-arriving rows touch every past month. Readers filter out deleted
entries, and compaction physically removes them. Top-ranked records that fail a cleaning rule are also stored, flagged
as not ``valid``: they do not count as sales, but must still suppress lower-ranked duplicates that arrive later.

All records of a sale have the same raw date. Entries and tombstones are partitioned by sale month and sorted by sale
day, so a load opens only the affected partitions and reads only the affected days. It then filters those rows by its
own keys, which are broadcast if their measured size is small enough.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.cleaning.dedup import filter_dedup_candidates, dedup_sort_order
from tillbook.cleaning.fact import CleaningOptions
from tillbook.cleaning.steps import normalize_dates
from tillbook.functions.dates import month_key
from tillbook.operators.joins import filter_by_keys
from tillbook.operators.ranking import DedupSpec
from tillbook.operators.staging import stage
from tillbook.schema import ID_COLUMNS, LEDGER_COLUMNS
from tillbook.sources.feeds import get_source_order_columns
from tillbook.storage.table_store import Snapshot, Update

MAX_FOLDERS_PER_MONTH = 128

RAW_SALE_KEY = (*ID_COLUMNS, "quantity", "raw_date")
# A commit inserts each sale at most once. Row positions cannot identify entries, because sources repeat or omit them.
_ENTRY_ID = ("commit_no", *RAW_SALE_KEY)

# Deduplicates raw records and converts them to entries, with parsed dates and a ``valid`` column.
AssessFn = Callable[[DataFrame, DedupSpec], DataFrame]


@dataclass(frozen=True)
class Ledger:
    """A ledger's table names, and the non-key columns to include in its change log.

    ``deleted`` holds tombstones for entries still in the data files, and ``purged`` for those removed by compaction.
    """

    entries: str
    deleted: str
    purged: str
    measures: Sequence[str]

    @property
    def tables(self) -> tuple[str, ...]:
        return self.entries, self.deleted, self.purged

    def enter(
        self,
        update: Update,
        load_no: int | None,
        sales: DataFrame,
        assess: AssessFn,
        options: CleaningOptions,
    ) -> DataFrame:
        """Merge raw ``sales`` into the ledger, and return the resulting :meth:`changes`."""
        load_metadata = {
            "load_no": F.lit(load_no).cast("long"),
            "commit_no": F.lit(update.commit_no),
        }
        incoming = filter_dedup_candidates(sales).withColumns(
            {**load_metadata, "raw_date": F.col("transaction_date")}
        )
        # The commit number is the final tiebreaker, so a stored record takes precedence over its replay.
        dedup_spec = DedupSpec(
            RAW_SALE_KEY,
            [*dedup_sort_order(sales, options.success_first), F.col("commit_no")],
        )

        def insert_top_ranked(candidates: DataFrame) -> DataFrame:
            new_entries = assess(candidates, dedup_spec).where(
                F.col("commit_no") == update.commit_no
            )
            return _append(
                update, self.entries, new_entries.withColumn("day_key", _day_key())
            )

        if self.entries not in update:
            return self._as_changes(insert_top_ranked(incoming), "insert")
        existing = stage(self.rivals(update, incoming, options))
        existing_candidates = existing.select(
            *RAW_SALE_KEY,
            "payment_status",
            *get_source_order_columns(existing),
            "commit_no",
        )
        inserted = insert_top_ranked(
            incoming.unionByName(existing_candidates, allowMissingColumns=True)
        )
        deletes = self.delete(
            update, load_no, filter_by_keys(existing, inserted, RAW_SALE_KEY)
        )
        return self._as_changes(inserted, "insert").unionByName(
            deletes, allowMissingColumns=True
        )

    def delete(
        self, update: Update, load_no: int | None, entries: DataFrame
    ) -> DataFrame:
        """Write tombstones for ``entries``, and return the resulting :meth:`changes`."""
        tombstones = self.essentials(entries).withColumn(
            "deleted_in", F.lit(load_no).cast("long")
        )
        return self._as_changes(_append(update, self.deleted, tombstones), "delete")

    def rivals(
        self, snapshot: Snapshot, incoming: DataFrame, options: CleaningOptions
    ) -> DataFrame:
        """Return the current entries whose sale key matches a raw ``incoming`` record."""
        with_dates = incoming.withColumn("raw_date", F.col("transaction_date"))
        with_dates = normalize_dates(
            with_dates, options.date_layouts, options.free_form_dates
        )
        keys = stage(
            with_dates.select(*RAW_SALE_KEY, _day_key().alias("day_key")).distinct()
        )
        days = [day for (day,) in keys.select("day_key").distinct().collect()]
        day_filter = f"day_key IN ({', '.join(map(str, days)) or 'NULL'})"

        def read_matching_rows(table: str) -> DataFrame:
            df = snapshot.read(table, {day // 100 for day in days}).where(day_filter)
            return filter_by_keys(df, keys, RAW_SALE_KEY)

        return self.essentials(self._without_deleted(snapshot, read_matching_rows))

    def current(
        self, snapshot: Snapshot, months: Collection[int] | None = None
    ) -> DataFrame:
        """Return each sale's current entry, valid or not, optionally limited to ``months`` (yyyyMM integers)."""
        return self._without_deleted(
            snapshot, lambda table: snapshot.read(table, months)
        )

    def changes(self, snapshot: Snapshot) -> DataFrame:
        """Return every insert and delete of a valid entry, with its ``load_no`` and ``change`` type."""
        changes = self._as_changes(snapshot.read(self.entries), "insert")
        for table, change_type in (
            (self.deleted, "delete"),
            (self.purged, "insert"),
            (self.purged, "delete"),
        ):
            if table in snapshot:
                changes = changes.unionByName(
                    self._as_changes(snapshot.read(table), change_type),
                    allowMissingColumns=True,
                )
        return changes

    def compact(self, update: Update, max_folders: int = MAX_FOLDERS_PER_MONTH) -> None:
        """Rewrite each month partition with more than ``max_folders`` folders, dropping its deleted entries.

        The current entries and the change log are unaffected.
        """
        months = {
            month
            for month, folders in update.segments(self.entries).items()
            if len(folders) > max_folders
        }
        if not months:
            return
        current_entries = self.current(update, months)
        if self.deleted in update:
            update.append(self.purged, update.read(self.deleted, months))
            update.forget(self.deleted, months)
        update.forget(self.entries, months)
        _append(update, self.entries, current_entries)

    def essentials(self, entries: DataFrame) -> DataFrame:
        """Select only the columns needed for deduplication, the change log and running totals."""
        required = {
            *LEDGER_COLUMNS,
            "source",
            *get_source_order_columns(entries),
            *RAW_SALE_KEY,
            "payment_status",
            *self.measures,
        }
        return entries.select(
            *(column for column in entries.columns if column in required)
        )

    def _without_deleted(
        self, snapshot: Snapshot, read_table: Callable[[str], DataFrame]
    ) -> DataFrame:
        if self.deleted not in snapshot:
            return read_table(self.entries)
        return filter_by_keys(
            read_table(self.entries), read_table(self.deleted), _ENTRY_ID, "left_anti"
        )

    def _as_changes(self, entries: DataFrame, change_type: str) -> DataFrame:
        with_load_no = (
            entries.withColumn("load_no", F.col("deleted_in"))
            if change_type == "delete"
            else entries
        )
        changes = (
            self.essentials(with_load_no)
            .where("valid")
            .withColumn("change", F.lit(change_type))
        )
        return changes.drop(
            *(column for column in LEDGER_COLUMNS if column != "load_no")
        )


def _day_key() -> Column:
    """Return the sale date as a yyyyMMdd integer such as 20240315, or 0 if the date is null."""
    return month_key(F.col("transaction_date")) * 100 + F.zeroifnull(
        F.dayofmonth("transaction_date")
    )


def _append(update: Update, table: str, df: DataFrame) -> DataFrame:
    return update.append(table, df, F.expr("day_key div 100"), sort_by=["day_key"])
