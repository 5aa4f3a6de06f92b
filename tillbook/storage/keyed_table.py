"""A merge-on-read table with one row per key, supporting upserts without a full rewrite.

Updated keys are spread across the whole table, so no partitioning could limit a rewrite to a few files. Instead,
upserts go to a small changes table that takes precedence over the base table until it is large enough to compact.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook.operators.joins import filter_by_keys, size_in_bytes
from tillbook.storage.table_store import Snapshot, Update

# Compact the changes into the base table once they exceed this fraction of its size.
MAX_CHANGES_RATIO = 0.1


class KeyedTable(NamedTuple):
    """A merge-on-read table, defined by its base table name, ``changes`` table name and key columns."""

    name: str
    changes: str
    keys: Sequence[str]

    @property
    def tables(self) -> tuple[str, ...]:
        return self.name, self.changes

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current row for each key."""
        base_rows = snapshot.read(self.name)
        return (
            self._overridden(base_rows, snapshot.read(self.changes))
            if self.changes in snapshot
            else base_rows
        )

    def look_up(self, snapshot: Snapshot, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows for a stored table of keys. If it is small, non-matching rows are not shuffled."""
        dfs = (
            filter_by_keys(snapshot.read(name), lookup_keys, self.keys)
            for name in self.tables
            if name in snapshot
        )
        return self._overridden(*dfs) if self.changes in snapshot else next(dfs)

    def upsert(
        self,
        update: Update,
        rows: DataFrame,
        max_changes_ratio: float = MAX_CHANGES_RATIO,
    ) -> None:
        """Upsert staged rows by key, compacting when the changes exceed ``max_changes_ratio`` of the base table."""
        if self.changes in update:
            rows = self._overridden(update.read(self.changes), rows)
        base_rows = update.read(self.name)
        if size_in_bytes(rows) > max_changes_ratio * size_in_bytes(base_rows):
            update.replace(self.name, self._overridden(base_rows, rows))
            update.forget(self.changes)
        else:
            update.replace(self.changes, rows)

    def _overridden(self, existing_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
        return filter_by_keys(
            existing_rows, new_rows, self.keys, "left_anti"
        ).unionByName(new_rows)
