"""Parquet tables with atomic multi-table commits, one per numbered load.

A table is a list of immutable segments (folders), grouped by an integer partition key such as a month. A load appends
segments or overwrites selected partitions, so its cost scales with the size of the load rather than the table.
"""

import copy
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.storage.commit_log import CommitLog
from tillbook.storage.files import Location

_PARTITION = "part"
_UNPARTITIONED = "0"
# Default writer ID for loads that do not come from a stream.
_CALLER = "caller"
# Number of segments at one compaction level that are merged into a single segment at the next level.
MERGE_WIDTH = 16

# Writes a DataFrame to the named table and returns the written rows, read back from storage.
TableWriter = Callable[[str, DataFrame], DataFrame]


class Snapshot:
    """A view of the tables as of one commit, isolated from later commits."""

    def __init__(self, folder: Location, tables: dict[str, dict]):
        self._folder = folder
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def written_in(self, name: str) -> int:
        """Return the number of the last commit that wrote to a table, or 0 if the table does not exist."""
        return self._tables.get(name, {}).get("commit_no", 0)

    def segments(self, name: str) -> dict[int, list[str]]:
        """Return a table's segment paths by partition, relative to the store root."""
        if name not in self:
            raise LookupError(
                f"No table {name!r} has been stored in {self._folder.path}"
            )
        return {
            int(partition): paths
            for partition, paths in self._tables[name]["segments"].items()
        }

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally limited to ``partitions``. Other partitions are pruned before file listing."""
        paths = [
            path
            for partition, paths in self.segments(name).items()
            if partitions is None or partition in partitions
            for path in paths
        ]
        return self._read_folders(name, paths)

    def _read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        paths = [(self._folder / folder).path for folder in folders]
        return self._folder.spark.read.schema(
            StructType.fromJson(self._tables[name]["schema"])
        ).parquet(*paths)


class Update(Snapshot):
    """An open transaction. It reads its own writes, which are invisible to other readers until it commits."""

    def __init__(self, folder: Location, tables: dict[str, dict], commit_no: int):
        super().__init__(folder, tables)
        self.commit_no = commit_no

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append ``df`` to a table, creating it or adding columns as needed, and return the written rows.

        :param sort_by: columns to sort each file by, so that filters on them can skip row groups and pages.
        """
        segment = f"{name}/{uuid.uuid4().hex}"
        target = self._folder / segment
        if partition_expr is None:
            df.write.parquet(target.path)
            partition_paths = {_UNPARTITIONED: segment}
        else:
            # Rebalancing merges small partitions into few files and splits large ones over several tasks.
            rebalanced_df = df.withColumn(_PARTITION, partition_expr).hint(
                "rebalance", _PARTITION
            )
            rebalanced_df.sortWithinPartitions(_PARTITION, *sort_by).write.partitionBy(
                _PARTITION
            ).parquet(target.path)
            partition_paths = {
                child.split("=")[1]: f"{segment}/{child}"
                for child in target.names()
                if "=" in child
            }
        table = self._tables.setdefault(
            name, {"schema": StructType().jsonValue(), "segments": {}}
        )
        existing_columns = {field["name"] for field in table["schema"]["fields"]}
        table["schema"]["fields"] += [
            field.jsonValue()
            for field in df.schema
            if field.name not in existing_columns
        ]
        table["commit_no"] = self.commit_no
        for key, path in partition_paths.items():
            table["segments"].setdefault(key, []).append(path)
        return (
            df.sparkSession.read.schema(df.schema).parquet(target.path).drop(_PARTITION)
        )

    def accumulate(self, name: str, df: DataFrame) -> DataFrame:
        """:meth:`append` with compaction, for an unpartitioned table that grows indefinitely, such as a stream's output.

        Every ``MERGE_WIDTH`` segments at the same level are compacted into one, so both the segment count and write
        amplification grow only logarithmically with the number of loads.
        """
        written_df = self.append(name, df)
        table = self._tables[name]
        table["additions"] = appends_at_level = table.get("additions", 0) + 1
        segments = table["segments"][_UNPARTITIONED]
        while appends_at_level % MERGE_WIDTH == 0:
            latest_segments_df = self._read_folders(name, segments[-MERGE_WIDTH:])
            del segments[-MERGE_WIDTH:]
            self.append(name, latest_segments_df)
            appends_at_level //= MERGE_WIDTH
        return written_df

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows."""
        self.forget(name)
        return self.append(name, df)

    def forget(self, name: str, partitions: Collection[int] | None = None) -> None:
        """Drop a table, or the given partitions, from the manifest. Data files are retained for earlier snapshots."""
        if partitions is None:
            self._tables.pop(name, None)
        for key in partitions or ():
            self._tables[name]["segments"].pop(str(key), None)


class TableStore:
    """A set of tables that share a root folder and a commit log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Location(spark, folder)
        self._log = CommitLog(self.folder)

    def snapshot(self) -> Snapshot:
        return Snapshot(self.folder, self._log.latest().manifest.get("tables", {}))

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` in a separate commit and return the written rows."""
        with self.update() as update:
            return update.replace(name, df)

    def has_load(self, load_no: int, writer_id: str = _CALLER) -> bool:
        """Return whether the writer has already committed this load, in which case a replay must be skipped."""
        committed_ranges = (
            self._log.latest().manifest.get("loads", {}).get(writer_id, [])
        )
        return any(start <= load_no <= end for start, end in committed_ranges)

    @contextmanager
    def update(
        self, load_no: int | None = None, writer_id: str = _CALLER
    ) -> Iterator[Update]:
        """Atomically commit all writes made in the block. Nothing is committed if the block raises.

        :param writer_id: the writer that owns the load. Load numbers are scoped per writer and may come in any order.
        """
        base_commit = self._log.latest()
        tables, loads = (
            copy.deepcopy(base_commit.manifest.get(key, {}))
            for key in ("tables", "loads")
        )
        yield Update(self.folder, tables, base_commit.number + 1)
        if load_no is not None:
            loads[writer_id] = _add_to_ranges(loads.get(writer_id, []), load_no)
        known_tables = sorted({*base_commit.manifest.get("known_tables", []), *tables})
        manifest = {"loads": loads, "tables": tables, "known_tables": known_tables}
        if manifest != base_commit.manifest:
            self._log.append(base_commit, manifest)

    def superseded_folders(self) -> list[str]:
        """List data folders that the latest commit does not reference, for a retention job to expire between loads."""
        manifest = self._log.latest().manifest
        snapshot = Snapshot(self.folder, manifest.get("tables", {}))
        superseded = []
        for name in manifest.get("known_tables", []):
            segments = snapshot.segments(name).values() if name in snapshot else ()
            referenced = {path.split("/")[1] for paths in segments for path in paths}
            table_dir = self.folder / name
            superseded += [
                (table_dir / segment).path
                for segment in table_dir.names()
                if segment not in referenced
            ]
        return superseded


def _add_to_ranges(ranges: list[list[int]], load_no: int) -> list[list[int]]:
    """Merge ``load_no`` into inclusive ``[start, end]`` ranges, so a stream's consecutive loads take constant space."""
    merged: list[list[int]] = []
    for start, end in sorted([*ranges, [load_no, load_no]]):
        if merged and start <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def collect_partitions(df: DataFrame, partition_expr: Column) -> set[int]:
    """Collect the distinct partition values of ``df``. Partitions are time periods, so the result size is bounded."""
    return {row[0] for row in df.select(partition_expr).distinct().collect()}
