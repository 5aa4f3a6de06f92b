"""Atomic publishing of CSV outputs for BI tools.

An export folder contains ``runs/<run id>/<output>/<attempt>/part-*.csv`` and a commit log whose latest manifest
maps each output to its current files. Publishing a run switches readers to the new files without deleting any.
For tools that cannot read a manifest, the files of one run are moved to ``dashboard/<output>.csv/``.
"""

import json
import re
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillbook.concurrency import run_concurrently
from tillbook.schema import quoted
from tillbook.storage.commit_log import CommitLog
from tillbook.storage.files import Location

# RFC 4180: quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

DASHBOARD_FOLDER = "dashboard"
_RUN_MARKER = "_run_id"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write one file per partition, each with a header. Sort order is preserved across files in file name order."""
    rows.select(*map(_format_csv_field, rows.schema)).write.options(**CSV_DIALECT).csv(
        path
    )


def _format_csv_field(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, TimestampNTZType):
        # Unlike a fixed format pattern, the cast includes fractional seconds only when they are nonzero.
        return value.cast("string").alias(field.name)
    if isinstance(field.dataType, StringType):
        return F.when(value != "", value).alias(field.name)
    if isinstance(field.dataType, DoubleType):
        return _format_plain_decimal(value).alias(field.name)
    return value


def _format_plain_decimal(amount: Column) -> Column:
    """Format large amounts without scientific notation, e.g. 21415419.9 instead of Spark's ``2.14154199E7``."""
    formatted = F.regexp_replace(
        amount.cast("decimal(38, 12)").cast("string"), r"(?<=\d)0+\z", ""
    )
    return F.when(F.abs(amount).between(1e7, 1e21), formatted).otherwise(
        amount.cast("string")
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`. Only empty fields are treated as null."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_rows = (
        spark.read.options(**CSV_DIALECT, multiLine="true", mode="FAILFAST")
        .schema(string_schema)
        .csv(path)
    )
    return raw_rows.select(
        *(F.col(quoted(field.name)).cast(field.dataType) for field in schema)
    )


class ExportFolder:
    """Manages the published outputs under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Location(spark, folder)
        self._log = CommitLog(self.folder)

    def run(self, run_id: str | None = None) -> "ExportRun":
        """Start a new run, or resume the interrupted run with this id."""
        if run_id is not None and not re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_id):
            raise ValueError(
                f"Run id {run_id!r} must consist of letters, digits, dots, hyphens and underscores"
            )
        return ExportRun(self.folder, self._log, run_id or uuid.uuid4().hex)

    def publish(self, outputs: Mapping[str, DataFrame]) -> None:
        """Write and publish outputs in a new run, replacing published outputs with the same names."""
        run = self.run()
        run.write(outputs)
        run.publish()

    def paths(self) -> dict[str, str]:
        """Return the folder path of each published output, for a BI tool to load."""
        return {
            name: (self.folder / entry["path"]).path
            for name, entry in self._located(self._published()).items()
        }

    def read(self) -> dict[str, DataFrame]:
        """Read all published outputs from the same commit."""
        return {
            name: read_csv(
                self.folder.spark,
                (self.folder / entry["path"]).path,
                StructType.fromJson(entry["schema"]),
            )
            for name, entry in self._located(self._published()).items()
        }

    def run_of(self, output: str) -> "ExportRun":
        """Return the run that wrote a published output."""
        return self.run(self._published()[output]["run_id"])

    def show_on_dashboard(
        self, run: "ExportRun", outputs: Mapping[str, DataFrame]
    ) -> None:
        """Replace the contents of the dashboard folder with a run's outputs, unless that run is already active.

        The run's files are moved to a staging folder, which is swapped in with two renames, so readers never see
        a mix of two runs. The previous files move back to their own run's folder, and the manifest is updated with
        the new paths. If interrupted at any point, calling this again completes the swap.
        """
        target = self.folder / DASHBOARD_FOLDER
        active_id = (
            (target / _RUN_MARKER).require("The dashboard's run id").read_text()
            if target.exists()
            else None
        )
        if active_id != run.run_id:
            staging = run.gather(outputs)
            if active_id:
                target.move_to(
                    self.run(active_id).folder.create_folder() / DASHBOARD_FOLDER
                )
            staging.move_to(target)
        base = self._log.latest()
        entries = base.manifest.get("outputs", {})
        if (resolved_entries := self._located(entries)) != entries:
            self._log.append(base, {**base.manifest, "outputs": resolved_entries})

    def superseded_folders(self) -> list[str]:
        """List the folders of runs with no current outputs, for a retention job to expire between runs."""
        current_run_ids = {entry["run_id"] for entry in self._published().values()}
        runs_folder = self.folder / "runs"
        return [
            (runs_folder / run_id).path
            for run_id in runs_folder.names()
            if run_id not in current_run_ids
        ]

    def _published(self) -> dict[str, dict]:
        return self._log.latest().manifest.get("outputs", {})

    def _located(self, entries: Mapping[str, dict]) -> dict[str, dict]:
        """Resolve manifest entries to their current paths, even after an interrupted dashboard swap."""
        marker = self.folder / DASHBOARD_FOLDER / _RUN_MARKER
        active_id = marker.read_text() if marker.exists() else None

        def resolve_path(name: str, entry: dict) -> str:
            dashboard_path = f"{DASHBOARD_FOLDER}/{name}.csv"
            if entry["run_id"] == active_id and (self.folder / dashboard_path).exists():
                return dashboard_path
            run_path = f"runs/{entry['run_id']}/{dashboard_path}"
            return (
                run_path
                if entry["path"] == dashboard_path or (self.folder / run_path).exists()
                else entry["path"]
            )

        return {
            name: {**entry, "path": resolve_path(name, entry)}
            for name, entry in entries.items()
        }


class ExportRun:
    """A resumable export run. Each finished output gets a completion marker (receipt), so a restart can skip it."""

    def __init__(self, export_folder: Location, commit_log: CommitLog, run_id: str):
        self.run_id = run_id
        self.folder = export_folder / "runs" / run_id
        self._log = commit_log
        self._receipts = self.folder / "_receipts"

    def is_published(self) -> bool:
        return self.run_id in self._log.latest().manifest.get("published_runs", [])

    def has(self, name: str) -> bool:
        """Return whether this run has finished writing the named output or checkpoint."""
        return self._receipt(name).exists()

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Checkpoint rows as an unpublished Parquet table in this run. A restart reuses the first completed write."""
        if not self.has(name):
            self._write_once(name, rows, "parquet")
        return self.kept(name)

    def kept(self, name: str) -> DataFrame:
        """Read a table checkpointed by this run, such as its ``audit``."""
        metadata = json.loads(self._receipt(name).read_text())
        path = (self.folder / name / metadata["attempt"]).path
        return self.folder.spark.read.schema(
            StructType.fromJson(metadata["schema"])
        ).parquet(path)

    def keep_together(
        self, name: str, tables: Callable[[], Mapping[str, DataFrame]]
    ) -> dict[str, DataFrame]:
        """Like :meth:`keep`, but atomic across tables that must reflect the same input: a restart reuses all or none."""
        if not self.has(name):
            attempt_id = uuid.uuid4().hex[:12]
            parts = tables()
            folder = self.folder / name / attempt_id
            run_concurrently(
                folder.spark,
                lambda part: parts[part].write.parquet(
                    (folder / part).path, compression="zstd"
                ),
                parts,
            )
            schemas = {part: rows.schema.jsonValue() for part, rows in parts.items()}
            self._receipt(name).create_text(
                json.dumps(
                    {"format": "parquet", "attempt": attempt_id, "parts": schemas}
                )
            )
        return self.kept_together(name)

    def kept_together(self, name: str) -> dict[str, DataFrame]:
        """Read the group of tables that this run checkpointed under ``name``."""
        metadata = json.loads(self._receipt(name).read_text())
        folder = self.folder / name / metadata["attempt"]
        return {
            part: folder.spark.read.schema(StructType.fromJson(schema)).parquet(
                (folder / part).path
            )
            for part, schema in metadata["parts"].items()
        }

    def write(self, outputs: Mapping[str, DataFrame]) -> None:
        """Write the pending CSV outputs concurrently."""
        pending = [name for name in outputs if not self.has(name)]
        run_concurrently(
            self.folder.spark,
            lambda name: self._write_once(name, outputs[name], "csv"),
            pending,
        )

    def publish(self) -> None:
        """Atomically switch readers to this run's CSV outputs. This is idempotent."""
        if self.is_published():
            return
        base = self._log.latest()
        outputs = dict(base.manifest.get("outputs", {}))
        for name in (
            file.removesuffix(".json")
            for file in self._receipts.names()
            if file.endswith(".json")
        ):
            metadata = json.loads(self._receipt(name).read_text())
            if metadata["format"] == "csv":
                path = f"runs/{self.run_id}/{name}/{metadata['attempt']}"
                outputs[name] = {
                    "run_id": self.run_id,
                    "path": path,
                    "schema": metadata["schema"],
                }
        published_runs = [*base.manifest.get("published_runs", []), self.run_id]
        self._log.append(base, {"outputs": outputs, "published_runs": published_runs})

    def gather(self, outputs: Mapping[str, DataFrame]) -> Location:
        """Move CSV outputs into a staging folder, each as ``<output>.csv``. Only missing outputs are written."""
        staging = self.folder / DASHBOARD_FOLDER
        if not (staging / _RUN_MARKER).exists():
            (staging / _RUN_MARKER).create_text(self.run_id)
        pending = [name for name in outputs if not (staging / f"{name}.csv").exists()]
        folders = run_concurrently(
            staging.spark, lambda name: self._csv_folder(name, outputs[name]), pending
        )
        for name, folder in zip(pending, folders):
            folder.move_to(staging / f"{name}.csv")
        return staging

    def _csv_folder(self, name: str, rows: DataFrame) -> Location:
        if self.has(name):
            metadata = json.loads(self._receipt(name).read_text())
            completed_folder = self.folder / name / metadata["attempt"]
            if metadata["format"] == "csv" and completed_folder.exists():
                return completed_folder
        new_folder = self.folder / name / uuid.uuid4().hex[:12]
        write_csv(rows, new_folder.path)
        return new_folder

    def _write_once(self, name: str, rows: DataFrame, file_format: str) -> None:
        """Write to a unique attempt folder and mark it complete, so files from interrupted attempts are never read."""
        attempt_id = uuid.uuid4().hex[:12]
        path = (self.folder / name / attempt_id).path
        if file_format == "csv":
            write_csv(rows, path)
        else:
            rows.write.parquet(path)
        metadata = {
            "format": file_format,
            "attempt": attempt_id,
            "schema": rows.schema.jsonValue(),
        }
        self._receipt(name).create_text(json.dumps(metadata))

    def _receipt(self, name: str) -> Location:
        return self._receipts / f"{name}.json"
