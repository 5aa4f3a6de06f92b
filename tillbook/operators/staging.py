"""Staging of intermediate results in the cluster's shared folder.

A staged result is a Parquet table. It survives executor loss, truncates the lineage of iterative jobs,
allows column pruning for each consumer, and provides a measured size for join planning.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage.files import Location, ScratchFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not path and not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return Location(spark, path or f"file:{_get_local_temp_folder().name}")


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="tillbook-", ignore_cleanup_errors=True)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under the shared one, removed when the enclosing :func:`scratch_scope` or application ends."""
    folder = ScratchFolder(get_shared_folder(spark), purpose)
    scope = _active_scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created inside the block on exit, so they do not accumulate in long-running jobs."""
    created_folders: list[ScratchFolder] = []
    token = _active_scope.set(created_folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in created_folders:
            folder.remove()


def stage(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet in the shared folder and return a DataFrame that reads it back."""
    path = f"{create_scratch_folder(rows.sparkSession, 'stage')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
