"""A commit log of versioned manifests that track the current data files of a folder.

Writers write data to new paths and then commit one manifest. Readers use the latest manifest, so changes are
atomic and orphaned files from a failed writer are never visible. There are no bulk renames or overwrites,
which makes this safe on object stores. Only one writer per folder is supported at a time.
"""

import json
import re
from typing import Any, NamedTuple

from tillbook.storage.files import Location

_MANIFEST_NAME = re.compile(r"(\d+)\.json")


class Commit(NamedTuple):
    """A manifest and its version number. Version 0 represents a folder with no commits yet."""

    number: int
    manifest: dict[str, Any]


class CommitLog:
    """Reads and appends the manifests under ``<folder>/_commits``."""

    def __init__(self, folder: Location):
        self._folder = folder / "_commits"
        self._latest: Commit | None = None

    def latest(self) -> Commit:
        """Return the latest commit. The folder is listed once; later calls only probe for the next version."""
        if self._latest is None:
            matches = filter(None, map(_MANIFEST_NAME.fullmatch, self._folder.names()))
            self._latest = self._read(
                max((int(match[1]) for match in matches), default=0)
            )
        while self._file(self._latest.number + 1).exists():
            self._latest = self._read(self._latest.number + 1)
        return self._latest

    def append(self, base: Commit, manifest: dict[str, Any]) -> None:
        """Commit the version after ``base``. Raises ``FileExistsError`` if another writer committed it first."""
        self._file(base.number + 1).create_text(json.dumps(manifest, indent=1))

    def _read(self, version: int) -> Commit:
        return Commit(
            version, json.loads(self._file(version).read_text()) if version else {}
        )

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"
