"""Hadoop file system operations that DataFrame readers and writers do not provide."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or folder at a Spark-compatible path: ``hdfs://``, ``s3a://`` or a plain path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._hadoop_path).isFile()

    def require(self, description: str) -> "Location":
        """Return this location if it exists; otherwise raise ``FileNotFoundError`` with the given description."""
        if not self.exists():
            raise FileNotFoundError(f"{description} not found at {self.path}")
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def hidden_entries(self, suffix: str) -> list[str]:
        """Recursively list hidden folders, and hidden files whose lowercased name ends with ``suffix``.

        Spark's readers skip names that start with a dot or an underscore. The search globs one level at a time.
        """
        hidden_paths, level_glob = [], self
        while level_glob._matches():
            for status in (level_glob / "[._]*")._matches():
                if (path := status.getPath().toString()).lower().endswith(
                    suffix
                ) or status.isDirectory():
                    hidden_paths.append(path)
            level_glob /= "[!._]*"
        return hidden_paths

    def _matches(self):
        return self._file_system.globStatus(self._hadoop_path) or ()

    def create_folder(self) -> "Location":
        """Create this folder and its parents if missing, and return it."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def move_to(self, target: "Location") -> None:
        """Rename a file or folder within the same file system. An existing target is never overwritten."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"{target.path} was created by another writer")

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)


class ScratchFolder(Location):
    """A temporary folder with a random name. It is the only kind of location that the library ever deletes."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)
