"""Helpers for small metadata files on any file system Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, on any storage Spark supports."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def new_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def count(self, suffix: str) -> int:
        """Count the files ending in ``suffix``."""
        return len(self._list(suffix))

    def file_count(self) -> int:
        """Count all files recursively."""
        return self._fs.getContentSummary(self._root).getFileCount()

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._fs.getContentSummary(self._root).getLength()

    def move_to(self, path: str) -> None:
        if not self._fs.rename(self._root, self._new_path(path)):
            raise OSError(f"could not move {self.path} to {path}")

    def names(self, suffix: str) -> list[str]:
        """List the names of files ending in ``suffix``, with the suffix removed."""
        return [
            file.getPath().getName().removesuffix(suffix) for file in self._list(suffix)
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, content: str | bytes) -> None:
        """Write a file atomically, raising ``FileExistsError`` if it already exists.

        Only HDFS also rejects a concurrently created target, so this is not safe to use as a lock.
        """
        temp_path = self._child(f"{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _child(self, name: str):
        return self._new_path(self._root, name)

    def _list(self, suffix: str):
        return self._fs.globStatus(self._child(f"*{suffix}")) or []
