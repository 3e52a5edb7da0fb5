"""Folder operations on any store that Spark reads and writes, and access to files from tasks."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full path and the path in it, for use inside tasks.

    Local and mounted folders, HDFS, S3, Google Cloud Storage and Azure are known."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class Storage:
    """Looks up, moves and creates files through Spark's own file-system settings."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def full_path(self, path: str) -> str:
        """The path with its store's scheme, which means the same in every process."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """The names in a folder; none if it doesn't exist."""
        if not self.exists(folder):
            return []
        return sorted(found.getPath().getName() for found in self._files.listStatus(self._path(folder)))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to a path that must be free; one rename."""
        self._files.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def write_new(self, path: str, text: str) -> None:
        """Create a small file; an existing one is an error."""
        out = self._files.create(self._path(path), False)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()

    def read(self, path: str) -> str:
        """The text of a small file."""
        stream = self._files.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
