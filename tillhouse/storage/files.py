"""Directory listing and small text file I/O through the session's Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> None:
        self._fs.mkdirs(self._hadoop_path(self.path))

    def create_temporary(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        path = self.create_temporary()
        try:
            yield path
        finally:
            self._fs.delete(self._hadoop_path(path), True)
            self._fs.cancelDeleteOnExit(self._hadoop_path(path))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def holds(self, uri: str) -> bool:
        """Return whether a file URI, in ``DataFrame.inputFiles`` format, is at or under this path."""
        base_path = (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().getPath()
        )
        return f"{unquote(urlparse(uri).path)}/".startswith(f"{base_path}/")

    def names(self) -> list[str]:
        """Return the sorted names of the directory's files and subdirectories."""
        dir_path = self._hadoop_path(self.path)
        if not self._fs.exists(dir_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(dir_path)
        )

    def count(self) -> int:
        """Return the number of files and subdirectories in the directory."""
        return len(self._fs.listStatus(self._hadoop_path(self.path)))

    def empty_files(self) -> list[str]:
        """Return the names of zero-byte files, excluding those that Spark treats as hidden."""
        statuses = self._fs.listStatus(self._hadoop_path(self.path))
        names = (
            status.getPath().getName()
            for status in statuses
            if not status.getLen() and status.isFile()
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under the directory or the named subdirectory."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def move(self, name: str, target: Folder) -> None:
        """Move a file or subdirectory into ``target``, keeping its name."""
        if not self._fs.rename(self._child(name), target._child(name)):
            raise OSError(f"could not move {self.path}/{name} to {target.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"could not publish {self.path}/{name}")
