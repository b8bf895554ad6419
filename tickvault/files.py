"""File system operations that Spark's readers and writers don't provide.

They use the session's Hadoop file system, so they work wherever Spark can write.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_of(str(path)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path: str = self._fs.makeQualified(self._path_of(str(path))).toString()

    def _child(self, name: str):
        return self._path_of(self.path, name)

    def _make_new(self, prefix: str):
        child = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(child)
        return child

    def has(self, name: str) -> bool:
        """Check whether a file or subfolder with this name exists."""
        return self._fs.exists(self._child(name))

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._fs.mkdirs(self._child(name))

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._make_new(prefix)
        self._fs.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def borrow(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the ``with`` block exits."""
        child = self._make_new(prefix)
        try:
            yield child.toString()
        finally:
            self._fs.delete(child, True)

    def read_text(self, name: str) -> str:
        """Return the content of a small file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Return the names of the files and subfolders."""
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path_of(self.path))
        )

    def is_file(self, name: str) -> bool:
        """Check whether the folder contains a file with this name."""
        return self._fs.isFile(self._child(name))

    def write(self, name: str, content: bytes) -> None:
        """Write a small new file."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> bool:
        """Write a small file atomically. Return False if the name already exists."""
        self.write(temp_name := f".{name}.{uuid.uuid4().hex}", content)
        return self.reveal(temp_name, name)

    def reveal(self, temp_name: str, name: str) -> bool:
        """Rename a staged file or subfolder to its final name. Return False if that name already exists."""
        try:
            published = not self.has(name) and self._fs.rename(
                self._child(temp_name), self._child(name)
            )
        except Py4JJavaError:
            if not self.has(name):
                raise
            published = False
        if not published and not self.has(name):
            raise OSError(f"cannot publish {self.path}/{name}")
        return published
