"""Directory operations on any file system that Spark can write to."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Paths that this process published with expendable=True. Only these can be deleted.
_EXPENDABLE: set[str] = set()


class AtomicFolder:
    """A directory whose entries are published atomically.

    Like Spark's own streaming checkpoints, this requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the entry names in ascending order, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        # Concatenate the paths in the JVM, because one Py4J call per entry is slow for a long-lived table.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._root)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def publish(
        self, name: str, write_fn: Callable[[str], None], expendable: bool = False
    ) -> None:
        """Call ``write_fn`` with a hidden staging path, then atomically rename that path to ``name``."""
        staging_path = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        write_fn(staging_path)
        self.move_in(staging_path, name)
        if expendable:
            _EXPENDABLE.add(f"{self.path}/{name}")

    def publish_file(self, name: str, content: bytes, expendable: bool = False) -> None:
        self.publish(
            name,
            lambda staging_path: self._write_bytes(staging_path, content),
            expendable,
        )

    def withdraw(self, name: str) -> None:
        """Delete an entry only if the current process published it with ``expendable=True``."""
        if f"{self.path}/{name}" in _EXPENDABLE:
            self._files.delete(self._new_path(self._root, name), True)
            _EXPENDABLE.discard(f"{self.path}/{name}")

    def move_in(self, source: str, name: str) -> None:
        target = self._new_path(self._root, name)
        if self._files.exists(target) or not self._files.rename(
            self._new_path(source), target
        ):
            raise OSError(f"Could not publish {source} as {self.path}/{name}")

    def remember(self, name: str, default_factory: Callable[[], str]) -> str:
        """Return the text of a small write-once file, creating it from ``default_factory`` if it does not exist."""
        if not self._files.exists(self._new_path(self._root, name)):
            self.publish_file(name, default_factory().encode())
        return self.read_text(name)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._root, name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _write_bytes(self, path: str, content: bytes) -> None:
        stream = self._files.create(self._new_path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
