"""Helpers for marker files on any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed via the Hadoop FileSystem API, on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._new_path = self._java("fs.Path")
        self._root = self._new_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location for every reader."""
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._root, name))

    def names(self, pattern: str | None = None) -> list[str]:
        """List sorted entry names, optionally filtered by glob. Empty if the folder is missing."""
        if not self._files.exists(self._root):
            return []
        if pattern:
            statuses = self._files.listStatus(
                self._root, self._java("fs.GlobFilter")(pattern)
            )
        else:
            statuses = self._files.listStatus(self._root)
        # Fetch the listing from the JVM as a single string to avoid a Py4J call per entry.
        paths = self._java("fs.FileUtil").stat2Paths(statuses)
        listing = self._jvm.scala.runtime.ScalaRunTime.genericWrapArray(paths).mkString(
            "\0"
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._files.getContentSummary(
            self._new_path(self._root, name)
        ).getLength()

    def changed_at(self, name: str) -> float | None:
        """Return a file's modification time in epoch seconds, or ``None`` if it does not exist."""
        try:
            status = self._files.getFileStatus(self._new_path(self._root, name))
        except Py4JJavaError:
            if self.has(name):
                raise
            return None
        return status.getModificationTime() / 1000

    def set_changed_at(self, name: str, epoch_seconds: int) -> None:
        self._files.setTimes(self._new_path(self._root, name), epoch_seconds * 1000, -1)

    def touch(self, name: str) -> None:
        """Write an empty file."""
        self._files.create(self._new_path(self._root, name)).close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = self._new_path(self._root, f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._new_path(self._root, name)):
            raise OSError(f"{self.path}/{name} could not be written")

    def read_text(self, name: str) -> str:
        """Read the full contents of a small text file."""
        stream = self._files.open(self._new_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove_file(self, name: str) -> None:
        self._files.delete(self._new_path(self._root, name), False)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read up to ``n_bytes`` from the start of a file."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).open(
        hadoop_path
    )
    try:
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()
