"""Path utilities for any file system Spark is configured to access: local, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    def _resolve(self):
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        fs, path = self._resolve()
        return fs.isFile(path)

    def has_content(self) -> bool:
        """Return whether the directory exists and is not empty."""
        fs, path = self._resolve()
        return fs.exists(path) and fs.listStatusIterator(path).hasNext()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def sizes(self) -> list[int]:
        """Return the size in bytes of each file in the directory."""
        fs, path = self._resolve()
        return [status.getLen() for status in fs.listStatus(path)]

    def touch(self) -> None:
        """Create an empty file and its parent directories, unless the file already exists."""
        fs, path = self._resolve()
        fs.createNewFile(path)

    def new_child(self, prefix: str) -> ManagedFolder:
        """Create a uniquely named subdirectory."""
        return ManagedFolder(self, prefix)


class ManagedFolder(Location):
    """A uniquely named directory created by this process, and the only kind of path it is allowed to delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent._spark, parent / f"{prefix}-{uuid.uuid4().hex}")
        fs, path = self._resolve()
        fs.mkdirs(path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, path = self._resolve()
        fs.delete(path, True)
