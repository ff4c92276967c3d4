"""File system operations that Spark's readers and writers do not provide."""

import io
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from scoreduel.errors import StorageError


class Folder:
    """A folder on any Hadoop-compatible file system available to the Spark session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._file_system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._file_system.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._root)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._file_system.getContentSummary(self._root).getLength()

    def has(self, name: str) -> bool:
        """Return whether the relative path exists in this folder."""
        return self._file_system.exists(self._hadoop_path(self._root, name))

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so it cannot be partially written."""
        self._file_system.create(self._hadoop_path(self._root, name), False).close()


def task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path for use on executors."""
    scheme, authority, *_ = urlsplit(uri)
    path = uri.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


class StoredFile(io.RawIOBase):
    """A seekable file for executors. Failed reads raise ``StorageError`` to distinguish them from corrupt data."""

    def __init__(self, uri: str) -> None:
        file_system, path = task_file_system(uri)
        self._uri = uri
        self._file = file_system.open_input_file(path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(f"Could not read {self._uri}") from error
