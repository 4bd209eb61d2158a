"""Directory and small text file operations on any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or the local disk, resolved the way Spark resolves it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not use Spark's default file system."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def make_temporary_folder(self) -> tuple[SharedPath, Callable[[], None]]:
        """Create a uniquely named subdirectory that is deleted when the application exits.

        Returns its path and a cleanup function that deletes it earlier.
        """
        folder = self / f"scratch-{uuid4().hex}"
        file_system, path = folder._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

        def cleanup() -> None:
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)

        return folder, cleanup

    def children(self, prefix: str = "") -> list[SharedPath]:
        """List entries whose names start with ``prefix``; empty if the directory does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )
        return [self / name for name in names if name.startswith(prefix)]

    def any_data_file(self) -> SharedPath | None:
        """Return one entry that Spark would read, if any, without listing the whole directory."""
        file_system, path = self._resolve()
        entries = file_system.listStatusIterator(path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return self / name
        return None

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        file_system, path = self._resolve()
        temp_file = (
            SharedPath(self._spark, path.getParent().toString()) / f".{self.name}.draft"
        )
        temp_file.write_text(text)
        if not file_system.rename(temp_file._resolve()[1], path):
            raise OSError(f"could not create {self}")

    def _resolve(self):
        """Return Hadoop's ``FileSystem`` and ``Path`` via the JVM, as PySpark has no wrappers."""
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path
