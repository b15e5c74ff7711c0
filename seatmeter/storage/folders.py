"""Utilities for any file system that the cluster can access."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession

from seatmeter.session import shipped


def generate_unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dt%H%M%S%f}_{uuid4().hex[:8]}"


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.location: str = self._system.makeQualified(self._path(location)).toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._system.exists(self._path(self.location))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._path(self.location))

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        location = f"{self.location}/{prefix}_{generate_unique_name()}"
        self._system.mkdirs(self._path(location))
        self._system.deleteOnExit(self._path(location))
        return location

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        location = self.make_temporary(prefix)
        try:
            yield location
        finally:
            self._system.delete(self._path(location), True)
            self._system.cancelDeleteOnExit(self._path(location))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        statuses = (
            self._system.globStatus(self._path(f"{self.location}/{pattern}")) or []
        )
        return sorted(
            status.getPath().toString().removeprefix(f"{self.location}/")
            for status in statuses
        )

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. The destination must not exist."""
        if not self._system.rename(
            self._path(f"{self.location}/{name}"),
            self._path(f"{self.location}/{new_name}"),
        ):
            raise OSError(f"Could not move {name} to {new_name} in {self.location}")

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        stream = self._system.open(self._path(f"{self.location}/{name}"))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Add a small text file by writing it under a temporary name and renaming it once complete."""
        temp_name = f".{name}.draft"
        self.put_text(temp_name, text)
        self.move(temp_name, name)

    def put_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file in the folder."""
        stream = self._system.create(self._path(f"{self.location}/{name}"), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


@shipped
def task_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified location, for use inside Python tasks."""
    scheme, _, remainder = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{remainder}" if scheme == "s3a" else location)
