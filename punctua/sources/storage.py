"""File system access through Hadoop on the driver and PyArrow in Python tasks."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop S3A config keys (without the "fs.s3a." prefix) to PyArrow S3FileSystem options.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


@dataclass(frozen=True)
class TaskLocation:
    """A file or folder that Python tasks access through PyArrow instead of Hadoop."""

    address: str
    s3_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __truediv__(self, name: str) -> "TaskLocation":
        return TaskLocation(f"{self.address}/{name}", self.s3_options)

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow file system and the path within it."""
        scheme, _, path = self.address.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), path
        if scheme in ("s3", "s3a", "s3n") and self.s3_options:
            return fs.S3FileSystem(**self.s3_options), path.lstrip("/")
        return fs.FileSystem.from_uri(
            f"s3:{path}" if scheme in ("s3a", "s3n") else self.address
        )


@dataclass(frozen=True)
class Location:
    """A file or folder, resolved exactly as Spark's readers and writers would resolve it."""

    spark: SparkSession
    path: str

    @cached_property
    def _hadoop_path(self):
        return self._hadoop_class("Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def __truediv__(self, name: object) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, such as ``hdfs://host/a`` or ``file:/a``."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def for_tasks(self) -> TaskLocation:
        """Return a ``TaskLocation`` with the session's endpoint and credentials for this bucket."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        bucket = self._file_system.getUri().getAuthority()
        options = {
            option: hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}")
            or hadoop_conf.get(f"fs.s3a.{name}")
            for name, option in _S3_OPTIONS.items()
        }
        return TaskLocation(
            self.qualified(), {name: v for name, v in options.items() if v}
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entries[i].getPath().getName() for i in range(len(entries)))

    def holds(self, pattern: str) -> bool:
        """Check whether any entry matches a glob, without fetching names. The folder must exist."""
        glob_filter = self._hadoop_class("GlobFilter")(pattern)
        return len(self._file_system.listStatus(self._hadoop_path, glob_filter)) > 0

    def modified_at(self) -> datetime | None:
        """Return the file's last modification time, or ``None`` if it does not exist."""
        if not self.exists():
            return None
        millis = self._file_system.getFileStatus(
            self._hadoop_path
        ).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def touch(self) -> None:
        """Create an empty file if one does not already exist."""
        self._file_system.createNewFile(self._hadoop_path)

    def read_text(self) -> str:
        """Read a small file, such as a marker, as text."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a small file, overwriting any existing content."""
        stream = self._file_system.create(self._hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small file via a temp file and rename, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.path}.tmp")
        temp_file.write_text(text)
        temp_file.move_to(self)

    def make_folder(self) -> None:
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"could not create {self.path}")

    def move_to(self, target: "Location") -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")
