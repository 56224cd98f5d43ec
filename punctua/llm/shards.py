"""Direct binary file I/O from tasks, for formats that have no Spark data source.

Each task attempt writes uniquely named files and returns the names as rows, which Spark commits as
a manifest table. Readers use that table, so files from failed or duplicate attempts are never read.
"""

from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from punctua.sources.storage import Location, TaskLocation

SHARD_BYTES = 256 << 20
_BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, folder: str) -> TaskLocation:
    """Create an output folder, raising ``FileExistsError`` if it exists and is not empty."""
    location = Location(spark, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    location.make_folder()
    return location.for_tasks()


def open_input(location: TaskLocation) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = location.open()
    return file_system.open_input_file(path)


def open_output(location: TaskLocation) -> pa.NativeFile:
    """Open a new file for writing raw bytes, without inferring compression from its extension."""
    file_system, path = location.open()
    return file_system.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


class ShardWriter(AbstractContextManager):
    """Rolling file writer for one task attempt. File names sort by partition, then write order."""

    def __init__(
        self, folder: TaskLocation, suffix: str, shard_bytes: int = SHARD_BYTES
    ):
        self.names: list[str] = []
        self._folder = folder
        self._suffix = suffix
        self._shard_bytes = shard_bytes
        self._stream: pa.NativeFile | None = None

    def stream(self) -> pa.NativeFile:
        """Return the stream for ``names[-1]``, first rolling over to a new shard if it is full."""
        if self._stream is None or self._stream.tell() >= self._shard_bytes:
            self.__exit__()
            context = TaskContext.get()
            shard_id = f"{context.partitionId():06d}-{len(self.names):05d}-{context.taskAttemptId()}"
            self.names.append(f"shard-{shard_id}{self._suffix}")
            self._stream = open_output(self._folder / self.names[-1])
        return self._stream

    def __exit__(self, *_: object) -> None:
        if self._stream is not None:
            self._stream.close()
