"""Readers for a recording: a folder of Parquet tables capturing feed and daily job activity.

Each table is stored at ``<folder>/<name>.parquet``, as either a single file or a directory tree.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from punctua import schemas
from punctua.session import get_shuffle_partitions
from punctua.sources.splits import read_in_small_splits

TABLE_SCHEMAS = {
    "trip_updates": schemas.build_schema(
        schemas.TRIP_UPDATE, landed_at=schemas.TIMESTAMP
    ),
    "vehicle_positions": schemas.build_schema(
        schemas.VEHICLE_POSITION, landed_at=schemas.TIMESTAMP
    ),
    "coach_positions": schemas.build_schema(
        schemas.VEHICLE_POSITION, landed_at=schemas.TIMESTAMP
    ),
    "feed_snapshots": schemas.POLL,
    "landing_files": schemas.LANDING_FILE,
    "landing_folders": schemas.LANDING_FOLDER,
    "run_requests": schemas.RUN_REQUEST,
}

# Highly compressed tables that take only a few bytes per row on disk.
_FEED_TABLES = ("trip_updates", "vehicle_positions", "coach_positions")


@dataclass(frozen=True)
class Recording:
    """Reads the recorded tables with their fixed schemas."""

    spark: SparkSession
    folder: str

    def trip_updates(self) -> DataFrame:
        """Read ingested predictions, one row per snapshot, trip and upcoming stop."""
        return self._read("trip_updates")

    def vehicle_positions(self) -> DataFrame:
        """Read ingested positions, one row per snapshot and vehicle."""
        return self._read("vehicle_positions")

    def coach_positions(self) -> DataFrame:
        """Read ingested positions of regional coaches, which have their own routes and stops."""
        return self._read("coach_positions")

    def feed_snapshots(self) -> DataFrame:
        """Read poll responses with their binary payloads."""
        return self._spread(self._read("feed_snapshots"), "poll_id")

    def landing_files(self) -> DataFrame:
        """Read landing files with their text content."""
        return self._spread(self._read("landing_files"), "folder_date", "file_name")

    def landing_folders(self) -> DataFrame:
        """Read the daily landing folders and the time each was marked complete."""
        return self._read("landing_folders")

    def run_requests(self) -> DataFrame:
        """Read the daily job's run requests: scheduled runs, reruns and backfills."""
        return self._read("run_requests")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream, covering both existing and newly added files."""
        # The file source accepts only directories and globs; using a glob also supports a single file.
        pattern = f"{self.folder}/{{{table}.parquet}}"

        def read_stream(spark: SparkSession) -> DataFrame:
            reader = spark.readStream.schema(TABLE_SCHEMAS[table])
            return reader.parquet(pattern, recursiveFileLookup=True)

        return self._open(table, read_stream)

    def _read(self, table: str) -> DataFrame:
        def read_batch(spark: SparkSession) -> DataFrame:
            reader = spark.read.schema(TABLE_SCHEMAS[table])
            return reader.parquet(self.path(table), recursiveFileLookup=True)

        return self._open(table, read_batch)

    def _open(
        self, table: str, read_fn: Callable[[SparkSession], DataFrame]
    ) -> DataFrame:
        return (
            read_in_small_splits(self.spark, read_fn)
            if table in _FEED_TABLES
            else read_fn(self.spark)
        )

    def _spread(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Repartition to parallelize costly parsing; the compressed input yields too few splits."""
        return df.repartition(get_shuffle_partitions(self.spark), *key_cols)
