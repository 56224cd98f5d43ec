"""Start streaming queries that resume from a checkpoint without data loss or duplicates.

Spark replays any micro-batch that did not finish. The sinks here are idempotent: an upsert
rewrites the same rows, and an append detects a batch that was already written.
"""

import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from punctua.defaults import TRIGGER_SEC
from punctua.operators.landing_lines import parse_lines
from punctua.session import (
    SHUFFLE_PARTITIONS_SETTING,
    session_settings,
    get_shuffle_partitions,
)
from punctua.sources.landing_folder import LandingFolder
from punctua.sources.partitioned_table import PartitionedTable
from punctua.sources.storage import Location


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    With ``trigger_sec=None``, the query processes all available data and then stops.
    """

    checkpoint: str
    trigger_sec: int | None = TRIGGER_SEC

    @classmethod
    def once(cls, checkpoint: str) -> "Schedule":
        return cls(checkpoint, None)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.trigger_sec is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_sec} seconds")
        # A query copies the session config at startup, so this override affects only that query.
        with session_settings(
            spark, {SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(spark))}
        ):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def stream_id(self, spark: SparkSession) -> str:
        """Return an ID that is unique to this checkpoint and stable across restarts."""
        id_file = Location(spark, self.checkpoint) / "stream-id"
        if not id_file.exists():
            id_file.publish_text(uuid.uuid4().hex)
        return id_file.read_text()


def tuned_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes the session for streaming many small files.

    By default, Spark lists a micro-batch's files with one task per file and reads only 32 per task.
    A file source reads config from the session that created it, so wrap the query's entire run.
    """
    cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }
    return session_settings(spark, settings)


def stream_landed_records(
    landing: LandingFolder, feed: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one feed's records from a landing folder, skipping malformed lines."""
    records = parse_lines(landing.stream_lines(feed, max_files_per_trigger), feed)
    return records.filter("readable").drop("line", "readable")


def start_foreach_batch(
    df: DataFrame, handler: Callable[[DataFrame], object], schedule: Schedule
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``handler``, which must be idempotent."""
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: handler(batch_df)
    )
    return schedule.start(df.sparkSession, writer)


def start_upserts(
    df: DataFrame, table: PartitionedTable, key_cols: Sequence[str], schedule: Schedule
) -> StreamingQuery:
    """Upsert each micro-batch into ``table``. The stream must emit a full row per changed key."""
    return start_foreach_batch(
        df, lambda batch_df: table.upsert(batch_df, key_cols), schedule
    )
