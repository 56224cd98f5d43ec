"""Persist state between micro-batches as a table in the stream's checkpoint directory.

Spark's stateful deduplication, joins and custom state send all rows of a key to one task. With a
state table, each micro-batch runs as a regular batch plan instead: rows are partially aggregated
before the shuffle, hot keys are split, and the partition count can change. The table retains only
state that has not expired under the watermark, and the watermark is derived from the table.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from punctua.sources.literals import create_literal_df
from punctua.streaming.runner import Schedule


@dataclass(frozen=True)
class MicroBatch:
    """A batch's input ``rows``, prior state (``remembered``) and a ``name`` stable across replays."""

    rows: DataFrame
    remembered: DataFrame
    name: str
    memory_path: str

    def remember(self, state: DataFrame) -> None:
        """Write the full state for the next batch. Every batch must call this once."""
        state.select(*self.remembered.columns).write.parquet(
            self.memory_path, mode="overwrite"
        )


def start_stateful_batches(
    df: DataFrame,
    state_schema: StructType,
    handler: Callable[[MicroBatch], None],
    schedule: Schedule,
) -> StreamingQuery:
    """Pass each micro-batch and its prior state to ``handler``, which must be idempotent.

    State writes alternate between two directories, so a replay reads the same state as its first run.
    """
    stream_id = schedule.stream_id(df.sparkSession)

    def get_state_path(batch_id: int) -> str:
        return f"{schedule.checkpoint}/memory/{batch_id % 2}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        if batch_id:
            previous_state = spark.read.schema(state_schema).parquet(
                get_state_path(batch_id - 1)
            )
        else:
            previous_state = create_literal_df(spark, state_schema)
        handler(
            MicroBatch(
                batch_df,
                previous_state,
                f"{stream_id}-{batch_id}",
                get_state_path(batch_id),
            )
        )

    return schedule.start(df.sparkSession, df.writeStream.foreachBatch(process_batch))


@dataclass(frozen=True)
class Watermark:
    """The earliest event time not considered late, in epoch seconds; ``None`` until initialized."""

    seconds: int | None

    @classmethod
    def of(cls, df: DataFrame, lag_sec: int, *time_cols: Column) -> "Watermark":
        """Return the max event time minus ``lag_sec``. With several columns, use the lowest max."""
        max_times = list(df.agg(*map(F.max, time_cols)).first())
        return cls(None if None in max_times else min(max_times) - lag_sec)

    def advanced(self, max_time: int | None, lag_sec: int) -> "Watermark":
        """Advance to ``max_time - lag_sec`` if ``max_time`` is set. Never moves backwards."""
        if max_time is None or (
            self.seconds is not None and self.seconds >= max_time - lag_sec
        ):
            return self
        return Watermark(max_time - lag_sec)

    def admits(self, time_col: Column, grace_sec: int = 0) -> Column:
        """Return whether ``time_col`` (epoch seconds) is at most ``grace_sec`` behind the watermark."""
        return (
            time_col.isNotNull()
            if self.seconds is None
            else time_col >= self.seconds - grace_sec
        )
