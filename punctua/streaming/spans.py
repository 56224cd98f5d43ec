"""Incrementally track time spans per key, such as vehicle sessions, while they are still open.

Input and state share a schema: per-key spans from ``first_seen`` to ``last_seen``. Each
micro-batch merges its spans with the stored state and upserts only the result rows that
changed. Inactive keys are evicted from the state.
"""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctua.functions.clock import DAY_SEC, window_floor
from punctua.sources.partitioned_table import PartitionedTable
from punctua.sources.workspace import cached
from punctua.streaming.memory import MicroBatch, Watermark, start_stateful_batches
from punctua.streaming.runner import Schedule


class SpanTracker(Protocol):
    """Job-specific aggregation of per-key spans, which may overlap and arrive out of order."""

    def combined(self, spans: DataFrame) -> DataFrame:
        """Aggregate spans with the same key and start second into a single span."""

    def results(self, spans: DataFrame) -> DataFrame:
        """Compute the output table's rows from the combined spans."""

    def still_open(self, spans: DataFrame, watermark: Watermark) -> DataFrame:
        """Return the minimal state to retain, assuming no future row precedes ``watermark``."""


def merge_spans(
    spans: DataFrame,
    key_col: str,
    max_gap_sec: int,
    aggs: Mapping[str, Column],
    kind: Column | None = None,
) -> DataFrame:
    """Merge each key's consecutive spans of the same ``kind`` at most ``max_gap_sec`` apart.

    Spans are merged within each day first to distribute a key's long history across many tasks.
    """
    for partition_cols in ([key_col, "day"], [key_col]):
        window_spec = Window.partitionBy(*partition_cols).orderBy("first_seen")
        prev_max_end = F.max("last_seen").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_continuation = F.try_subtract("first_seen", prev_max_end) <= max_gap_sec
        if kind is not None:
            is_continuation &= kind == F.lag(kind).over(window_spec)
        spans = (
            spans.withColumn("day", window_floor("first_seen", DAY_SEC))
            .withColumn("starts", F.when(is_continuation, 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(window_spec))
            .groupBy(*partition_cols, "run")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                *(expr.alias(name) for name, expr in aggs.items()),
            )
            .drop("day", "run")
        )
    return spans


def start_tracking(
    spans: DataFrame,
    tracker: SpanTracker,
    table: PartitionedTable,
    key_cols: Sequence[str],
    schedule: Schedule,
    watermark_sec: int,
) -> StreamingQuery:
    """Start a query that keeps ``table`` in sync with the tracker's results for a span stream.

    ``key_cols`` is the table's unique key. Rows superseded by out-of-order data are deleted.
    """
    last_seen = F.col("last_seen")

    def process_batch(batch: MicroBatch) -> None:
        previous_state = batch.remembered
        new_spans = batch.rows.filter(
            Watermark.of(previous_state, watermark_sec, last_seen).admits(last_seen)
        )
        with cached(tracker.combined(previous_state.unionByName(new_spans))) as state:
            watermark = Watermark.of(state, watermark_sec, last_seen)
            changes = _compute_changes(
                tracker.results(previous_state), tracker.results(state), key_cols
            )
            table.upsert(changes, key_cols, F.col("retracted"))
            batch.remember(tracker.still_open(state, watermark))

    return start_stateful_batches(spans, spans.schema, process_batch, schedule)


def _compute_changes(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return inserted, updated and deleted rows, with deletes flagged as ``retracted``."""
    old_df = before.select(*key_cols, F.struct(*after.columns).alias("old"))
    new_df = after.select(*key_cols, F.struct(*after.columns).alias("new"))
    return (
        old_df.join(new_df, list(key_cols), "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            F.coalesce("new", "old").alias("row"), F.isnull("new").alias("retracted")
        )
        .select("row.*", "retracted")
    )
