"""Alerts that open when a trip becomes delayed and close when it recovers or stops reporting.

A reading is a trip's minimum predicted delay in a snapshot, and an alert is a consecutive run of
delayed readings. Within the watermark, out-of-order or lower readings can still shift, split or
retract an alert, so each reading is kept in state individually. Older readings are compacted into
runs, which stay in state for as long as a new reading could extend or close them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctua import schemas
from punctua.defaults import LATE_THRESHOLD_SEC, WATERMARK_SEC
from punctua.functions.clock import service_date
from punctua.functions.delays import is_late
from punctua.functions.ids import has_non_empty_ids
from punctua.operators.cleaning import filter_usable_predictions
from punctua.sources.partitioned_table import DayTable
from punctua.sources.recording import Recording
from punctua.sources.workspace import new_scratch_path
from punctua.streaming.memory import Watermark
from punctua.streaming.runner import Schedule
from punctua.streaming.spans import merge_spans, start_tracking

ALERTS_SCHEMA = schemas.build_schema(
    trip_id=schemas.STRING,
    started=schemas.LONG,
    last_late=schemas.LONG,
    n_readings=schemas.LONG,
    peak_delay_sec=schemas.INT,
    recovered_at=schemas.LONG,
)

# Inactivity timeout: a longer gap between a trip's readings closes its alert without a recovery.
MAX_GAP_SEC = 300

ALERT_KEY = ["trip_id", "started"]


@dataclass(frozen=True)
class AlertTracker:
    """Sessionizes each trip's consecutive delayed spans, allowing gaps up to ``max_gap_sec``."""

    max_gap_sec: int
    late_threshold_sec: int = LATE_THRESHOLD_SEC

    def combined(self, spans: DataFrame) -> DataFrame:
        return spans.groupBy("trip_id", "first_seen").agg(
            F.max("last_seen").alias("last_seen"),
            F.max("n_readings").alias("n_readings"),
            F.min("peak_delay_sec").alias("peak_delay_sec"),
        )

    def results(self, spans: DataFrame) -> DataFrame:
        next_start = F.lead("first_seen").over(
            Window.partitionBy("trip_id").orderBy("first_seen")
        )
        is_within_gap = F.try_subtract(next_start, "last_seen") <= self.max_gap_sec
        return (
            self._runs(spans)
            .withColumn("recovered_at", F.when(is_within_gap, next_start))
            .filter(is_late("peak_delay_sec", self.late_threshold_sec))
            .withColumnsRenamed({"first_seen": "started", "last_seen": "last_late"})
        )

    def still_open(self, spans: DataFrame, watermark: Watermark) -> DataFrame:
        last_seen = F.col("last_seen")
        compacted_runs = self._runs(spans.filter(~watermark.admits(last_seen)))
        unexpired_runs = compacted_runs.filter(
            watermark.admits(last_seen, self.max_gap_sec)
        )
        return unexpired_runs.unionByName(spans.filter(watermark.admits(last_seen)))

    def _runs(self, spans: DataFrame) -> DataFrame:
        """Merge each consecutive run of delayed or non-delayed spans into a single span."""
        aggregations = {
            "n_readings": F.sum("n_readings"),
            "peak_delay_sec": F.max("peak_delay_sec"),
        }
        is_delayed = is_late("peak_delay_sec", self.late_threshold_sec)
        return merge_spans(spans, "trip_id", self.max_gap_sec, aggregations, is_delayed)


def alerts_table(spark: SparkSession, root: str) -> DayTable:
    """Return the alerts table: one row per alert, partitioned by the service date it started on."""
    return DayTable(
        spark, root, ALERTS_SCHEMA, service_date("started"), seconds="started"
    )


def start_late_trip_alerts(
    trip_updates: DataFrame,
    table: DayTable,
    schedule: Schedule,
    max_gap_sec: int = MAX_GAP_SEC,
    watermark_sec: int = WATERMARK_SEC,
) -> StreamingQuery:
    """Maintain open and closed alerts in ``table``, dropping rows older than the watermark."""
    predictions = filter_usable_predictions(trip_updates).filter(
        has_non_empty_ids("trip_id")
    )
    spans = predictions.select(
        "trip_id",
        F.col("feed_timestamp").alias("first_seen"),
        F.col("feed_timestamp").alias("last_seen"),
        F.lit(1).cast("long").alias("n_readings"),
        F.col("delay_sec").alias("peak_delay_sec"),
    )
    tracker = AlertTracker(max_gap_sec)
    return start_tracking(spans, tracker, table, ALERT_KEY, schedule, watermark_sec)


def run_stream_late_trip_alerts(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Replay a recording through the late-trip alert job and return its open and closed alerts."""
    root = new_scratch_path(spark, "alerts")
    table = alerts_table(spark, f"{root}/table")
    trip_updates = Recording(spark, recording_dir).stream("trip_updates")
    schedule = Schedule.once(f"{root}/checkpoint")
    start_late_trip_alerts(trip_updates, table, schedule).awaitTermination()
    return table.read()
