"""Sessionize vehicle position reports, emitting sessions while they are still open.

Spark's session windows emit a session only after it has ended, so sessions are tracked as
time spans instead. An out-of-order report can change a session's start or merge two sessions;
any superseded rows are retracted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctua import schemas
from punctua.defaults import STOPPED_AT, WATERMARK_SEC
from punctua.functions.clock import service_date
from punctua.functions.ids import has_non_empty_ids
from punctua.sources.partitioned_table import DayTable
from punctua.sources.recording import Recording
from punctua.sources.workspace import new_scratch_path
from punctua.streaming.memory import Watermark
from punctua.streaming.runner import Schedule
from punctua.streaming.spans import merge_spans, start_tracking

SESSIONS = schemas.build_schema(
    vehicle_id=schemas.STRING,
    first_seen=schemas.LONG,
    last_seen=schemas.LONG,
    n_reports=schemas.LONG,
    n_stopped=schemas.LONG,
)

# A longer gap between a vehicle's reports starts a new session.
MAX_GAP_SEC = 300

SESSION_KEY = ["vehicle_id", "first_seen"]


@dataclass(frozen=True)
class SessionTracker:
    """Merges a vehicle's spans that overlap or are at most ``max_gap_sec`` apart."""

    max_gap_sec: int

    def combined(self, spans: DataFrame) -> DataFrame:
        aggs = {"last_seen": F.max("last_seen"), **_session_aggregates()}
        return spans.groupBy(*SESSION_KEY).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )

    def results(self, spans: DataFrame) -> DataFrame:
        return merge_spans(spans, "vehicle_id", self.max_gap_sec, _session_aggregates())

    def still_open(self, spans: DataFrame, watermark: Watermark) -> DataFrame:
        return self.results(spans).filter(
            watermark.admits(F.col("last_seen"), self.max_gap_sec)
        )


def _session_aggregates() -> dict[str, Column]:
    return {"n_reports": F.sum("n_reports"), "n_stopped": F.sum("n_stopped")}


def sessions_table(spark: SparkSession, root: str) -> DayTable:
    """Return the table with one row per session, partitioned by the service date of its start."""
    return DayTable(
        spark, root, SESSIONS, service_date("first_seen"), seconds="first_seen"
    )


def start_vehicle_sessions(
    vehicle_positions: DataFrame,
    table: DayTable,
    schedule: Schedule,
    max_gap_sec: int = MAX_GAP_SEC,
    watermark_sec: int = WATERMARK_SEC,
) -> StreamingQuery:
    """Upsert open and closed sessions into ``table``. Reports behind the watermark are dropped."""
    spans = vehicle_positions.filter(has_non_empty_ids("vehicle_id")).select(
        "vehicle_id",
        F.col("feed_timestamp").alias("first_seen"),
        F.col("feed_timestamp").alias("last_seen"),
        F.lit(1).cast("long").alias("n_reports"),
        F.col("current_status").eqNullSafe(STOPPED_AT).cast("long").alias("n_stopped"),
    )
    tracker = SessionTracker(max_gap_sec)
    return start_tracking(spans, tracker, table, SESSION_KEY, schedule, watermark_sec)


def run_stream_vehicle_sessions(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Sessionize the position stream into periods of continuous reporting per vehicle."""
    root = new_scratch_path(spark, "sessions")
    table = sessions_table(spark, f"{root}/table")
    positions = Recording(spark, recording_dir).stream("vehicle_positions")
    start_vehicle_sessions(
        positions, table, Schedule.once(f"{root}/checkpoint")
    ).awaitTermination()
    return table.read()
