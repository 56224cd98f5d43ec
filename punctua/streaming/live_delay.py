"""Maintain a live table of delay metrics per route and window for dashboards to poll.

The stream runs in update mode, so open windows are visible immediately instead of only after the
watermark closes them. The table is partitioned by day and epoch time slot, so a micro-batch
rewrites only the current slot. Window and route are not partition columns: local-time paths would
collide when DST ends, and partition type inference would conflate routes ``01`` and ``1``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from punctua import schemas
from punctua.defaults import TRIP_UPDATES_FEED, WATERMARK_SEC, WINDOW_SEC
from punctua.functions.clock import event_time, local_date, service_date, window_floor
from punctua.functions.delays import delay_measures
from punctua.functions.labels import is_feed_file
from punctua.operators.metrics import route_window_delay
from punctua.sources.deliveries import ReplayBatches
from punctua.sources.landing_folder import LandingFolder
from punctua.sources.partitioned_table import SLOT_SEC, DayTable
from punctua.sources.recording import Recording
from punctua.sources.workspace import checkpoint_df, new_scratch_path
from punctua.streaming.runner import (
    Schedule,
    stream_landed_records,
    start_upserts,
    tuned_for_small_files,
)

LIVE_KEY = ["window_start", "route_id"]
INPUT_COLUMNS = ["feed_timestamp", "route_id", "arrival_delay", "departure_delay"]

SLIDING_WINDOW_SEC = 900
SLIDING_SCHEMA = schemas.build_schema(
    schemas.LIVE, max_delay_sec=schemas.INT, pct_late=schemas.DOUBLE
)


def live_table(spark: SparkSession, root: str, slot_sec: int = SLOT_SEC) -> DayTable:
    """Return the delay table with one row per tumbling window and route."""
    return _window_table(spark, root, schemas.LIVE, slot_sec)


def sliding_table(spark: SparkSession, root: str, slot_sec: int = SLOT_SEC) -> DayTable:
    """Return the delay table with one row per sliding window and route."""
    return _window_table(spark, root, SLIDING_SCHEMA, slot_sec)


def _window_table(
    spark: SparkSession, root: str, schema: StructType, slot_sec: int
) -> DayTable:
    start_sec = F.unix_seconds("window_start")
    return DayTable(
        spark, root, schema, service_date(start_sec), LIVE_KEY, start_sec, slot_sec
    )


def start_live_delay(
    trip_updates: DataFrame,
    live: DayTable,
    schedule: Schedule,
    window_sec: int = WINDOW_SEC,
    watermark_sec: int = WATERMARK_SEC,
) -> StreamingQuery:
    """Start a query that upserts the mean delay and row count per tumbling window and route.

    Once the watermark passes the end of a window, its state is evicted and late rows are dropped.
    Those rows still reach the daily tables, and ``repair_live_table`` backfills them here.
    """
    window_metrics = route_window_delay(
        trip_updates, window_sec, watermark_sec=watermark_sec
    )
    return start_upserts(window_metrics, live, LIVE_KEY, schedule)


def start_sliding_delay(
    trip_updates: DataFrame, table: DayTable, schedule: Schedule
) -> StreamingQuery:
    """Upsert 15-minute windows sliding every 5 minutes, including max delay and percent late."""
    extra_aggs = delay_measures("max_delay_sec", "pct_late")
    window_metrics = route_window_delay(
        trip_updates, SLIDING_WINDOW_SEC, WINDOW_SEC, also=extra_aggs
    )
    return start_upserts(window_metrics, table, LIVE_KEY, schedule)


def is_past_watermark() -> Column:
    """Return whether a row landed more than the watermark delay after its window ended."""
    return F.col("landed_at") > event_time(window_floor() + WINDOW_SEC + WATERMARK_SEC)


def repair_live_table(trip_updates: DataFrame, live: DayTable) -> DataFrame:
    """Fully recompute and upsert every (window, route) group that has late-arriving rows.

    Returns the affected keys and an ``action``: ``inserted`` if all rows were late, else ``updated``.
    """
    n_missed = F.count_if(is_past_watermark()).alias("n_missed")
    window_metrics = route_window_delay(trip_updates, also=[n_missed])
    corrected = checkpoint_df(window_metrics.filter(F.col("n_missed") > 0))
    live.upsert(corrected, LIVE_KEY)
    action = F.when(F.col("n_missed") == F.col("n_predictions"), "inserted").otherwise(
        "updated"
    )
    return corrected.select(*LIVE_KEY, action.alias("action"))


def run_route_window_delay(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Compute the live table's route averages in batch over the full history."""
    return route_window_delay(Recording(spark, recording_dir).trip_updates())


def run_live_route_delay_stream(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Restore the recorded landing folder and stream its files into the live table."""
    root = new_scratch_path(spark, "live")
    landing = LandingFolder(spark, f"{root}/landing")
    live = live_table(spark, f"{root}/table")
    files = Recording(spark, recording_dir).landing_files()
    landing.write(files.filter(is_feed_file(TRIP_UPDATES_FEED)))
    records = stream_landed_records(landing, TRIP_UPDATES_FEED)
    with tuned_for_small_files(spark):
        start_live_delay(
            records, live, Schedule.once(f"{root}/checkpoint")
        ).awaitTermination()
    return live.read()


def run_stream_watermark_late_data(
    spark: SparkSession, recording_dir: str
) -> DataFrame:
    """Replay landed predictions in weekly batches, dropping those whose window has closed."""
    root = new_scratch_path(spark, "live")
    live = live_table(spark, f"{root}/table")
    week = F.trunc(local_date("landed_at", "UTC"), "week")
    trip_updates = Recording(spark, recording_dir).trip_updates()
    replay = ReplayBatches(trip_updates.select(*INPUT_COLUMNS, "landed_at"), week)
    replay.play(
        start_live_delay(replay.stream, live, Schedule(f"{root}/checkpoint", 0))
    )
    return live.read()


def run_stream_sliding_route_delay(
    spark: SparkSession, recording_dir: str
) -> DataFrame:
    """Stream each route's delay over a 15-minute window that slides every 5 minutes."""
    root = new_scratch_path(spark, "sliding")
    table = sliding_table(spark, f"{root}/table")
    trip_updates = Recording(spark, recording_dir).stream("trip_updates")
    start_sliding_delay(
        trip_updates, table, Schedule.once(f"{root}/checkpoint")
    ).awaitTermination()
    return table.read()


def run_live_table_repair(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Build the live table from rows within the watermark, then backfill late-arriving rows."""
    trip_updates = Recording(spark, recording_dir).trip_updates()
    live = live_table(spark, new_scratch_path(spark, "live"))
    live.replace(route_window_delay(trip_updates.filter(~is_past_watermark())))
    repairs = repair_live_table(trip_updates, live)
    repaired = live.read().join(repairs, LIVE_KEY, "left").fillna("kept", "action")
    return repaired.select(*schemas.LIVE.names, "action")
