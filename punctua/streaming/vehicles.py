"""Stream each vehicle's latest position and the recent positions of vehicles on delayed trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctua import schemas
from punctua.defaults import WATERMARK_SEC
from punctua.functions.clock import service_date, window_floor
from punctua.functions.delays import is_late, predicted_delay
from punctua.functions.ids import has_non_empty_ids
from punctua.operators.cleaning import FIX_ORDER, filter_valid_positions
from punctua.operators.joins import tiled_join
from punctua.operators.ordered import first_per_key
from punctua.sources.partitioned_table import BucketTable, DayTable
from punctua.sources.recording import Recording
from punctua.sources.workspace import cached, new_scratch_path
from punctua.streaming.memory import MicroBatch, Watermark, start_stateful_batches
from punctua.streaming.runner import Schedule, start_foreach_batch

LATEST_POSITION_SCHEMA = schemas.build_schema(
    vehicle_id=schemas.STRING,
    feed_timestamp=schemas.LONG,
    trip_id=schemas.STRING,
    route_id=schemas.STRING,
    latitude=schemas.DOUBLE,
    longitude=schemas.DOUBLE,
    current_status=schemas.INT,
    stop_id=schemas.STRING,
)
LATEST_POSITION_BUCKETS = 8

SIGHTINGS_SCHEMA = schemas.build_schema(
    vehicle_id=schemas.STRING,
    trip_id=schemas.STRING,
    feed_timestamp=schemas.LONG,
    position_timestamp=schemas.LONG,
    latitude=schemas.DOUBLE,
    longitude=schemas.DOUBLE,
)
LOOKBACK_SEC = 60

_POINT = ("latitude", "longitude")


def latest_table(
    spark: SparkSession, root: str, buckets: int = LATEST_POSITION_BUCKETS
) -> BucketTable:
    """Return the table with one row per vehicle. ``buckets`` must not change once it has data."""
    return BucketTable(spark, root, LATEST_POSITION_SCHEMA, "vehicle_id", buckets)


def start_latest_positions(
    vehicle_positions: DataFrame, table: BucketTable, schedule: Schedule
) -> StreamingQuery:
    """Upsert each vehicle's latest position. Older, late-arriving records never overwrite it."""

    def merge_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
        order_by = [F.desc("feed_timestamp"), *FIX_ORDER]
        return first_per_key(existing.unionByName(updates), ["vehicle_id"], order_by)

    positions = filter_valid_positions(vehicle_positions).select(
        *LATEST_POSITION_SCHEMA.names
    )
    return start_foreach_batch(
        positions, lambda batch_df: table.merge(batch_df, merge_latest), schedule
    )


def sightings_table(spark: SparkSession, root: str) -> DayTable:
    """Return the table of delayed vehicles' positions, partitioned by the warning's service date."""
    return DayTable(spark, root, SIGHTINGS_SCHEMA, service_date())


def start_late_sightings(
    trip_updates: DataFrame,
    vehicle_positions: DataFrame,
    table: DayTable,
    schedule: Schedule,
    lookback_sec: int = LOOKBACK_SEC,
    watermark_sec: int = WATERMARK_SEC,
) -> StreamingQuery:
    """Join each trip delay warning to its vehicle's positions in the preceding ``lookback_sec``.

    The slower feed sets the watermark. Warnings and positions stay in state while a row within the
    watermark could still duplicate or match them. A pair is appended once both sides have arrived.
    """
    delayed_updates = trip_updates.filter(
        has_non_empty_ids("vehicle_id", "trip_id") & is_late(predicted_delay())
    )
    events = delayed_updates.select(
        "vehicle_id", "feed_timestamp", "trip_id"
    ).unionByName(
        filter_valid_positions(vehicle_positions).select(
            "vehicle_id", "feed_timestamp", *_POINT
        ),
        allowMissingColumns=True,
    )
    time_col = F.col("feed_timestamp")
    is_warning = F.isnotnull("trip_id")
    feed_times = F.when(is_warning, time_col), F.when(~is_warning, time_col)

    def process_batch(batch: MicroBatch) -> None:
        previous_state = batch.remembered
        new_events = batch.rows.filter(
            Watermark.of(previous_state, watermark_sec, *feed_times).admits(time_col)
        )
        deduplicated = (
            previous_state.withColumn("is_new", F.lit(False))
            .unionByName(new_events.withColumn("is_new", F.lit(True)))
            .groupBy(*previous_state.columns)
            .agg(F.min("is_new").alias("is_new"))
        )
        with cached(deduplicated) as state:
            watermark = Watermark.of(state, watermark_sec, *feed_times)
            warnings = state.filter(is_warning)
            positions = state.filter(~is_warning)
            table.append(
                _find_new_sightings(warnings, positions, lookback_sec), batch.name
            )
            batch.remember(state.filter(watermark.admits(time_col, lookback_sec)))

    return start_stateful_batches(events, events.schema, process_batch, schedule)


def _find_new_sightings(
    warnings: DataFrame, positions: DataFrame, lookback_sec: int
) -> DataFrame:
    """Return matching (warning, position) pairs where at least one side has ``is_new`` set.

    The join key includes a time bucket to avoid comparing a warning with all of its vehicle's
    positions, and a vehicle with many positions in one bucket is split across several tasks. The
    bucket comes first in the key because numbers sort faster than IDs with a common prefix.
    """
    time_bucket = window_floor("feed_timestamp", lookback_sec)
    bucketed_warnings = warnings.drop(*_POINT).withColumn(
        "stretch", F.explode(F.array(time_bucket - lookback_sec, time_bucket))
    )
    bucketed_positions = positions.drop("trip_id").withColumn("stretch", time_bucket)
    bucketed_positions = bucketed_positions.withColumnsRenamed(
        {"feed_timestamp": "position_timestamp", "is_new": "is_fresh"}
    )
    age_sec = F.col("feed_timestamp") - F.col("position_timestamp")
    pairs = tiled_join(bucketed_positions, bucketed_warnings, ["stretch", "vehicle_id"])
    return pairs.filter(
        age_sec.between(0, lookback_sec) & (F.col("is_new") | F.col("is_fresh"))
    )


def run_stream_vehicle_latest(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Maintain a live table of each vehicle's last known position."""
    root = new_scratch_path(spark, "latest")
    table = latest_table(spark, f"{root}/table")
    positions = Recording(spark, recording_dir).stream("vehicle_positions")
    start_latest_positions(
        positions, table, Schedule.once(f"{root}/checkpoint")
    ).awaitTermination()
    return table.read()


def run_stream_late_vehicle_positions(
    spark: SparkSession, recording_dir: str
) -> DataFrame:
    """Join the two feed streams to find the recent positions of vehicles on delayed trips."""
    recording = Recording(spark, recording_dir)
    root = new_scratch_path(spark, "sightings")
    table = sightings_table(spark, f"{root}/table")
    start_late_sightings(
        recording.stream("trip_updates"),
        recording.stream("vehicle_positions"),
        table,
        Schedule.once(f"{root}/checkpoint"),
    ).awaitTermination()
    return table.read()
