"""Reports that combine the two feeds: trip coverage and the location of predicted delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua.functions.clock import count_snapshots, service_date, window_floor
from punctua.functions.delays import delay_measures
from punctua.functions.ids import empty_to_null, has_non_empty_ids
from punctua.operators.calls import CALL_ORDER, TRIP_KEY
from punctua.operators.cleaning import (
    PREDICTION_ORDER,
    clean_fixes,
    filter_complete_predictions,
    filter_usable_predictions,
)
from punctua.operators.ordered import first_per_key
from punctua.sources.recording import Recording

MAX_POSITION_AGE_SEC = 120
CELLS_PER_DEGREE = 128


def untracked_trips(trip_updates: DataFrame, vehicle_positions: DataFrame) -> DataFrame:
    """Return each day's trips that appear in only one feed; ``finding`` names the missing data."""

    def tag_rows(df: DataFrame, finding: str) -> DataFrame:
        return df.select(
            "trip_id", "feed_timestamp", "route_id", F.lit(finding).alias("finding")
        )

    return (
        tag_rows(trip_updates, "no_positions")
        .unionByName(tag_rows(vehicle_positions, "no_predictions"))
        .filter(has_non_empty_ids("trip_id"))
        .withColumn("service_date", service_date())
        .groupBy(*TRIP_KEY)
        .agg(
            F.when(F.min("finding") == F.max("finding"), F.min("finding")).alias(
                "finding"
            ),
            F.min(empty_to_null("route_id")).alias("route_id"),
            F.min("feed_timestamp").alias("first_seen"),
            F.max("feed_timestamp").alias("last_seen"),
            count_snapshots().alias("n_snapshots"),
        )
        .filter(F.isnotnull("finding"))
        .selectExpr("service_date", "* EXCEPT (service_date)")
    )


def prediction_position_match(
    trip_updates: DataFrame,
    vehicle_positions: DataFrame,
    max_age_sec: int = MAX_POSITION_AGE_SEC,
) -> DataFrame:
    """Join each trip's next-stop prediction per snapshot to its vehicle's latest GPS fix.

    This as-of join is implemented as an equi-join on vehicle and time slot, with a tolerance of
    ``max_age_sec``. Each slot holds its own fixes and those just before it, at most one per second.
    This avoids both join fan-out and sorting a vehicle's full history in one task.
    """
    # A single ordering both selects the next stop and deduplicates it, so one shuffle is enough.
    next_stops = first_per_key(
        filter_complete_predictions(trip_updates).filter(has_non_empty_ids("trip_id")),
        ["feed_timestamp", "trip_id"],
        [*CALL_ORDER, *PREDICTION_ORDER[1:]],
    )
    ts = F.col("feed_timestamp")
    slot_sec = 4 * max_age_sec + 1
    slot = window_floor(ts, slot_sec)
    last_slot = window_floor(ts + max_age_sec, slot_sec)
    fixes_by_slot = (
        clean_fixes(vehicle_positions, through="longitude")
        .withColumn("slot", F.explode(F.array_distinct(F.array(slot, last_slot))))
        .groupBy("slot", "vehicle_id")
        .agg(
            F.collect_list(F.struct(ts.alias("at"), "latitude", "longitude")).alias(
                "fixes"
            )
        )
    )
    latest_fix = F.array_max(
        F.filter("fixes", lambda fix: fix["at"].between(ts - max_age_sec, ts))
    )
    return (
        next_stops.withColumn("slot", slot)
        .join(fixes_by_slot, ["slot", "vehicle_id"], "left")
        .withColumn("fix", latest_fix)
        .select(
            "trip_id",
            "feed_timestamp",
            "route_id",
            "vehicle_id",
            "stop_id",
            "delay_sec",
            (ts - F.col("fix.at")).alias("position_age_sec"),
            "fix.latitude",
            "fix.longitude",
        )
    )


def delay_grid_map(
    trip_updates: DataFrame,
    vehicle_positions: DataFrame,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Aggregate delay per grid cell, giving each fix its trip's mean delay in that live window."""
    trip_window_keys = ["trip_id", window_floor().alias("window")]
    trip_delays = (
        filter_usable_predictions(trip_updates)
        .filter(has_non_empty_ids("trip_id"))
        .groupBy(*trip_window_keys)
        .agg(F.avg("delay_sec").alias("delay_sec"))
    )
    fixes = clean_fixes(vehicle_positions, through="trip_id").select(
        *trip_window_keys,
        "vehicle_id",
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
    )
    return (
        fixes.filter(has_non_empty_ids("trip_id"))
        .join(trip_delays, ["trip_id", "window"])
        .groupBy("cell_y", "cell_x")
        .agg(
            F.count("*").alias("n_fixes"),
            F.count_distinct("vehicle_id").alias("n_vehicles"),
            *delay_measures("avg_delay_sec", "pct_late"),
        )
    )


def run_untracked_trips(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report trips that have predictions but no positions, or positions but no predictions."""
    recording = Recording(spark, recording_dir)
    return untracked_trips(recording.trip_updates(), recording.vehicle_positions())


def run_prediction_position_match(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report each trip's next-stop prediction with its vehicle's last known position."""
    recording = Recording(spark, recording_dir)
    return prediction_position_match(
        recording.trip_updates(), recording.vehicle_positions()
    )


def run_delay_grid_map(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report trip delays on a geographic grid, binned by vehicle position."""
    recording = Recording(spark, recording_dir)
    return delay_grid_map(recording.trip_updates(), recording.vehicle_positions())
