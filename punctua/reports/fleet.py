"""Reports on vehicle activity: distance covered, stop visits and peak fleet size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from punctua.defaults import STOPPED_AT, WINDOW_SEC
from punctua.functions.clock import event_time, service_date, window_floor
from punctua.functions.geo import distance_m
from punctua.functions.ids import has_non_empty_ids
from punctua.operators.cleaning import clean_fixes
from punctua.sources.recording import Recording

# A longer gap between GPS fixes breaks the track; a higher speed indicates a receiver error.
MAX_GAP_SEC = 300
MAX_SPEED_MPS = 40


def vehicle_daily_distance(vehicle_positions: DataFrame) -> DataFrame:
    """Compute distance, tracked time and mean speed per day and vehicle, excluding GPS jumps."""
    day_window = Window.partitionBy("vehicle_id", "service_date").orderBy(
        "feed_timestamp"
    )
    prev_coords = [F.lag(name).over(day_window) for name in ("latitude", "longitude")]
    segments = clean_fixes(vehicle_positions, through="longitude").withColumns(
        {
            "metres": distance_m(*prev_coords, "latitude", "longitude"),
            "seconds": F.col("feed_timestamp")
            - F.lag("feed_timestamp").over(day_window),
        }
    )
    within_max_gap = F.col("seconds") <= MAX_GAP_SEC
    exceeds_max_speed = F.col("metres") > MAX_SPEED_MPS * F.col("seconds")
    total_metres = F.sum(F.when(within_max_gap & ~exceeds_max_speed, F.col("metres")))
    total_seconds = F.sum(F.when(within_max_gap & ~exceeds_max_speed, F.col("seconds")))
    return segments.groupBy("service_date", "vehicle_id").agg(
        F.count("*").alias("n_fixes"),
        F.count_if(within_max_gap & exceeds_max_speed).alias("n_jumps"),
        F.zeroifnull(total_metres).alias("distance_m"),
        F.zeroifnull(total_seconds).alias("tracked_sec"),
        (total_metres / total_seconds).alias("avg_speed_mps"),
    )


def stop_dwell_visits(vehicle_positions: DataFrame) -> DataFrame:
    """Sessionize consecutive fixes of a vehicle stopped at one stop on one trip into visits.

    Sessions are first built per vehicle and day, which bounds the window partition size. Only a
    day's first and last sessions can span midnight, so only those are merged across days.
    """
    is_stopped = (F.col("current_status") == STOPPED_AT) & has_non_empty_ids("stop_id")
    fixes = clean_fixes(vehicle_positions).select(
        "vehicle_id",
        "service_date",
        "route_id",
        F.when(is_stopped, F.struct("trip_id", "stop_id")).alias("place"),
        F.col("feed_timestamp").alias("arrived"),
        F.col("feed_timestamp").alias("departed"),
        F.lit(1).alias("n_fixes"),
    )
    day_window = Window.partitionBy("vehicle_id", "service_date").orderBy("arrived")
    fixes = fixes.withColumns(
        {
            "opens_day": F.lag("arrived").over(day_window).isNull(),
            "closes_day": F.lead("arrived").over(day_window).isNull(),
        }
    )
    sessions = _merge_adjacent_runs(fixes, day_window, F.lit(True))

    at_day_boundary = F.col("opens_day") | F.col("closes_day")
    sessions = sessions.withColumn(
        "service_date", F.when(~at_day_boundary, F.col("service_date"))
    )
    visits = _merge_adjacent_runs(
        sessions, day_window, F.col("opens_day") & F.lag("closes_day").over(day_window)
    )
    return visits.select(
        "vehicle_id",
        "arrived",
        "departed",
        "place.trip_id",
        "route_id",
        "place.stop_id",
        (F.col("departed") - F.col("arrived")).alias("dwell_sec"),
        "n_fixes",
    )


def _merge_adjacent_runs(
    sessions: DataFrame, window: WindowSpec, is_adjacent: Column
) -> DataFrame:
    """Merge adjacent sessions with the same trip and stop at most ``MAX_GAP_SEC`` apart."""
    is_continuation = (
        is_adjacent
        & (F.col("place") == F.lag("place").over(window))
        & (F.col("arrived") - F.lag("departed").over(window) <= MAX_GAP_SEC)
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        sessions.withColumn("starts", ~is_continuation.eqNullSafe(True))
        .filter(F.isnotnull("place"))
        .withColumn("run", F.count_if("starts").over(cumulative_window))
        .groupBy("vehicle_id", "service_date", "run", "place")
        .agg(
            F.min_by("route_id", "arrived").alias("route_id"),
            F.min("arrived").alias("arrived"),
            F.max("departed").alias("departed"),
            F.sum("n_fixes").alias("n_fixes"),
            F.max("opens_day").alias("opens_day"),
            F.max("closes_day").alias("closes_day"),
        )
    )


def route_peak_fleet(vehicle_positions: DataFrame) -> DataFrame:
    """Count distinct vehicles per day and route, and the peak number active in any one window."""
    group_keys = ["service_date", "route_id"]
    vehicle_windows = (
        vehicle_positions.filter(has_non_empty_ids("vehicle_id", "route_id"))
        .select("route_id", "vehicle_id", window_floor().alias("window"))
        .distinct()
        .withColumn("service_date", service_date("window"))
    )
    counts = vehicle_windows.groupingSets(
        [[*group_keys, "window"], [*group_keys, "vehicle_id"]],
        *group_keys,
        "window",
        "vehicle_id"
    ).count()
    fleet_size = F.when(F.isnotnull("window"), F.col("count"))
    peak_window = F.max_by("window", F.struct(fleet_size, -F.col("window")))
    return counts.groupBy(*group_keys).agg(
        F.count("vehicle_id").alias("n_vehicles"),
        F.max(fleet_size).alias("peak_vehicles"),
        event_time(peak_window).alias("peak_window_start"),
        (F.sum(fleet_size) * (WINDOW_SEC // 60)).alias("vehicle_minutes"),
    )


def run_vehicle_daily_distance(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report each vehicle's daily distance, tracked time and mean speed."""
    return vehicle_daily_distance(Recording(spark, recording_dir).vehicle_positions())


def run_stop_dwell_visits(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report observed stop visits with arrival, departure and dwell time."""
    return stop_dwell_visits(Recording(spark, recording_dir).vehicle_positions())


def run_route_peak_fleet(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report each route's total and peak vehicle counts per day."""
    return route_peak_fleet(Recording(spark, recording_dir).vehicle_positions())
