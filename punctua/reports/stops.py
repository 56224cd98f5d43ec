"""Reports on stop-level service: delays, headways and segment travel times."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctua.functions.clock import service_date
from punctua.functions.delays import is_late
from punctua.functions.ids import has_non_empty_ids
from punctua.operators.calls import TRIP_KEY
from punctua.operators.cleaning import clean_predictions, filter_usable_predictions
from punctua.operators.halts import segment_times, trip_halts, trip_runs
from punctua.operators.metrics import delay_profile
from punctua.operators.ordered import first_per_key
from punctua.session import tuned_for_counting
from punctua.sources.recording import Recording
from punctua.sources.workspace import checkpoint_df, materialized

HEAVY_HITTER_PER_MILLE = 5

# Headways below the threshold count as bunching; gaps above the maximum are service breaks.
BUNCHING_THRESHOLD_SEC = 60
MAX_HEADWAY_SEC = 3600


def stop_daily_metrics(trip_updates: DataFrame) -> DataFrame:
    """Compute daily delay measures per stop, across all routes that serve it."""
    predictions = clean_predictions(trip_updates, through="route_id")
    distinct_cols = {"n_routes": "route_id", "n_trips": "trip_id"}
    # Each stop has few rows per day, so its histogram is nearly as large as the input.
    with tuned_for_counting(trip_updates.sparkSession):
        profile = materialized(
            delay_profile(predictions, ["stop_id", "service_date"], distinct_cols)
        )
    leading_cols = ["service_date", "stop_id", "n_routes"]
    return profile.select(*leading_cols, *profile.drop(*leading_cols).columns)


def late_stop_heavy_hitters(
    trip_updates: DataFrame, min_per_mille: int = HEAVY_HITTER_PER_MILLE
) -> DataFrame:
    """Return stops that account for at least ``min_per_mille`` thousandths of all late predictions.

    Partial aggregation runs before the shuffle, so no sketch is needed and the counts are exact.
    """
    late_df = filter_usable_predictions(trip_updates).filter(
        is_late() & has_non_empty_ids("stop_id")
    )
    late_counts = checkpoint_df(
        late_df.groupBy("stop_id").agg(F.count("*").alias("approx_late"))
    )
    total_late = late_counts.agg(F.sum("approx_late")).first()[0] or 0
    heavy_hitters = late_counts.filter(
        1000 * F.col("approx_late") >= min_per_mille * total_late
    )
    return heavy_hitters.withColumn("n_late_total", F.lit(total_late).cast("long"))


def stop_headways(vehicle_positions: DataFrame, trip_updates: DataFrame) -> DataFrame:
    """Compute headways and expected rider wait time per day, route, direction and stop.

    Vehicle positions have no direction, so each trip is assigned the most frequent route and
    direction among its predictions.
    """
    route_counts = (
        trip_updates.filter(
            has_non_empty_ids("trip_id", "route_id") & F.isnotnull("direction_id")
        )
        .groupBy(
            service_date().alias("service_date"), "trip_id", "route_id", "direction_id"
        )
        .count()
    )
    trip_routes = first_per_key(
        route_counts, TRIP_KEY, [F.desc("count"), "route_id", "direction_id"]
    )

    # Arrivals in the same second have a headway of 0. Pre-aggregating them limits each window
    # partition to at most one row per second of the day.
    keys = ["service_date", "route_id", "direction_id", "stop_id"]
    gap_sec = F.col("arrived") - F.lag("arrived").over(
        Window.partitionBy(*keys).orderBy("arrived")
    )
    arrivals = (
        trip_halts(vehicle_positions)
        .join(trip_routes, list(TRIP_KEY))
        .groupBy(*keys, "arrived")
        .agg((F.count("*") - 1).alias("n_zero"))
        .withColumn("headway", F.when(gap_sec <= MAX_HEADWAY_SEC, gap_sec))
    )
    headway = F.zeroifnull("headway")
    n_headways = F.count("headway") + F.sum("n_zero")
    return (
        arrivals.filter(F.isnotnull("headway") | (F.col("n_zero") > 0))
        .groupBy(*keys)
        .agg(
            n_headways.alias("n_headways"),
            (F.sum(headway) / n_headways).alias("avg_headway_sec"),
            F.max(headway).alias("max_headway_sec"),
            (
                F.count_if(F.col("headway") < BUNCHING_THRESHOLD_SEC) + F.sum("n_zero")
            ).alias("n_bunched"),
            F.try_divide(F.sum(headway * headway), 2 * F.sum(headway)).alias(
                "expected_wait_sec"
            ),
        )
    )


def segment_travel_times(vehicle_positions: DataFrame) -> DataFrame:
    """Compute the mean, exact median and 90th percentile of observed stop-to-stop running times."""
    return segment_times(trip_runs(trip_halts(vehicle_positions)))


def run_stop_daily_metrics(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report daily delay measures per stop."""
    return stop_daily_metrics(Recording(spark, recording_dir).trip_updates())


def run_late_stop_heavy_hitters(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report the stops that account for the largest shares of all late predictions."""
    return late_stop_heavy_hitters(Recording(spark, recording_dir).trip_updates())


def run_stop_headways(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report observed headways, bunching and expected wait time at each stop."""
    recording = Recording(spark, recording_dir)
    return stop_headways(recording.vehicle_positions(), recording.trip_updates())


def run_segment_travel_times(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report mean, median and 90th percentile running times between stops."""
    return segment_travel_times(Recording(spark, recording_dir).vehicle_positions())
