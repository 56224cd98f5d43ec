"""Anomaly detection and cross-route correlation on windowed route delay time series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctua.functions.ids import has_non_empty_ids
from punctua.operators.cleaning import filter_usable_predictions
from punctua.operators.correlation import correlate_pairs
from punctua.operators.joins import tiled_join
from punctua.operators.metrics import route_window_delay
from punctua.sources.recording import Recording
from punctua.sources.workspace import materialized

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin).
MAD_TO_Z = 0.6745
ANOMALY_SCORE_THRESHOLD = 3.5

MIN_SHARED_WINDOWS = 3


def route_window_anomalies(
    trip_updates: DataFrame, min_score: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Return windows whose average delay is anomalously high for the route.

    Uses the median and median absolute deviation (MAD) because they are robust to outliers. Both
    are computed exactly, since a route's series has at most 300 rows a day regardless of volume.
    """
    route_window = Window.partitionBy("route_id")
    deviation = F.col("avg_delay_sec") - F.col("median_sec")
    return (
        route_window_delay(trip_updates)
        .drop("window_end")
        .withColumn("median_sec", F.median("avg_delay_sec").over(route_window))
        .withColumn("mad_sec", F.median(F.abs(deviation)).over(route_window))
        .withColumn("score", F.try_divide(MAD_TO_Z * deviation, "mad_sec"))
        .filter(F.col("score") > min_score)
    )


def route_delay_correlation(
    trip_updates: DataFrame, min_windows: int = MIN_SHARED_WINDOWS
) -> DataFrame:
    """Compute the Pearson correlation of windowed mean delays for route pairs that share a stop.

    Candidate pairs come from the small route-to-stop mapping. Only those pairs' time series are
    aligned, which avoids a cross join of all routes within each window.
    """
    updates_with_route = trip_updates.filter(has_non_empty_ids("route_id"))
    stop_predictions = filter_usable_predictions(updates_with_route).filter(
        has_non_empty_ids("stop_id")
    )
    route_stops = materialized(
        stop_predictions.select("stop_id", "route_id").distinct()
    )
    left = route_stops.toDF("stop_id", "route_a")
    right = route_stops.toDF("stop_id", "route_b")
    route_pairs = (
        tiled_join(left, right, ["stop_id"])
        .filter(F.col("route_a") < F.col("route_b"))
        .groupBy("route_a", "route_b")
        .agg(F.count("*").alias("n_shared_stops"))
    )
    delay_series = route_window_delay(updates_with_route).select(
        F.col("route_id").alias("series"),
        F.unix_seconds("window_start").alias("time"),
        F.col("avg_delay_sec").alias("value"),
    )
    correlations = correlate_pairs(route_pairs, delay_series).withColumnRenamed(
        "n_points", "n_windows"
    )
    return correlations.filter(F.col("n_windows") >= max(min_windows, 1))


def run_route_window_anomalies(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report the 5-minute windows whose average delay is anomalously high for the route."""
    return route_window_anomalies(Recording(spark, recording_dir).trip_updates())


def run_route_delay_correlation(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report the delay correlation between routes that share a stop."""
    return route_delay_correlation(Recording(spark, recording_dir).trip_updates())
