"""Geospatial reports: stops within walking distance and delay hotspots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua.functions.delays import delay_measures
from punctua.operators.cleaning import filter_usable_predictions
from punctua.operators.components import connected_components
from punctua.operators.halts import stop_locations
from punctua.operators.spatial import find_links_within_radius, find_pairs_within_radius
from punctua.sources.recording import Recording
from punctua.sources.workspace import checkpoint_df, materialized

WALKING_DISTANCE_M = 400
HOTSPOT_REACH_M = 600


def nearby_stop_pairs(
    vehicle_positions: DataFrame, radius_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Return all pairs of stops at most ``radius_m`` apart, with their coordinates."""
    stops = materialized(
        stop_locations(vehicle_positions).withColumnRenamed("stop_id", "stop")
    )
    return find_pairs_within_radius(stops, "stop", radius_m).select(
        "stop_a",
        "stop_b",
        "latitude_a",
        "longitude_a",
        "latitude_b",
        "longitude_b",
        "distance_m",
    )


def delay_hotspot_regions(
    trip_updates: DataFrame,
    vehicle_positions: DataFrame,
    radius_m: float = HOTSPOT_REACH_M,
) -> DataFrame:
    """Cluster stops whose late share exceeds the network's into connected components by radius."""
    stop_metrics = checkpoint_df(
        filter_usable_predictions(trip_updates)
        .groupBy("stop_id")
        .agg(*delay_measures("pct_late", "n_late", "n_predictions"))
    )
    network_pct_late = stop_metrics.agg(
        F.sum("n_late") / F.sum("n_predictions")
    ).first()[0]
    late_stops = materialized(
        stop_metrics.filter(F.col("pct_late") > F.lit(network_pct_late))
        .join(stop_locations(vehicle_positions), "stop_id")
        .select(F.col("stop_id").alias("node"), "pct_late", "latitude", "longitude")
    )
    regions = connected_components(
        late_stops.select("node", "pct_late"),
        find_links_within_radius(late_stops, radius_m),
    )
    return regions.toDF("stop_id", "pct_late", "region_id", "region_size")


def run_nearby_stop_pairs(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report stop pairs within walking distance, using locations inferred from vehicle halts."""
    return nearby_stop_pairs(Recording(spark, recording_dir).vehicle_positions())


def run_delay_hotspot_regions(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report geographic clusters of neighbouring stops where service is often late."""
    recording = Recording(spark, recording_dir)
    return delay_hotspot_regions(
        recording.trip_updates(), recording.vehicle_positions()
    )
