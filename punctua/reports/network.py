"""Reports on network topology, inferred from the feeds because no timetable is available."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctua.functions.clock import service_date
from punctua.functions.ids import has_non_empty_ids
from punctua.operators.calls import CALL_ORDER, TRIP_KEY
from punctua.operators.components import connected_components
from punctua.operators.halts import segment_times, trip_halts, trip_runs
from punctua.operators.ordered import with_running_totals
from punctua.operators.pagerank import pagerank
from punctua.operators.paths import shortest_paths
from punctua.sources.recording import Recording
from punctua.sources.workspace import materialized


def route_stop_patterns(trip_updates: DataFrame) -> DataFrame:
    """Return the stop sequences of each route and direction, ranked by descending trip count."""
    route_keys = ["route_id", "direction_id"]
    valid_updates = trip_updates.filter(
        has_non_empty_ids("route_id") & F.isnotnull("direction_id")
    )
    patterns = (
        _distinct_trip_stops(valid_updates, *route_keys)
        .groupBy(*TRIP_KEY, *route_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(*CALL_ORDER)))["stop_id"].alias(
                "stop_ids"
            )
        )
        .groupBy(*route_keys, "stop_ids")
        .agg(
            F.count("*").alias("n_trips"),
            F.min(F.struct("service_date", "trip_id")).alias("first_trip"),
        )
    )
    sums = {"patterns": F.lit(1), "trips": F.col("n_trips")}
    ranked = with_running_totals(
        patterns, route_keys, [F.desc("n_trips"), "first_trip"], sums=sums
    )
    return ranked.select(
        *route_keys,
        (F.col("patterns_before") + 1).alias("pattern_no"),
        "stop_ids",
        "n_trips",
        (F.col("n_trips") / F.col("trips_total")).alias("trip_share"),
    )


def stop_network_components(trip_updates: DataFrame) -> DataFrame:
    """Assign each stop to its connected component in the service network.

    Linking every stop of a trip to the trip's minimum stop ID yields the same components as linking
    all pairs, with only one edge per stop.
    """
    valid_updates = trip_updates.filter(has_non_empty_ids("trip_id", "stop_id"))
    trip_stops = materialized(
        valid_updates.select("trip_id", F.col("stop_id").alias("a")).distinct()
    )
    min_stops = trip_stops.groupBy("trip_id").agg(F.min("a").alias("b"))
    edges = trip_stops.join(min_stops, "trip_id").select("a", "b").distinct()
    nodes = trip_stops.select(F.col("a").alias("node")).distinct()
    return connected_components(nodes, edges).withColumnRenamed("node", "stop_id")


def stop_centrality(trip_updates: DataFrame) -> DataFrame:
    """Compute each stop's PageRank and in-degree on the stop graph, weighted by trip traversals."""
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy(*CALL_ORDER)
    next_stop = F.lead("stop_id").over(trip_window)
    edges = materialized(
        _distinct_trip_stops(trip_updates)
        .select(F.col("stop_id").alias("source"), next_stop.alias("target"))
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    in_degree = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    scores = pagerank(edges).join(in_degree, "node", "left").fillna(0, "in_weight")
    return scores.withColumnRenamed("node", "stop_id")


def hub_travel_times(vehicle_positions: DataFrame) -> DataFrame:
    """Compute shortest paths from the stop with the most halts, weighted by median running time."""
    halts = materialized(trip_halts(vehicle_positions))
    hub_rows = (
        halts.groupBy("stop_id").count().orderBy(F.desc("count"), "stop_id").head(1)
    )
    hub_stop_id = F.lit(hub_rows[0].stop_id if hub_rows else None).cast("string")
    edges = segment_times(trip_runs(halts)).select(
        F.col("from_stop_id").alias("source"),
        F.col("to_stop_id").alias("target"),
        F.col("median_run_sec").alias("weight"),
    )
    origins = halts.sparkSession.range(0, len(hub_rows), 1, 1).select(
        hub_stop_id.alias("node")
    )
    return shortest_paths(edges, origins).select(
        F.col("node").alias("stop_id"),
        hub_stop_id.alias("origin_stop_id"),
        F.col("cost").alias("travel_sec"),
        F.col("hops").alias("n_links"),
    )


def _distinct_trip_stops(trip_updates: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct sequence numbers and stops per day and trip, including rows with no delay."""
    return (
        trip_updates.filter(
            has_non_empty_ids("trip_id", "stop_id") & F.isnotnull("stop_sequence")
        )
        .select(
            service_date().alias("service_date"), "trip_id", *CALL_ORDER, *extra_cols
        )
        .distinct()
    )


def run_route_stop_patterns(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report each route's stop sequences and their variants."""
    return route_stop_patterns(Recording(spark, recording_dir).trip_updates())


def run_stop_network_components(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report the connected components of the stop network."""
    return stop_network_components(Recording(spark, recording_dir).trip_updates())


def run_stop_centrality(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report each stop's PageRank centrality in the service network."""
    return stop_centrality(Recording(spark, recording_dir).trip_updates())


def run_hub_travel_times(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report the shortest in-vehicle travel time from the busiest stop to every reachable stop."""
    return hub_travel_times(Recording(spark, recording_dir).vehicle_positions())
