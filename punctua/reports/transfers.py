"""Reports on transfer wait times between routes at shared stops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua.functions.clock import window_floor
from punctua.functions.ids import has_non_empty_ids
from punctua.operators.joins import tiled_join
from punctua.operators.quantiles import percentile, with_cumulative_counts
from punctua.reports.fleet import stop_dwell_visits
from punctua.sources.recording import Recording
from punctua.sources.workspace import materialized

# Longest transfer wait that still counts as a connection.
MAX_WAIT_SEC = 1800

_TRANSFER_KEY = ["stop_id", "from_route_id", "to_route_id"]


def transfer_waits(
    vehicle_positions: DataFrame, max_wait_sec: int = MAX_WAIT_SEC
) -> DataFrame:
    """Compute connection counts and wait times per stop and ordered pair of routes.

    Time is split into buckets of ``max_wait_sec``. A route's departures from a stop in one bucket,
    plus its first departure in the next, are collected into one row. Each arrival therefore joins
    to each other route once, regardless of that route's frequency, and a busy stop is spread
    across its buckets to limit skew.
    """
    visits = stop_dwell_visits(vehicle_positions).filter(has_non_empty_ids("route_id"))
    visits = materialized(visits.select("stop_id", "route_id", "arrived", "departed"))
    from_route, to_route = (F.col("route_id").alias(name) for name in _TRANSFER_KEY[1:])

    arrivals = visits.groupBy("arrived", "stop_id", from_route).count()
    bucket = window_floor("departed", max_wait_sec)
    departures = (
        visits.withColumn("stretch", F.explode(F.array(bucket, bucket - max_wait_sec)))
        .groupBy("stretch", "stop_id", to_route)
        .agg(
            F.collect_set(F.when(F.col("stretch") == bucket, F.col("departed"))).alias(
                "within"
            ),
            F.min(F.when(F.col("stretch") < bucket, F.col("departed"))).alias("after"),
        )
    )
    next_departures = F.filter("within", lambda departed: departed >= F.col("arrived"))
    wait_sec = F.coalesce(F.array_min(next_departures), "after") - F.col("arrived")
    n = F.col("n")
    bucketed_arrivals = arrivals.withColumn(
        "stretch", window_floor("arrived", max_wait_sec)
    )
    histogram = (
        tiled_join(bucketed_arrivals, departures, ["stretch", "stop_id"])
        .filter(
            (F.col("from_route_id") != F.col("to_route_id"))
            & (wait_sec <= max_wait_sec)
        )
        .groupBy(*_TRANSFER_KEY, wait_sec.alias("wait_sec"))
        .agg(F.sum("count").alias("n"))
    )
    wait_stats = (
        with_cumulative_counts(histogram, _TRANSFER_KEY, "wait_sec")
        .groupBy(*_TRANSFER_KEY)
        .agg(
            F.sum(n).alias("n_connections"),
            (F.sum(F.col("wait_sec") * n) / F.sum(n)).alias("avg_wait_sec"),
            percentile("wait_sec", 90).alias("p90_wait_sec"),
        )
    )
    arrival_counts = visits.groupBy("stop_id", from_route).agg(
        F.count("*").alias("n_arrivals")
    )
    return wait_stats.join(arrival_counts, _TRANSFER_KEY[:2]).select(
        *_TRANSFER_KEY,
        "n_arrivals",
        "n_connections",
        (F.col("n_connections") / F.col("n_arrivals")).alias("connection_share"),
        "avg_wait_sec",
        "p90_wait_sec",
    )


def run_transfer_waits(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report observed transfer wait times and the share of arrivals that have a connection."""
    return transfer_waits(Recording(spark, recording_dir).vehicle_positions())
