"""Derive stop locations and stop-to-stop run times from observed vehicle positions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctua.defaults import STOPPED_AT
from punctua.functions.clock import service_date
from punctua.functions.geo import has_valid_position
from punctua.functions.ids import has_non_empty_ids
from punctua.operators.calls import TRIP_KEY
from punctua.operators.ordered import with_running_totals
from punctua.operators.quantiles import percentile, with_cumulative_counts

# Longer intervals between two halts are treated as feed gaps or layovers rather than runs.
MAX_RUN_SEC = 1800

SEGMENT_KEY = ("from_stop_id", "to_stop_id")


def stopped_reports(vehicle_positions: DataFrame) -> DataFrame:
    """Keep the reports of vehicles stopped at a known stop."""
    return vehicle_positions.filter(
        (F.col("current_status") == STOPPED_AT) & has_non_empty_ids("stop_id")
    )


def trip_halts(vehicle_positions: DataFrame) -> DataFrame:
    """Return the first (``arrived``) and last (``left``) stopped time per day, trip and stop."""
    return (
        stopped_reports(vehicle_positions)
        .filter(has_non_empty_ids("trip_id"))
        .groupBy(service_date().alias("service_date"), "trip_id", "stop_id")
        .agg(
            F.min("feed_timestamp").alias("arrived"),
            F.max("feed_timestamp").alias("left"),
        )
    )


def trip_runs(halts: DataFrame, max_run_sec: int = MAX_RUN_SEC) -> DataFrame:
    """Compute the departure-to-arrival run time for each pair of consecutive halts in a trip."""
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("arrived", "stop_id")
    return halts.select(
        F.col("stop_id").alias("from_stop_id"),
        F.lead("stop_id").over(trip_window).alias("to_stop_id"),
        (F.lead("arrived").over(trip_window) - F.col("left")).alias("run_sec"),
    ).filter(F.col("run_sec").between(1, max_run_sec))


def segment_times(runs: DataFrame) -> DataFrame:
    """Compute the run count and the mean, exact median and p90 run time per ordered stop pair."""
    histogram = runs.groupBy(*SEGMENT_KEY, "run_sec").agg(F.count("*").alias("n"))
    return (
        with_cumulative_counts(histogram, SEGMENT_KEY, "run_sec")
        .groupBy(*SEGMENT_KEY)
        .agg(
            F.sum("n").alias("n_runs"),
            (F.sum(F.col("run_sec") * F.col("n")) / F.sum("n")).alias("avg_run_sec"),
            percentile("run_sec", 50).alias("median_run_sec"),
            percentile("run_sec", 90).alias("p90_run_sec"),
        )
    )


def stop_locations(vehicle_positions: DataFrame) -> DataFrame:
    """Estimate each stop's ``latitude`` and ``longitude`` as the lower medians of stopped reports.

    Medians are robust to outliers that are kilometres off. They are computed exactly, and a stop
    with many distinct coordinates is split across several tasks.
    """
    axes = ["latitude", "longitude"]
    histogram = (
        stopped_reports(vehicle_positions)
        .filter(has_valid_position())
        .unpivot("stop_id", axes, "axis", "degrees")
        .groupBy("stop_id", "axis", "degrees")
        .agg(F.count("*").alias("n"))
    )
    return (
        with_running_totals(
            histogram, ["stop_id", "axis"], ["degrees"], sums={"n": F.col("n")}
        )
        .groupBy("stop_id")
        .pivot("axis", axes)
        .agg(percentile("degrees", 50))
    )
