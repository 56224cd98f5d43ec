"""Reports on delay propagation within and between trips, and on prediction accuracy.

Window functions are partitioned by call (a trip's visit to a stop) or by trip, per service date.
After cleaning, a call has at most one row per second and a trip has at most one call per stop, so
partition sizes are bounded regardless of the raw row count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctua.functions.clock import count_snapshots, window_floor
from punctua.functions.delays import is_late
from punctua.functions.ids import has_non_empty_ids
from punctua.functions.ordering import nulls_last
from punctua.operators.calls import (
    CALL_KEY,
    CALL_ORDER,
    TRIP_KEY,
    call_candidates,
    get_non_final_predictions,
    get_call_predictions,
    sequenced_calls,
)
from punctua.operators.cleaning import PREDICTION_ORDER
from punctua.operators.ordered import repartition_by_key, with_running_totals
from punctua.sources.recording import Recording

LEAD_BUCKET_SEC = 300
MAX_LEAD_SEC = 1800


def final_stop_delays(trip_updates: DataFrame) -> DataFrame:
    """Return one row per call with its first and final predictions.

    No prior deduplication is needed: the minimum row in the first and last snapshots is the one
    that cleaning would keep, and cleaning yields one row per snapshot. This takes a single shuffle,
    and partial aggregation emits one row per call from each task.
    """
    feed_timestamp = F.col("feed_timestamp")
    first = F.min(F.struct(feed_timestamp, *nulls_last("stop_sequence"), "delay_sec"))
    last = F.min(
        F.struct(
            F.bitwise_not(feed_timestamp).alias("age"), *nulls_last(*PREDICTION_ORDER)
        )
    )
    return (
        call_candidates(trip_updates)
        .groupBy(*CALL_KEY)
        .agg(
            *(
                last[name].alias(name)
                for name in ("route_id", "vehicle_id", "stop_sequence")
            ),
            F.min(feed_timestamp).alias("first_seen"),
            F.max(feed_timestamp).alias("last_seen"),
            first["delay_sec"].alias("first_delay_sec"),
            last["delay_sec"].alias("final_delay_sec"),
            count_snapshots().alias("n_predictions"),
        )
        .selectExpr("service_date", "* EXCEPT (service_date)")
    )


def trip_delay_summary(trip_updates: DataFrame) -> DataFrame:
    """Summarize each trip's start, end and maximum delay, and its first late stop.

    The grouping matches the existing sort order of the calls, which avoids a second sort.
    """
    call = F.struct(*CALL_ORDER, "delay_sec", "route_id")
    first, last = F.min(call), F.max(call)
    return (
        sequenced_calls(trip_updates, through="route_id")
        .groupBy(*TRIP_KEY)
        .agg(
            first["route_id"].alias("route_id"),
            F.count("*").alias("n_calls"),
            first["stop_id"].alias("first_stop_id"),
            first["delay_sec"].alias("start_delay_sec"),
            last["stop_id"].alias("last_stop_id"),
            last["delay_sec"].alias("end_delay_sec"),
            F.max("delay_sec").alias("max_delay_sec"),
            F.min(F.when(is_late(), call))["stop_id"].alias("first_late_stop_id"),
        )
        .selectExpr("service_date", "* EXCEPT (service_date)")
    )


def segment_delay_gain(trip_updates: DataFrame) -> DataFrame:
    """Aggregate delay gained between consecutive stops per route (negative if recovered)."""
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy(*CALL_ORDER)
    segments = repartition_by_key(
        sequenced_calls(trip_updates, through="route_id"), TRIP_KEY
    ).select(
        "route_id",
        F.col("stop_id").alias("from_stop_id"),
        F.lead("stop_id").over(trip_window).alias("to_stop_id"),
        (F.lead("delay_sec").over(trip_window).cast("long") - F.col("delay_sec")).alias(
            "gain"
        ),
    )
    return (
        segments.filter(F.isnotnull("to_stop_id"))
        .groupBy("route_id", "from_stop_id", "to_stop_id")
        .agg(
            F.count("*").alias("n_passages"),
            F.sum("gain").alias("total_gain_sec"),
            F.avg("gain").alias("avg_gain_sec"),
            F.max("gain").alias("max_gain_sec"),
        )
    )


def prediction_accuracy_by_horizon(trip_updates: DataFrame) -> DataFrame:
    """Compute prediction error against each call's final prediction, by route and lead time."""
    lead_bucket = window_floor(
        F.col("final_timestamp") - F.col("feed_timestamp"), LEAD_BUCKET_SEC
    )
    lead_from = (
        F.least(lead_bucket, F.lit(MAX_LEAD_SEC)).cast("int").alias("lead_from_sec")
    )
    error = F.col("delay_sec").cast("double") - F.col("final_delay_sec")
    return (
        get_non_final_predictions(
            get_call_predictions(trip_updates, through="route_id")
        )
        .groupBy("route_id", lead_from)
        .agg(
            F.count("*").alias("n_predictions"),
            F.avg(error).alias("bias_sec"),
            F.avg(F.abs(error)).alias("mae_sec"),
            F.sqrt(F.avg(error * error)).alias("rmse_sec"),
        )
    )


def knock_on_delay(trip_updates: DataFrame) -> DataFrame:
    """Return the delay carried over between consecutive trips of the same vehicle and day."""
    call = F.struct(*CALL_ORDER, "delay_sec", "vehicle_id", "feed_timestamp")
    first, last = F.min(call), F.max(call)
    trips = (
        sequenced_calls(trip_updates)
        .groupBy(*TRIP_KEY)
        .agg(
            last["vehicle_id"].alias("vehicle_id"),
            last["feed_timestamp"].alias("ended"),
            first["delay_sec"].alias("start_delay_sec"),
            last["delay_sec"].alias("end_delay_sec"),
        )
        .filter(has_non_empty_ids("vehicle_id"))
    )
    # The running maximum over earlier trips gives the previous trip. A plain lag would cause skew
    # by putting all trips with a placeholder vehicle ID into one task.
    order_cols = ["ended", "trip_id"]
    max_exprs = {"trip": F.struct(*order_cols, "end_delay_sec")}
    previous_trip = F.col("trip_before")
    return (
        with_running_totals(
            trips, ["vehicle_id", "service_date"], order_cols, maxima=max_exprs
        )
        .filter(previous_trip.isNotNull())
        .select(
            "service_date",
            "trip_id",
            "vehicle_id",
            previous_trip["trip_id"].alias("previous_trip_id"),
            previous_trip["end_delay_sec"].alias("previous_end_delay_sec"),
            "start_delay_sec",
            (
                is_late(previous_trip["end_delay_sec"]) & is_late("start_delay_sec")
            ).alias("knocked_on"),
        )
    )


def run_final_stop_delays(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report the first and final predicted delay for each trip and stop."""
    return final_stop_delays(Recording(spark, recording_dir).trip_updates())


def run_trip_delay_summary(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report each trip's start, end and maximum delay, and its first late stop."""
    return trip_delay_summary(Recording(spark, recording_dir).trip_updates())


def run_segment_delay_gain(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report the delay gained or recovered between consecutive stops on each route."""
    return segment_delay_gain(Recording(spark, recording_dir).trip_updates())


def run_prediction_accuracy_by_horizon(
    spark: SparkSession, recording_dir: str
) -> DataFrame:
    """Report prediction error against the final prediction, by route and lead time."""
    return prediction_accuracy_by_horizon(
        Recording(spark, recording_dir).trip_updates()
    )


def run_knock_on_delay(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report how a vehicle's delay at the end of one trip carries into its next trip."""
    return knock_on_delay(Recording(spark, recording_dir).trip_updates())
