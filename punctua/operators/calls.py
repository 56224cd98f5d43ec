"""Operators for calls. A call is one trip's stop on one service date, however often predicted.

The feed repeats a prediction until the vehicle has passed, so the latest prediction is the best
proxy for the observed delay.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctua.functions.clock import service_date
from punctua.functions.ids import has_non_empty_ids
from punctua.operators import cleaning
from punctua.operators.ordered import first_per_key_range_partitioned, task_count
from punctua.session import tuned_for_counting
from punctua.sources.workspace import materialized

TRIP_KEY = ("trip_id", "service_date")
CALL_KEY = (*TRIP_KEY, "stop_id")
CALL_ORDER = ("stop_sequence", "stop_id")

_INT_MAX = 2**31 - 1


def call_candidates(trip_updates: DataFrame) -> DataFrame:
    """Return complete predictions with non-empty trip and stop IDs, adding ``service_date``.

    The result is not deduplicated.
    """
    with_ids = trip_updates.filter(has_non_empty_ids("trip_id", "stop_id"))
    return cleaning.filter_complete_predictions(with_ids).withColumn(
        "service_date", service_date()
    )


def get_call_predictions(
    trip_updates: DataFrame, through: str = "vehicle_id", *, by_call: bool = False
) -> DataFrame:
    """Return the clean predictions that have non-empty trip and stop IDs."""
    with_ids = trip_updates.filter(has_non_empty_ids("trip_id", "stop_id"))
    return cleaning.clean_predictions(with_ids, through, by_call=by_call)


def get_non_final_predictions(predictions: DataFrame) -> DataFrame:
    """Add ``final_timestamp`` and ``final_delay_sec``, then drop each call's final prediction."""
    newest_first = Window.partitionBy(*CALL_KEY).orderBy(F.desc("feed_timestamp"))
    running_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return predictions.withColumns(
        {
            "final_timestamp": F.first("feed_timestamp").over(running_window),
            "final_delay_sec": F.first("delay_sec").over(running_window),
        }
    ).filter(F.col("feed_timestamp") < F.col("final_timestamp"))


def final_calls(trip_updates: DataFrame, through: str = "vehicle_id") -> DataFrame:
    """Return the latest clean prediction for each call.

    A single ordering both selects the latest snapshot and deduplicates it. Only the few rows per
    call that could rank first are buffered, sorted or shuffled. They are pre-aggregated and
    materialized eagerly, in tasks of bounded size. The result is range-partitioned and sorted by
    ``CALL_KEY`` within each partition.
    """
    spark = trip_updates.sparkSession
    order_cols = cleaning.sort_key_prefix(cleaning.PREDICTION_ORDER, through)
    candidates = call_candidates(trip_updates).select(
        *CALL_KEY, "feed_timestamp", *order_cols
    )
    with tuned_for_counting(spark, task_count(spark, trip_updates.count())):
        latest = materialized(_preaggregate_latest_predictions(candidates))
    return first_per_key_range_partitioned(
        latest, CALL_KEY, [F.desc("feed_timestamp"), *order_cols]
    )


def sequenced_calls(trip_updates: DataFrame, through: str = "vehicle_id") -> DataFrame:
    """Return the final calls that have a ``stop_sequence`` and can be ordered within their trip."""
    return final_calls(trip_updates, through).filter(F.isnotnull("stop_sequence"))


def _preaggregate_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Keep the latest of rows that differ only in time and delay, breaking ties by lowest delay.

    Spark uses hash aggregation for numbers but falls back to sort aggregation for structs. To avoid
    the sort, the timestamp's low 31 bits and the 32-bit delay are packed into one long, and the
    timestamp's high bits are added to the grouping key.
    """
    timestamp = F.col("feed_timestamp").cast("long")
    packed = F.col("_packed")
    group_cols = predictions.drop("feed_timestamp", "delay_sec").columns
    low_bits = F.zeroifnull(timestamp).bitwiseAND(_INT_MAX)
    sort_key = F.shiftleft(low_bits, 32) + (_INT_MAX - F.col("delay_sec").cast("long"))
    latest = predictions.groupBy(
        *group_cols, timestamp.bitwiseAND(~_INT_MAX).alias("_high")
    ).agg(F.max(sort_key).alias("_packed"))
    return latest.select(
        *group_cols,
        (F.col("_high") + F.shiftright(packed, 32)).alias("feed_timestamp"),
        (_INT_MAX - packed.bitwiseAND(2**32 - 1)).cast("int").alias("delay_sec"),
    ).select(*predictions.columns)
