"""Incremental intraday updates to the silver and gold tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctua.defaults import WATERMARK_SEC
from punctua.functions.clock import service_date
from punctua.operators.cleaning import (
    PREDICTION_KEY,
    PREDICTION_ORDER,
    as_silver,
    filter_complete_predictions,
)
from punctua.operators.ordered import first_per_key_range_partitioned
from punctua.plans.gold import build_gold
from punctua.plans.layers import Layers
from punctua.sources.partitioned_table import DayTable
from punctua.sources.recording import Recording
from punctua.sources.workspace import cached, new_scratch_path
from punctua.streaming.memory import MicroBatch, Watermark, start_stateful_batches
from punctua.streaming.runner import Schedule, start_foreach_batch


def start_silver_append(
    trip_updates: DataFrame,
    silver: DayTable,
    schedule: Schedule,
    watermark_sec: int = WATERMARK_SEC,
) -> StreamingQuery:
    """Deduplicate complete predictions, appending the first occurrence to silver on arrival.

    Keys older than the watermark are evicted from state, and rows that arrive older than it are
    dropped. Rows with a null timestamp are never treated as late.
    """
    predictions = filter_complete_predictions(trip_updates).select(
        *PREDICTION_KEY, *PREDICTION_ORDER
    )
    key_cols = list(PREDICTION_KEY)
    event_time = F.col("feed_timestamp")

    def filter_within_watermark(df: DataFrame, watermark: Watermark) -> DataFrame:
        return df.filter(watermark.admits(event_time) | event_time.isNull())

    def append_batch(batch: MicroBatch) -> None:
        seen_keys = batch.remembered
        watermark = Watermark.of(seen_keys, watermark_sec, event_time)
        on_time_df = filter_within_watermark(batch.rows, watermark)
        join_condition = [
            on_time_df[name].eqNullSafe(seen_keys[name]) for name in key_cols
        ]
        with cached(on_time_df.join(seen_keys, join_condition, "left_anti")) as new_df:
            deduped_df = first_per_key_range_partitioned(
                new_df, key_cols, PREDICTION_ORDER
            )
            observation = Observation()
            deduped_df = deduped_df.observe(
                observation, F.max(event_time).alias("newest")
            )
            all_keys = seen_keys.unionByName(new_df.select(*key_cols))
            if silver.append(_to_dated_silver(deduped_df), batch.name):
                watermark = watermark.advanced(observation.get["newest"], watermark_sec)
            else:
                # A replayed batch skips the write, so the observation has no metrics.
                watermark = Watermark.of(all_keys, watermark_sec, event_time)
            batch.remember(filter_within_watermark(all_keys, watermark).distinct())

    return start_stateful_batches(
        predictions, predictions.select(*key_cols).schema, append_batch, schedule
    )


def start_daily_metrics(
    trip_updates: DataFrame, silver: DayTable, gold: DayTable, schedule: Schedule
) -> StreamingQuery:
    """Merge incoming rows into silver and rebuild the affected gold partitions.

    Late data is always accepted, and a new duplicate may replace an existing row. The silver table
    acts as the state: keeping the first row per key by ``PREDICTION_ORDER`` gives the same result
    regardless of batch boundaries or replays. Only the affected silver slots are rewritten.
    """

    def union_and_deduplicate(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        key_cols = ["event_time", "trip_id", "stop_id"]
        return first_per_key_range_partitioned(
            existing_df.unionByName(new_df), key_cols, PREDICTION_ORDER
        )

    def process_batch(batch_df: DataFrame) -> None:
        days = silver.merge(
            _to_dated_silver(filter_complete_predictions(batch_df)),
            union_and_deduplicate,
            even=True,
        )
        if days:
            build_gold(silver, gold, days)

    return start_foreach_batch(trip_updates, process_batch, schedule)


def _to_dated_silver(predictions: DataFrame) -> DataFrame:
    return as_silver(predictions.withColumn("service_date", service_date()))


def run_stream_silver_append(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Stream recorded predictions through cleaning and deduplication, appending them to silver."""
    silver = Layers.in_scratch(spark).silver
    trip_updates = Recording(spark, recording_dir).stream("trip_updates")
    schedule = Schedule.once(new_scratch_path(spark, "checkpoint"))
    start_silver_append(trip_updates, silver, schedule).awaitTermination()
    return silver.read()


def run_stream_daily_metrics(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Compute daily route metrics from a stream. The final result matches the nightly batch job."""
    layers = Layers.in_scratch(spark)
    trip_updates = Recording(spark, recording_dir).stream("trip_updates")
    schedule = Schedule.once(new_scratch_path(spark, "checkpoint"))
    start_daily_metrics(
        trip_updates, layers.silver, layers.gold, schedule
    ).awaitTermination()
    return layers.gold.read()
