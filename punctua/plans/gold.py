"""Silver-to-gold aggregation and backfills of both layers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua.functions.clock import local_date, service_date
from punctua.operators.cleaning import as_silver, clean_predictions
from punctua.operators.days import (
    days_to_replace,
    distinct_days,
    filter_by_service_dates,
)
from punctua.operators.metrics import route_daily_metrics
from punctua.plans.layers import Layers
from punctua.session import tuned_for_counting
from punctua.sources.partitioned_table import DayTable
from punctua.sources.recording import Recording


def build_gold(
    silver: DayTable, gold: DayTable, days: Sequence[date] | None = None
) -> None:
    """Overwrite the gold partitions for ``days`` (default: all days with silver rows)."""
    with tuned_for_counting(silver.spark):
        gold.replace(route_daily_metrics(silver.read(days)), days)


def rebuild_days(
    trip_updates: DataFrame,
    silver: DayTable,
    gold: DayTable,
    days: Sequence[date] | None = None,
) -> None:
    """Backfill the silver and gold partitions for ``days`` from landed predictions in one pass.

    The backfill is idempotent: it never appends, leaves other partitions untouched, and clears a
    listed partition that no longer yields rows. If ``days`` is omitted, every day with landed rows
    is rebuilt.
    """
    # Rows of a trip are similar, so clustering them improves compression in silver and in shuffles.
    cleaned = as_silver(
        clean_predictions(
            filter_by_service_dates(trip_updates, days), together="trip_id"
        )
    )
    replaced_days = silver.replace(
        cleaned, days_to_replace(silver, days, trip_updates), even=True
    )
    build_gold(silver, gold, replaced_days)


def run_route_daily_metrics(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Compute each route's daily mean, max and p90 delay, late share, and trip and row counts."""
    layers = Layers.in_scratch(spark)
    rebuild_days(
        Recording(spark, recording_dir).trip_updates(), layers.silver, layers.gold
    )
    return layers.gold.read()


def run_idempotent_backfill(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Build each day from rows landed by midnight, then backfill days requested more than once."""
    recording = Recording(spark, recording_dir)
    layers = Layers.in_scratch(spark)
    trip_updates = recording.trip_updates()
    landed_by_midnight = trip_updates.filter(local_date("landed_at") <= service_date())
    rebuild_days(landed_by_midnight, layers.silver, layers.gold)

    rerun_dates = (
        recording.run_requests().groupBy("run_date").count().filter(F.col("count") > 1)
    )
    days = distinct_days(rerun_dates, "run_date")
    rebuild_days(trip_updates, layers.silver, layers.gold, days)

    gold = layers.gold.read()
    is_backfilled = F.col("service_date").isin(days).alias("backfilled")
    return gold.select(*gold.columns[:2], is_backfilled, *gold.columns[2:])
