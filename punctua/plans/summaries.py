"""Compact daily sketches that support weekly and monthly rollups without rescanning silver.

Daily percentiles and distinct counts cannot be averaged or summed, but sketches are mergeable.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua import schemas
from punctua.functions.clock import week_start
from punctua.operators.cleaning import clean_predictions
from punctua.operators.days import filter_by_service_dates
from punctua.sources.partitioned_table import DayTable
from punctua.sources.recording import Recording
from punctua.sources.workspace import new_scratch_path

# About 0.4% rank error, using up to roughly 20 KB per day and route.
QUANTILE_SKETCH_K = 800
# About 0.6% standard error, using at most 32 KB per day and ID column.
DISTINCT_SKETCH_LG_K = 15

PERCENTILES = (50, 90, 99)
DISTINCT_ID_COLUMNS = {"trips": "trip_id", "vehicles": "vehicle_id", "stops": "stop_id"}

DELAY_SKETCHES_SCHEMA = schemas.build_schema(
    service_date=schemas.DATE,
    route_id=schemas.STRING,
    n_predictions=schemas.LONG,
    delays=schemas.BINARY,
)
ID_SKETCHES_SCHEMA = schemas.build_schema(
    service_date=schemas.DATE,
    n_predictions=schemas.LONG,
    **dict.fromkeys(DISTINCT_ID_COLUMNS, schemas.BINARY),
)


def build_daily_delay_sketches(silver: DataFrame) -> DataFrame:
    """Compute the row count and a KLL sketch of delays per day and route."""
    sketch = F.kll_sketch_agg_bigint(F.col("delay_sec").cast("long"), QUANTILE_SKETCH_K)
    return silver.groupBy("route_id", "service_date").agg(
        F.count("*").alias("n_predictions"), sketch.alias("delays")
    )


def estimate_weekly_delay_quantiles(sketches: DataFrame) -> DataFrame:
    """Return the exact row count and approximate delay percentiles per week and route."""
    weekly_sketches = sketches.groupBy(
        week_start("service_date").alias("week_start"), "route_id"
    ).agg(
        F.sum("n_predictions").alias("n_predictions"),
        F.kll_merge_agg_bigint("delays", QUANTILE_SKETCH_K).alias("delays"),
    )
    estimates = {
        f"p{percentile}_delay_sec": F.kll_sketch_get_quantile_bigint(
            "delays", F.lit(percentile / 100)
        )
        for percentile in PERCENTILES
    }
    return weekly_sketches.withColumns(
        {name: e.cast("int") for name, e in estimates.items()}
    ).drop("delays")


def build_daily_id_sketches(silver: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of trip, vehicle and stop IDs per day."""

    def build_hll_sketch(column: str) -> Column:
        # Add a prefix because the sketch ignores empty strings, and an empty ID must be counted.
        return F.hll_sketch_agg(F.concat(F.lit("#"), column), DISTINCT_SKETCH_LG_K)

    return silver.groupBy("service_date").agg(
        F.count("*").alias("n_predictions"),
        *(
            build_hll_sketch(column).alias(name)
            for name, column in DISTINCT_ID_COLUMNS.items()
        ),
    )


def estimate_distinct_ids_by_period(sketches: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct ID counts per day, week and month."""
    day = F.col("service_date")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "month": F.trunc(day, "month"),
    }
    periods = [
        F.struct(F.lit(period).alias("period"), start.alias("period_start"))
        for period, start in period_starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("period", "period_start")
        .agg(
            F.sum("n_predictions").alias("n_predictions"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(n)).alias(f"approx_{n}")
                for n in DISTINCT_ID_COLUMNS
            ),
        )
    )


def delay_sketch_table(spark: SparkSession, root: str) -> DayTable:
    """Return the table holding one delay sketch per day and route."""
    return DayTable(spark, root, DELAY_SKETCHES_SCHEMA)


def id_sketch_table(spark: SparkSession, root: str) -> DayTable:
    """Return the table holding one sketch per day and ID column."""
    return DayTable(spark, root, ID_SKETCHES_SCHEMA)


def build_delay_sketches(
    trip_updates: DataFrame, table: DayTable, days: Sequence[date] | None = None
) -> None:
    """Overwrite the delay sketches for ``days`` (default: all days with cleaned predictions)."""
    cleaned = clean_predictions(
        filter_by_service_dates(trip_updates, days), through="route_id"
    )
    table.replace(build_daily_delay_sketches(cleaned), days)


def build_id_sketches(
    trip_updates: DataFrame, table: DayTable, days: Sequence[date] | None = None
) -> None:
    """Overwrite the ID sketches for ``days`` (default: all days with cleaned predictions)."""
    table.replace(
        build_daily_id_sketches(
            clean_predictions(filter_by_service_dates(trip_updates, days))
        ),
        days,
    )


def run_weekly_delay_quantiles(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Estimate weekly delay percentiles per route using only the stored daily sketches."""
    table = delay_sketch_table(spark, new_scratch_path(spark, "sketches"))
    build_delay_sketches(Recording(spark, recording_dir).trip_updates(), table)
    return estimate_weekly_delay_quantiles(table.read())


def run_distinct_trips_by_period(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Estimate distinct trips, vehicles and stops per day, week and month from daily sketches."""
    table = id_sketch_table(spark, new_scratch_path(spark, "sketches"))
    build_id_sketches(Recording(spark, recording_dir).trip_updates(), table)
    return estimate_distinct_ids_by_period(table.read())
