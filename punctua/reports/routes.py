"""Reports on route performance: rollups, hourly profiles, rankings and trends."""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctua.functions.clock import is_weekend, local_hour
from punctua.functions.delays import delay_measures, is_late
from punctua.operators.calls import final_calls
from punctua.operators.cleaning import clean_predictions
from punctua.operators.ordered import task_count, top_n_per_key
from punctua.sources.recording import Recording
from punctua.sources.workspace import checkpoint_df

# Additive measures, which can be re-aggregated across groups, unlike means and ratios.
_TOTAL_COLUMNS = ("n_predictions", "total_delay_sec", "n_late")


def network_delay_rollup(trip_updates: DataFrame) -> DataFrame:
    """Roll up delay measures by direction, route, day and overall; ``level`` names the grain.

    Rows are pre-aggregated per trip, and each trip's first row in every group is flagged at each
    level. The flags are additive, so the rollup keeps state only per group, whereas a distinct
    count would store and shuffle every trip once per level. A trip ID has at most one
    pre-aggregated row per output row.
    """
    rollup_cols = ("service_date", "route_id", "direction_id")
    level_names = ("all", "day", "route", "direction")
    first_row_flags = dict(
        zip(level_names, _first_trip_row_flags(rollup_cols), strict=True)
    )
    n_partitions = task_count(trip_updates.sparkSession, trip_updates.count())
    level_index = len(rollup_cols) - F.bit_count(F.grouping_id())
    rollup = (
        clean_predictions(trip_updates, through="direction_id")
        .groupBy(*rollup_cols, "trip_id")
        .agg(*delay_measures(*_TOTAL_COLUMNS, "max_delay_sec"))
        .repartition(n_partitions, "trip_id")
        .withColumns(first_row_flags)
        .rollup(*rollup_cols)
        .agg(
            F.array(*map(F.lit, level_names))[level_index].alias("level"),
            _mean_per_prediction("total_delay_sec").alias("avg_delay_sec"),
            F.max("max_delay_sec").alias("max_delay_sec"),
            _mean_per_prediction("n_late").alias("pct_late"),
            F.array(*map(F.count_if, first_row_flags))[level_index].alias("n_trips"),
            F.sum("n_predictions").alias("n_predictions"),
        )
    )
    return rollup.select("level", *rollup.drop("level").columns)


def route_hourly_profile(trip_updates: DataFrame) -> DataFrame:
    """Aggregate each route's delay by local hour and day type (weekday or weekend)."""
    day_type = F.when(is_weekend("service_date"), "weekend").otherwise("weekday")
    return (
        clean_predictions(trip_updates, through="route_id")
        .groupBy("route_id", "service_date", local_hour().alias("local_hour"))
        .agg(*delay_measures(*_TOTAL_COLUMNS))
        .groupBy("route_id", day_type.alias("day_type"), "local_hour")
        .agg(
            _mean_per_prediction("total_delay_sec").alias("avg_delay_sec"),
            _mean_per_prediction("n_late").alias("pct_late"),
            F.count("*").alias("n_days"),
            F.sum("n_predictions").alias("n_predictions"),
        )
    )


def worst_routes_daily(trip_updates: DataFrame, top_n: int = 5) -> DataFrame:
    """Each day's ``count`` routes with the highest late share, beside that of the whole network."""
    daily_totals = checkpoint_df(_aggregate_daily_route_totals(trip_updates))
    network = daily_totals.groupBy("service_date").agg(
        _mean_per_prediction("n_late").alias("network_pct_late")
    )
    routes = daily_totals.select(
        "service_date",
        "route_id",
        (F.col("n_late") / F.col("n_predictions")).alias("pct_late"),
        (F.col("total_delay_sec") / F.col("n_predictions")).alias("avg_delay_sec"),
        "n_predictions",
    )
    order_by = [F.desc("pct_late"), F.desc("n_predictions"), "route_id"]
    ranked = top_n_per_key(routes, ["service_date"], order_by, top_n, "place")
    return ranked.select("service_date", "place", *routes.columns[1:]).join(
        network, "service_date"
    )


def route_rolling_trend(trip_updates: DataFrame) -> DataFrame:
    """Compute each route's rolling delay over the last seven calendar days and the prior seven."""
    route_window = Window.partitionBy("route_id").orderBy("day_no")
    current_week = route_window.rangeBetween(-6, 0)
    prior_week = route_window.rangeBetween(-13, -7)

    def rolling_mean(total_col: str, window: Window) -> Column:
        return F.sum(total_col).over(window) / F.sum("n_predictions").over(window)

    return (
        _aggregate_daily_route_totals(trip_updates)
        .withColumn("day_no", F.unix_date("service_date"))
        .select(
            "service_date",
            "route_id",
            F.count("*").over(current_week).alias("n_days_7d"),
            F.sum("n_predictions").over(current_week).alias("n_predictions_7d"),
            rolling_mean("total_delay_sec", current_week).alias("avg_delay_7d"),
            rolling_mean("n_late", current_week).alias("pct_late_7d"),
            rolling_mean("total_delay_sec", prior_week).alias("avg_delay_prior_7d"),
            rolling_mean("n_late", prior_week).alias("pct_late_prior_7d"),
        )
    )


def on_time_performance(trip_updates: DataFrame) -> DataFrame:
    """Compute daily on-time performance per route from the final prediction of each stop call."""
    is_early = F.col("delay_sec") < 0
    is_on_time = ~is_early & ~is_late()
    return (
        final_calls(trip_updates, through="route_id")
        .groupBy("service_date", "route_id")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if(is_early).alias("n_early"),
            F.count_if(is_on_time).alias("n_on_time"),
            F.count_if(is_late()).alias("n_late"),
            F.avg(is_on_time.cast("double")).alias("on_time_share"),
            F.avg("delay_sec").alias("avg_delay_sec"),
        )
    )


def _first_trip_row_flags(levels: Sequence[str]) -> Iterator[Column]:
    """Return flags for each trip's first row overall, then within each prefix of ``levels``."""
    window = Window.partitionBy("trip_id").orderBy(*levels)
    changes = (
        ~F.lag(name).over(window).eqNullSafe(F.col(name))
        for name in ("trip_id", *levels)
    )
    return accumulate(changes, or_)


def _aggregate_daily_route_totals(trip_updates: DataFrame) -> DataFrame:
    predictions = clean_predictions(trip_updates, through="route_id")
    return predictions.groupBy("service_date", "route_id").agg(
        *delay_measures(*_TOTAL_COLUMNS)
    )


def _mean_per_prediction(total_col: str) -> Column:
    return F.sum(total_col) / F.sum("n_predictions")


def run_network_delay_rollup(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report delay measures by direction, route and day, and for the whole network."""
    return network_delay_rollup(Recording(spark, recording_dir).trip_updates())


def run_route_hourly_profile(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report each route's delay by local hour of day, for weekdays and weekends."""
    return route_hourly_profile(Recording(spark, recording_dir).trip_updates())


def run_worst_routes_daily(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Each day's five routes with the highest late share."""
    return worst_routes_daily(Recording(spark, recording_dir).trip_updates())


def run_route_rolling_trend(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report each route's rolling seven-day delay and late share against the prior seven days."""
    return route_rolling_trend(Recording(spark, recording_dir).trip_updates())


def run_on_time_performance(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report the daily breakdown of early, on-time and late stop calls per route."""
    return on_time_performance(Recording(spark, recording_dir).trip_updates())
