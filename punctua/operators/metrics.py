"""Core aggregations: daily delay metrics and windowed mean delay for the live view."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctua import schemas
from punctua.defaults import LATE_THRESHOLD_SEC, WATERMARK_SEC, WINDOW_SEC
from punctua.functions.clock import MAX_SECONDS, event_time, window_floor
from punctua.functions.delays import delay_measures, is_late
from punctua.operators.cleaning import clean_predictions, filter_usable_predictions
from punctua.operators.quantiles import percentile, with_cumulative_counts


def delay_profile(
    predictions: DataFrame,
    keys: Sequence[str],
    distinct_cols: Mapping[str, str],
    late_threshold_sec: int = LATE_THRESHOLD_SEC,
) -> DataFrame:
    """Compute the mean, maximum and exact p90 delay, late rate and row count, grouped by ``keys``.

    ``distinct_cols`` maps extra output columns to the ID columns whose distinct values they count.
    List the highest-cardinality key column first for faster sorting.

    A single pass counts the rows per delay and per ID. The input is first rebalanced by key, which
    splits hot keys across tasks. Otherwise, nearly every row would create its own partial
    aggregates to buffer and shuffle. All delay metrics are then derived from the histogram, which
    has one row per distinct delay in seconds.
    """
    value_cols = ["delay_sec", *distinct_cols.values()]
    rebalanced = predictions.select(*keys, *value_cols).hint("rebalance", *keys)
    counts = rebalanced.groupingSets(
        [[*keys, name] for name in value_cols], *keys, *value_cols
    ).count()
    # One shuffle of the counts serves both the histogram and its ordering. All per-ID counts
    # collapse into one extra histogram row per key, with a null delay.
    by_key = counts.repartition(*keys)
    histogram = by_key.groupBy(*keys, "delay_sec").agg(
        F.sum(F.when(F.isnotnull("delay_sec"), F.col("count"))).alias("n"),
        *(F.count(column).alias(name) for name, column in distinct_cols.items()),
    )
    n, delay = F.col("n"), F.col("delay_sec")
    n_late = F.sum(F.when(is_late(delay, late_threshold_sec), n).otherwise(0))
    return (
        with_cumulative_counts(histogram, keys, "delay_sec")
        .groupBy(*keys)
        .agg(
            (F.sum(delay.cast("double") * n) / F.sum(n)).alias("avg_delay_sec"),
            F.max(delay).alias("max_delay_sec"),
            percentile("delay_sec", 90).alias("p90_delay_sec"),
            (n_late / F.sum(n)).alias("pct_late"),
            *(F.sum(name).alias(name) for name in distinct_cols),
            F.sum(n).alias("n_predictions"),
        )
    )


def route_daily_metrics(
    silver: DataFrame, late_threshold_sec: int = LATE_THRESHOLD_SEC
) -> DataFrame:
    """Compute the gold table's daily metrics per route, weighting all predictions equally."""
    keys = ["route_id", "service_date"]
    profile = delay_profile(silver, keys, {"n_trips": "trip_id"}, late_threshold_sec)
    return profile.select(*schemas.GOLD.names)


def gold_from_landed(trip_updates: DataFrame) -> DataFrame:
    """Compute gold metrics directly from landed predictions, without persisting silver."""
    return route_daily_metrics(clean_predictions(trip_updates, through="route_id"))


def route_window_delay(
    trip_updates: DataFrame,
    window_sec: int = WINDOW_SEC,
    slide_sec: int | None = None,
    watermark_sec: int = WATERMARK_SEC,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the live view's mean delay, row count and ``also`` aggregates per route and window.

    Rows are not deduplicated. Supports batch and streaming input; the watermark applies only to
    streams. Windows are epoch-aligned and end-exclusive. They are tumbling unless ``slide_sec``
    makes them overlap. Rows with out-of-range timestamps are also counted, in one window per route
    with null bounds.
    """
    seconds = F.unix_seconds(event_time())
    start = F.col("start")
    df = filter_usable_predictions(trip_updates).filter(F.isnotnull("feed_timestamp"))
    df = df.withColumn(
        "start", _window_starts(seconds, window_sec, slide_sec or window_sec)
    )
    keys = ["start", "route_id"]
    if df.isStreaming:
        with_scaled_time = df.withColumn("clock", _to_scaled_event_time(seconds))
        df = with_scaled_time.withWatermark("clock", f"{watermark_sec} milliseconds")
        # Copy the event-time metadata so that Spark compares the window end with the watermark.
        scaled_end = _to_scaled_event_time(start + window_sec)
        df = df.select(
            "*", scaled_end.alias("closes", metadata=df.schema["clock"].metadata)
        )
        df, keys = df.drop("clock"), ["closes", *keys]
    windows = df.groupBy(*keys).agg(
        *delay_measures("avg_delay_sec", "n_predictions"), *also
    )
    return windows.select(
        event_time(start).alias("window_start"),
        event_time(start + window_sec).alias("window_end"),
        *windows.drop("closes", "start").columns,
    )


def _window_starts(seconds: Column, window_sec: int, slide_sec: int) -> Column:
    latest_start = window_floor(seconds, slide_sec)
    if slide_sec == window_sec:
        return latest_start
    return F.explode_outer(
        F.sequence(latest_start, seconds - window_sec + 1, F.lit(-slide_sec))
    )


def _to_scaled_event_time(seconds: Column) -> Column:
    """Scale event time to one millisecond per second, offset so it is always after the epoch.

    Spark's initial watermark is the epoch, so pre-epoch rows would otherwise always be late data.
    """
    return F.timestamp_millis(seconds + 2 * MAX_SECONDS)
