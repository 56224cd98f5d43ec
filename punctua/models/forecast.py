"""Forecast each route's mean delay for the next window of the live view.

A naive forecast repeats the previous window's mean. This model also uses the trend at the end of
that window and corrects for its outlier predictions.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctua.defaults import WINDOW_SEC
from punctua.functions.clock import event_time, window_floor
from punctua.models import DEFAULT_HOLDOUT_FROM
from punctua.models.fitting import LinearModel, clamp, fit_robust
from punctua.operators.cleaning import filter_usable_predictions
from punctua.operators.days import split_at_date
from punctua.sources.recording import Recording
from punctua.sources.workspace import checkpoint_df

_CLOSING_SEC = 60
_MAX_PLAUSIBLE_DELAY_SEC = 1800


def window_examples(trip_updates: DataFrame) -> DataFrame:
    """Return one row per route and window, with the preceding window's stats as ``previous``.

    Windows without an immediate predecessor are dropped. Each route's partition has at most 300
    rows per day, regardless of traffic.
    """
    clamped = clamp("delay_sec", _MAX_PLAUSIBLE_DELAY_SEC)
    is_window_tail = F.pmod("feed_timestamp", WINDOW_SEC) >= WINDOW_SEC - _CLOSING_SEC
    stats = F.struct("start", "avg_delay_sec", "plausible", "closing")
    route_window = Window.partitionBy("route_id").orderBy("start")
    return (
        filter_usable_predictions(trip_updates)
        .groupBy("route_id", window_floor().alias("start"))
        .agg(
            F.avg("delay_sec").alias("avg_delay_sec"),
            F.avg(clamped).alias("plausible"),
            F.coalesce(F.avg(F.when(is_window_tail, clamped)), F.avg(clamped)).alias(
                "closing"
            ),
        )
        .withColumn("previous", F.lag(stats).over(route_window))
        .filter(F.col("previous.start") == F.col("start") - WINDOW_SEC)
    )


@dataclass(frozen=True)
class DelayForecaster:
    """Predicts the change in mean delay from one window to the next."""

    change: LinearModel

    @classmethod
    def fit(cls, examples: DataFrame) -> "DelayForecaster":
        delay_change = F.col("avg_delay_sec") - F.col("previous.avg_delay_sec")
        return cls(fit_robust(examples, _features(), delay_change))

    def predict(self, examples: DataFrame) -> DataFrame:
        previous_delay = F.col("previous.avg_delay_sec")
        return examples.select(
            event_time("start").alias("window_start"),
            "route_id",
            previous_delay.alias("previous_avg_delay_sec"),
            "avg_delay_sec",
            (previous_delay + self.change.apply(_features())).alias(
                "forecast_delay_sec"
            ),
        )


def _features() -> dict[str, Column]:
    level = F.col("previous.plausible")
    return {
        "level": level,
        "momentum": F.col("previous.closing") - level,
        "implausible": F.col("previous.avg_delay_sec") - level,
    }


def run_route_delay_forecast(
    spark: SparkSession, recording_dir: str, holdout_from: date = DEFAULT_HOLDOUT_FROM
) -> DataFrame:
    """Train on consecutive windows and forecast each window from ``holdout_from`` onwards."""
    examples = checkpoint_df(
        window_examples(Recording(spark, recording_dir).trip_updates())
    )
    train_df, test_df = split_at_date(examples, holdout_from, "start")
    return DelayForecaster.fit(train_df).predict(test_df)
