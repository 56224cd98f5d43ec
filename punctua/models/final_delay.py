"""Predict the final delay at each stop by correcting the feed's early predictions.

The feed tends to propagate a trip's current delay unchanged. In practice, delay grows from stop to
stop at a rate that depends on the route and the hour, and a single prediction is noisier than the
mean of its snapshot.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctua.functions.clock import is_weekend, local_hour
from punctua.models import DEFAULT_HOLDOUT_FROM
from punctua.models.fitting import (
    GroupEffect,
    LinearModel,
    clamp,
    fit_robust,
    with_effects,
)
from punctua.operators.calls import (
    CALL_ORDER,
    get_non_final_predictions,
    get_call_predictions,
)
from punctua.operators.days import split_at_date
from punctua.sources.recording import Recording
from punctua.sources.workspace import materialize_in_small_splits

_INPUTS = (
    "delay_sec",
    "trip_delay_sec",
    "stops_ahead",
    "route_id",
    "local_hour",
    "weekend",
)
_EFFECT_KEYS = {"route_rate": ["route_id"], "hour_rate": ["local_hour", "weekend"]}
_MAX_PLAUSIBLE_DELAY_SEC = 900


def delay_examples(trip_updates: DataFrame) -> DataFrame:
    """Return each call's non-final predictions with snapshot features and the final delay."""
    trip_window = Window.partitionBy("feed_timestamp", "trip_id").orderBy(
        *map(F.asc_nulls_last, CALL_ORDER)
    )
    snapshot_window = trip_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    predictions = get_call_predictions(trip_updates, through="route_id").withColumns(
        {
            "stops_ahead": F.row_number().over(trip_window) - 0.5,
            "trip_delay_sec": F.avg("delay_sec").over(snapshot_window),
        }
    )
    return get_non_final_predictions(predictions).withColumns(
        {"local_hour": local_hour(), "weekend": is_weekend("service_date")}
    )


@dataclass(frozen=True)
class FinalDelayModel:
    """Predicts the residual between the final delay and the feed's prediction."""

    effects: Sequence[GroupEffect]
    correction: LinearModel

    @classmethod
    def fit(cls, examples: DataFrame) -> "FinalDelayModel":
        residual = F.col("final_delay_sec").cast("double") - F.col("delay_sec")
        target = clamp(residual, _MAX_PLAUSIBLE_DELAY_SEC)
        exposure = F.col("stops_ahead")
        examples = materialize_in_small_splits(
            examples.select(*_INPUTS, "final_delay_sec")
        )
        effects = GroupEffect.fit_all(
            examples, _EFFECT_KEYS, target, exposure, prior_exposure=1000
        )
        train_df = with_effects(examples, effects)
        return cls(effects, fit_robust(train_df, _features(), residual))

    def predict(self, examples: DataFrame) -> DataFrame:
        predicted = F.col("delay_sec") + self.correction.apply(_features())
        return with_effects(examples, self.effects).select(
            "feed_timestamp",
            "trip_id",
            "stop_id",
            F.col("delay_sec").alias("feed_delay_sec"),
            "final_delay_sec",
            predicted.alias("predicted_delay_sec"),
        )


def _features() -> dict[str, Column]:
    horizon = F.col("stops_ahead")
    trip_delay = clamp("trip_delay_sec", _MAX_PLAUSIBLE_DELAY_SEC)
    return {
        "ahead": horizon,
        "route_gain": horizon * F.col("route_rate"),
        "hour_gain": horizon * F.col("hour_rate"),
        "level": trip_delay,
        "level_ahead": trip_delay * horizon,
        "noise": clamp(
            F.col("trip_delay_sec") - F.col("delay_sec"), _MAX_PLAUSIBLE_DELAY_SEC
        ),
    }


def run_final_delay_model(
    spark: SparkSession, recording_dir: str, holdout_from: date = DEFAULT_HOLDOUT_FROM
) -> DataFrame:
    """Train the correction model and score all early predictions from ``holdout_from`` onwards."""
    train_df, test_df = split_at_date(
        Recording(spark, recording_dir).trip_updates(), holdout_from
    )
    return FinalDelayModel.fit(delay_examples(train_df)).predict(
        delay_examples(test_df)
    )
