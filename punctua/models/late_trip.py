"""Predict whether a trip will end late from its first five minutes."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua.functions.clock import is_weekend, local_hour
from punctua.functions.delays import is_late
from punctua.functions.ordering import nulls_last
from punctua.models import DEFAULT_HOLDOUT_FROM
from punctua.models.fitting import (
    GroupEffect,
    LinearModel,
    clamp,
    fit_logistic_regression,
    sigmoid,
    with_effects,
)
from punctua.operators.calls import TRIP_KEY, call_candidates
from punctua.operators.cleaning import PREDICTION_KEY, PREDICTION_ORDER, sort_key_prefix
from punctua.operators.days import split_at_date
from punctua.operators.ordered import first_per_key
from punctua.sources.recording import Recording
from punctua.sources.workspace import materialized

OBSERVED_SEC = 300

_EFFECT_KEYS = {"route_gain": ["route_id"], "hour_gain": ["local_hour", "weekend"]}
_MAX_PLAUSIBLE_DELAY_SEC = 900


def trip_examples(
    trip_updates: DataFrame, observed_sec: int = OBSERVED_SEC
) -> DataFrame:
    """Build one labelled feature row for each trip that continues past its ``cutoff``."""
    timestamp = F.col("feed_timestamp")
    trip_cols = [*TRIP_KEY, "cutoff", "ended"]
    stop_order = F.struct(*nulls_last("stop_sequence"), "stop_id")
    snapshots = (
        _get_early_and_final_predictions(trip_updates, observed_sec)
        .groupBy(timestamp, *trip_cols)
        .agg(
            F.avg(clamp("delay_sec", _MAX_PLAUSIBLE_DELAY_SEC)).alias("level"),
            F.count("*").alias("stops_left"),
            F.min("route_id").alias("route_id"),
            F.max_by("delay_sec", stop_order).alias("end_delay_sec"),
        )
    )
    observed_ts = F.when(timestamp <= F.col("cutoff"), timestamp)
    trips = snapshots.groupBy(*trip_cols).agg(
        F.min_by("level", timestamp).alias("first_level"),
        *(
            F.max_by(name, observed_ts).alias(name)
            for name in ("level", "stops_left", "route_id")
        ),
        F.max_by("end_delay_sec", timestamp).alias("end_delay_sec"),
    )
    return trips.withColumns(
        {
            "ended_late": is_late("end_delay_sec"),
            "local_hour": local_hour("cutoff"),
            "weekend": is_weekend("service_date"),
        }
    )


def _get_early_and_final_predictions(
    trip_updates: DataFrame, observed_sec: int
) -> DataFrame:
    """Return each trip's clean predictions up to its ``cutoff`` and at its ``ended`` timestamp.

    Duplicates do not affect a trip's first and last timestamps, so the rows between ``cutoff`` and
    ``ended`` are filtered out before the expensive deduplication.
    """
    timestamp = F.col("feed_timestamp")
    candidates = call_candidates(trip_updates)
    trip_bounds = candidates.groupBy(*TRIP_KEY).agg(
        (F.min(timestamp) + observed_sec).alias("cutoff"),
        F.max(timestamp).alias("ended"),
    )
    with_bounds = candidates.join(
        materialized(trip_bounds.filter("ended > cutoff")), list(TRIP_KEY)
    )
    filtered = with_bounds.filter(
        (timestamp <= F.col("cutoff")) | (timestamp == F.col("ended"))
    )
    return first_per_key(
        filtered, PREDICTION_KEY, sort_key_prefix(PREDICTION_ORDER, "route_id")
    )


@dataclass(frozen=True)
class LateTripClassifier:
    """Logistic regression on current delay, drift, remaining stops, and route and hour effects."""

    effects: Sequence[GroupEffect]
    log_odds: LinearModel

    @classmethod
    def fit(cls, examples: DataFrame) -> "LateTripClassifier":
        gain = clamp(F.col("end_delay_sec") - F.col("level"), _MAX_PLAUSIBLE_DELAY_SEC)
        effects = GroupEffect.fit_all(
            examples, _EFFECT_KEYS, gain, F.lit(1), prior_exposure=5
        )
        train_df = with_effects(examples, effects)
        return cls(
            effects, fit_logistic_regression(train_df, _features(), F.col("ended_late"))
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        probability = sigmoid(self.log_odds.apply(_features()))
        return with_effects(examples, self.effects).select(
            "service_date",
            "trip_id",
            "cutoff",
            "ended_late",
            probability.alias("late_probability"),
        )


def _features() -> dict[str, Column]:
    base_features = {
        name: F.col(name) for name in ("level", "stops_left", *_EFFECT_KEYS)
    }
    return {**base_features, "drift": F.col("level") - F.col("first_level")}


def run_late_trip_classifier(
    spark: SparkSession, recording_dir: str, holdout_from: date = DEFAULT_HOLDOUT_FROM
) -> DataFrame:
    """Train the classifier on trips that end before ``holdout_from`` and score the rest."""
    examples = materialized(
        trip_examples(Recording(spark, recording_dir).trip_updates())
    )
    train_df, holdout_df = split_at_date(examples, holdout_from, "ended")
    return LateTripClassifier.fit(train_df).predict(holdout_df)
