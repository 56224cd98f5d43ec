"""Small linear models, fitted by MLlib on all examples and applied as plain column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctua.functions import ColumnOrName, as_column
from punctua.sources.workspace import cached, checkpoint_df, materialized

Features = Mapping[str, Column]

# Training stops when the relative change in loss falls below this. There is no iteration limit.
TOLERANCE = 1e-6
_CONVERGENCE_PARAMS = {"tol": TOLERANCE, "maxIter": 2**31 - 1}

# L2 regularization keeps weights stable for collinear features and finite under perfect separation.
_RIDGE_PENALTY = 1e-3
# Cap on the log odds when all labels are the same.
_MAX_LOG_ODDS = 30.0


def clamp(value: ColumnOrName, limit: float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]`` so that extreme delay outliers cannot skew a fit."""
    value = as_column(value).cast("double")
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def sigmoid(log_odds: Column) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per named feature."""

    intercept: float
    weights: Mapping[str, float]

    def apply(self, features: Features) -> Column:
        terms = (weight * features[name] for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


@dataclass(frozen=True)
class GroupEffect:
    """Target encoding of ``key`` (e.g. route): deviation from the global rate per unit of exposure.

    This replaces one-hot encoding, so the model size is independent of the key's cardinality. The
    effects are joined from a materialized table, which is broadcast only if Spark estimates it to
    be small. Unseen values get an effect of 0.
    """

    key: Sequence[str]
    name: str
    effects: DataFrame

    @classmethod
    def fit_all(
        cls,
        examples: DataFrame,
        keys: Mapping[str, Sequence[str]],
        target: Column,
        exposure: Column,
        prior_exposure: float,
    ) -> list["GroupEffect"]:
        """Fit one effect per entry of ``keys``, shrinking low-exposure groups towards 0."""
        group_cols = [column for key in keys.values() for column in key]
        aggs = F.sum(target).alias("gain"), F.sum(exposure).alias("exposure")
        totals = checkpoint_df(examples.groupBy(*group_cols).agg(*aggs))
        mean = (
            totals.agg(F.try_divide(F.sum("gain"), F.sum("exposure"))).first()[0] or 0.0
        )
        effect = (F.sum("gain") - mean * F.sum("exposure")) / (
            F.sum("exposure") + prior_exposure
        )
        return [
            cls(key, name, materialized(totals.groupBy(*key).agg(effect.alias(name))))
            for name, key in keys.items()
        ]


def with_effects(examples: DataFrame, effects: Sequence[GroupEffect]) -> DataFrame:
    """Add one column per effect, named after the effect."""
    for effect in effects:
        examples = examples.join(effect.effects, list(effect.key), "left").fillna(
            0.0, effect.name
        )
    return examples


def fit_robust(examples: DataFrame, features: Features, target: Column) -> LinearModel:
    """Fit a Huber regression, which penalizes large errors linearly to be robust to outliers.

    If there are no examples, the model predicts 0.
    """
    regression = LinearRegression(loss="huber", epsilon=1.1, **_CONVERGENCE_PARAMS)
    return _fit(regression, examples, features, target)


def fit_logistic_regression(
    examples: DataFrame, features: Features, label: Column
) -> LinearModel:
    """Fit a logistic regression whose coefficients stay finite even under perfect separation."""
    regression = LogisticRegression(regParam=_RIDGE_PENALTY, **_CONVERGENCE_PARAMS)
    model = _fit(regression, examples, features, label)
    if any(model.weights.values()):
        return model
    return LinearModel(
        max(-_MAX_LOG_ODDS, min(model.intercept, _MAX_LOG_ODDS)), model.weights
    )


def _fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Features,
    label: Column,
) -> LinearModel:
    feature_array = F.array(*features.values()).cast("array<double>").alias("features")
    with cached(
        examples.select(feature_array, label.cast("double").alias("label"))
    ) as train_df:
        if train_df.isEmpty():
            return LinearModel(0.0, {})
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector(F.col("features")))
        )
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )
