"""Test that robust and logistic regression recover the coefficients of synthetic data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from punctua.models.fitting import LinearModel, fit_logistic_regression, fit_robust


@pytest.fixture
def features(spark):
    return {"x": F.col("x"), "constant": F.lit(7.3)}


def make_training_df(spark, x, y):
    return spark.createDataFrame(pa.table({"x": x, "y": y}))


def test_robust_fit_ignores_target_outliers(spark, features):
    rng = np.random.default_rng(1)
    x = rng.uniform(-100, 100, 5000)
    y = 10 + 2 * x + rng.normal(0, 1, x.size) + 40_000 * (rng.random(x.size) < 0.02)
    model = fit_robust(make_training_df(spark, x, y), features, F.col("y"))
    assert model.intercept == pytest.approx(10, abs=0.5)
    assert model.weights == pytest.approx({"x": 2, "constant": 0}, abs=0.02)


def test_logistic_fit_recovers_true_coefficients(spark, features):
    rng = np.random.default_rng(2)
    x = rng.normal(0, 1, 20_000)
    y = rng.random(x.size) < 1 / (1 + np.exp(1 - 2 * x))
    model = fit_logistic_regression(make_training_df(spark, x, y), features, F.col("y"))
    assert model.intercept == pytest.approx(-1, abs=0.1)
    assert model.weights == pytest.approx({"x": 2, "constant": 0}, abs=0.1)


@pytest.mark.parametrize("outcomes", [[False, False, True], [True, True, True]])
def test_perfect_separation_yields_finite_coefficients(spark, features, outcomes):
    model = fit_logistic_regression(
        make_training_df(spark, [0.0, 1.0, 900.0], outcomes), features, F.col("y")
    )
    assert np.isfinite([model.intercept, *model.weights.values()]).all()


def test_empty_training_set_yields_zero_model(spark, features):
    empty_df = make_training_df(spark, [1.0], [1.0]).limit(0)
    assert fit_robust(empty_df, features, F.col("y")) == LinearModel(0.0, {})
