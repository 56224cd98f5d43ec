"""Test that duplicate key detection is exact and does not shuffle rows with unique keys."""

import pytest

from punctua.operators.repeats import FILTER_WORDS, RepeatedKeys
from punctua.plans import rejects
from punctua.session import session_settings
from punctua.sources.workspace import materialized
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import T0, prediction, make_predictions_df
from tests.support.shuffles import measure_shuffle_rows


@pytest.mark.parametrize("n_words", [1, FILTER_WORDS])
def test_duplicate_detection_is_exact_regardless_of_filter_saturation(spark, n_words):
    duplicates = [(key,) for key in (None, *range(0, 1000, 10))] * 2
    df = spark.createDataFrame(
        [(key,) for key in range(1000) if key % 10] + duplicates, "key long"
    )
    repeated_keys = RepeatedKeys.of(df, ["key"], n_words)
    unique_df, candidates_df = repeated_keys.split(df)
    assert collect_sorted_tuples(repeated_keys.among(df)) == collect_sorted_tuples(
        spark.createDataFrame(duplicates, "key long")
    )
    assert collect_sorted_tuples(
        unique_df.union(candidates_df)
    ) == collect_sorted_tuples(df)
    assert not set(collect_sorted_tuples(unique_df)) & set(duplicates)


def test_reject_detection_does_not_shuffle_rows_with_unique_keys(spark, monkeypatch):
    shuffles = []

    def materialized_spy(result_df):
        shuffles.extend(measure_shuffle_rows(result_df))
        return materialized(result_df)

    monkeypatch.setattr(rejects, "materialized", materialized_spy)
    df = make_predictions_df(
        spark, *(prediction(T0 + n) for n in range(1000)), prediction(delay=61)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_tuples(
            rejects.find_rejected_predictions(df), "outcome"
        ) == [("conflict",)]
    assert max(n for columns, n in shuffles if "trip_id" in columns) == 2
