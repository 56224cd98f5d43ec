"""Tests that pairwise correlations are exact and that series are not replicated per pair."""

import itertools
import random
import statistics

import pytest

from punctua.operators.correlation import GROUP_POINTS, correlate_pairs
from punctua.reports.windows import route_delay_correlation
from punctua.session import session_settings
from tests.support.compare import assert_same_rows
from tests.support.rows import T0, prediction, make_predictions_df
from tests.support.shuffles import measure_shuffle_rows


@pytest.mark.parametrize("group_points", [5, GROUP_POINTS])
def test_correlations_match_brute_force_for_any_group_size(spark, group_points):
    rng = random.Random(1)
    series = {
        f"r{n}": {t: rng.random() for t in rng.sample(range(20), 12)} for n in range(8)
    }
    series |= {
        "flat": dict.fromkeys(range(20), 0.1),
        "untimed": {None: 1.0},
        "late": {None: 2.0},
    }
    pairs = list(itertools.combinations(series, 2))
    expected = []
    for a, b in pairs:
        common_times = (series[a].keys() & series[b].keys()) - {None}
        x, y = ([series[name][t] for t in common_times] for name in (a, b))
        pearson = (
            statistics.correlation(x, y)
            if len(set(x)) > 1 and len(set(y)) > 1
            else None
        )
        expected.append(
            {"a": a, "b": b, "n_points": len(common_times), "correlation": pearson}
        )
    points = [
        (name, *point) for name, values in series.items() for point in values.items()
    ]
    result_df = correlate_pairs(
        spark.createDataFrame(pairs, "a string, b string"),
        spark.createDataFrame(points, "series string, time long, value double"),
        group_points,
    )
    assert_same_rows(result_df, expected)


def test_routes_sharing_a_stop_do_not_shuffle_windows_per_pair(spark):
    n_routes, n_windows = 30, 20
    rows = [
        prediction(T0 + 300 * window, route * window, route_id=f"r{route}")
        for route in range(n_routes)
        for window in range(n_windows)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = route_delay_correlation(make_predictions_df(spark, *rows))
        assert max(n for _, n in measure_shuffle_rows(result_df)) <= len(rows)
        assert [row.n_windows for row in result_df.collect()] == [n_windows] * 435
