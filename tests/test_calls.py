"""Tests that each stop call's final prediction is selected without sorting all its predictions."""

import itertools
import uuid

import pytest

from punctua.operators import ordered
from punctua.operators.calls import final_calls
from punctua.reports import routes, trips
from punctua.session import session_settings
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import T0, prediction, make_predictions_df
from tests.support.shuffles import measure_sort_rows, get_task_counts

N_SNAPSHOTS, N_STOPS = 200, 3


@pytest.fixture
def one_trip(spark):
    rows = (
        prediction(
            T0 + snapshot, snapshot * stop, stop_id=f"s{stop}", stop_sequence=stop
        )
        for snapshot in range(N_SNAPSHOTS)
        for stop in range(N_STOPS)
    )
    return make_predictions_df(spark, *rows)


def test_final_calls_preserve_extreme_timestamps_and_delays(spark):
    timestamps = [None, -(2**63) + 1, -(2**31), -1, 0, T0, 2**31 - 1, 2**31, 2**63 - 1]
    rows, expected = [], set()
    for n, (ts, delay) in enumerate(
        itertools.product(timestamps, [-(2**31), -1, 0, 2**31 - 1])
    ):
        earlier_predictions = [] if ts is None else [(ts - 1, -(2**31))]
        for row_ts, row_delay in [(ts, 2**31 - 1), (ts, delay), *earlier_predictions]:
            rows.append(
                prediction(delay=row_delay, trip_id=f"t{n}", feed_timestamp=row_ts)
            )
        expected.add((f"t{n}", ts, delay))
    calls_df = final_calls(make_predictions_df(spark, *rows)).select(
        "trip_id", "feed_timestamp", "delay_sec"
    )
    assert sorted(map(tuple, calls_df.collect())) == sorted(expected)


def test_on_time_performance_sorts_calls_not_predictions(one_trip):
    report_df = routes.on_time_performance(one_trip)
    assert max(measure_sort_rows(report_df)) == N_STOPS
    assert collect_sorted_tuples(report_df, "n_calls", "n_late", "avg_delay_sec") == [
        (3, 1, 199)
    ]


def test_segment_gains_sort_calls_not_predictions(one_trip):
    report_df = trips.segment_delay_gain(one_trip)
    assert max(measure_sort_rows(report_df)) == N_STOPS
    assert collect_sorted_tuples(report_df, "from_stop_id", "total_gain_sec") == [
        ("s0", 199),
        ("s1", 199),
    ]


def test_trip_summaries_sort_calls_not_predictions(one_trip):
    report_df = trips.trip_delay_summary(one_trip)
    assert max(measure_sort_rows(report_df)) == N_STOPS
    assert collect_sorted_tuples(
        report_df, "n_calls", "end_delay_sec", "first_late_stop_id"
    ) == [(3, 398, "s2")]


def test_segment_gain_task_count_scales_with_call_count(spark, monkeypatch):
    monkeypatch.setattr(ordered, "RANGE_ROWS", 25)
    rows = (
        prediction(
            T0 + offset,
            offset * n,
            trip_id=f"t{trip}",
            stop_id=f"s{n}",
            stop_sequence=n,
        )
        for offset, trip, n in itertools.product([0, 30], range(100), range(N_STOPS))
    )
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(spark, settings):
            report_df = trips.segment_delay_gain(make_predictions_df(spark, *rows))
            final_call_task_counts = get_task_counts(spark, job_group)
            spark.sparkContext.setLocalProperty(
                "spark.jobGroup.id", f"{job_group}-gains"
            )
            gains = collect_sorted_tuples(
                report_df, "from_stop_id", "n_passages", "total_gain_sec"
            )
            assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert gains == [("s0", 100, 3000), ("s1", 100, 3000)]
    assert {600 // 25 + 1, 300 // 25 + 1} <= final_call_task_counts
    assert 300 // 25 + 1 in get_task_counts(spark, f"{job_group}-gains")


def test_trip_summaries_sort_calls_only_once(one_trip):
    report_df = trips.trip_delay_summary(one_trip)
    assert measure_sort_rows(report_df) == [N_STOPS]
    assert report_df.columns[:3] == ["service_date", "trip_id", "route_id"]
