"""The daily job when a step breaks, and the whole system from polls to the serving table."""

from collections import defaultdict

import pytest

from punctua.defaults import FEEDS, TRIP_UPDATES_FEED
from punctua.definitions import load_sql_definition
from punctua.plans import daily
from punctua.plans.layers import Layers
from punctua.sources.landing_folder import LandingFolder
from punctua.sources.serving_table import temporary_serving_table
from punctua.streaming.end_to_end import Deployment, run_feed_to_serving_run
from tests.support import feeds, wire
from tests.support.compare import assert_same_rows, query, collect_sorted_tuples
from tests.support.rows import (
    DAY,
    MIDNIGHT,
    NEXT_DAY,
    T0,
    FileStreamSource,
    make_df,
    to_utc_datetime,
    json_line,
    land,
    prediction,
    write_recording,
)

METRIC_COLUMNS = (
    "avg_delay_sec",
    "max_delay_sec",
    "p90_delay_sec",
    "pct_late",
    "n_trips",
    "n_predictions",
)


@pytest.fixture
def serving(spark, tmp_path):
    with temporary_serving_table(spark, str(tmp_path / "serving")) as table:
        yield table


def test_retry_completes_run_after_failure_at_any_step(
    spark, serving, tmp_path, monkeypatch
):
    land(tmp_path / "landing", DAY, "trip_updates_1.json", json_line(prediction()))
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    layers = Layers.in_scratch(spark)
    request = {
        "request_id": 1,
        "run_date": DAY,
        "requested_at": to_utc_datetime(2 * T0),
    }
    inputs = (
        make_df(spark, "run_requests", [request]),
        landing.folders(),
        landing.files(),
    )

    def get_row_counts():
        return [
            table.read([DAY]).count() for table in (layers.silver, layers.gold, serving)
        ]

    def inject_failure_after(step):
        def run_then_fail(*args):
            step(*args)
            raise OSError("made-up outage")

        return run_then_fail

    steps = ["materialized", "build_silver_from_records", "build_gold", "load_days"]
    for n_written, step_name in enumerate(steps):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(
                daily, step_name, inject_failure_after(getattr(daily, step_name))
            )
            daily.process_requests(*inputs, layers, serving)
        assert get_row_counts() == [1] * n_written + [0] * (3 - n_written)

    run = daily.process_requests(*inputs, layers, serving)
    assert collect_sorted_tuples(
        run.outcomes(), "status", "n_silver_rows", "n_loaded_rows"
    ) == [("ok", 1, 1)]
    assert get_row_counts() == [1, 1, 1]


def test_pipeline_matches_reference_computed_from_polls(
    spark, small_recording, tmp_path
):
    polls = feeds.read_valid_polls(small_recording, *FEEDS)
    closed_dates = {
        day
        for day, status in feeds.simulate_rollover(polls).items()
        if status["closed_at"]
    }
    snapshots = (
        poll for poll in feeds.newest(polls) if poll["feed_type"] == TRIP_UPDATES_FEED
    )
    reference_recording = write_recording(
        tmp_path, trip_updates=sum(map(feeds.flat_records, snapshots), [])
    )
    gold_by_key = {
        (row["service_date"], row["route_id"]): row
        for row in query(
            reference_recording, load_sql_definition("route_daily_metrics")
        )
        if row["service_date"] in closed_dates
    }
    windows_by_key = defaultdict(list)
    for row in query(reference_recording, load_sql_definition("route_window_delay")):
        key = feeds.to_local_date(row["window_start"].timestamp()), row["route_id"]
        windows_by_key[key].append((row["n_predictions"], row["avg_delay_sec"]))
    expected = [
        {
            "service_date": key[0],
            "route_id": key[1],
            "n_windows": len(windows),
            "live_predictions": sum(n for n, _ in windows),
            "live_avg_delay_sec": sum(n * mean for n, mean in windows)
            / sum(n for n, _ in windows),
            "published": key in gold_by_key,
            **{name: gold_by_key.get(key, {}).get(name) for name in METRIC_COLUMNS},
        }
        for key, windows in windows_by_key.items()
    ]
    assert {row["published"] for row in expected} == {True, False}
    assert_same_rows(run_feed_to_serving_run(spark, small_recording), expected)


def test_pipeline_resumes_and_failed_day_does_not_block_others(
    spark, serving, tmp_path
):
    def make_poll(ts, *delays):
        payload = wire.feed(
            ts, *(wire.trip_update(wire.stop(arrival=delay)) for delay in delays)
        )
        return {
            "poll_id": ts,
            "feed_type": FEEDS[0],
            "fetched_at": to_utc_datetime(ts),
            "payload": payload,
        }

    source = FileStreamSource(spark, tmp_path, "feed_snapshots")
    deployment = Deployment(spark, str(tmp_path), serving)
    source.add(make_poll(T0), make_poll(MIDNIGHT, 10))
    deployment.catch_up(source.stream())
    source.add(make_poll(MIDNIGHT + 1, 30), make_poll(MIDNIGHT + 86_400, 5))
    failures_df = deployment.catch_up(source.stream()).failures()
    assert collect_sorted_tuples(failures_df, "run_date", "message") == [
        (DAY, "expected at least 1 rows, found 0")
    ]
    serving_df = serving.read([DAY, NEXT_DAY])
    assert collect_sorted_tuples(serving_df, "service_date", "avg_delay_sec") == [
        (NEXT_DAY, 20)
    ]
    assert collect_sorted_tuples(
        deployment.live.read(), "avg_delay_sec", "n_predictions"
    ) == [(5, 1), (20, 2)]
