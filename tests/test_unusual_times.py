"""Tests that no job drops rows with zero, negative or millisecond feed header timestamps."""

import pytest
from pyspark.sql import functions as F

from punctua.catalog import recording_jobs
from tests.support import wire
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import (
    DAY,
    T0,
    to_utc_datetime,
    json_line,
    position,
    prediction,
    write_recording,
)

TIMES = [-1000, 0, T0, 1000 * T0, 1000 * T0 + 1000]
OUT_OF_RANGE_TIMESTAMP = 1_000_000 * T0


def write_recording_at_times(output_dir, timestamps):
    rows = [prediction(delay=400, feed_timestamp=ts) for ts in timestamps]
    landing_file = {
        "folder_date": DAY,
        "file_name": "trip_updates_1.json",
        "modified_at": to_utc_datetime(T0),
        "content": "\n".join(map(json_line, rows)),
    }
    positions = [position(feed_timestamp=ts) for ts in timestamps]
    return write_recording(
        output_dir,
        trip_updates=rows,
        landing_files=[landing_file],
        vehicle_positions=positions,
    )


@pytest.mark.parametrize(
    ("job", "seconds", "expected"),
    [
        (
            "route_window_delay",
            "unix_seconds(window_start)",
            [ts - ts % 300 for ts in TIMES],
        ),
        (
            "live_route_delay_stream",
            "unix_seconds(window_start)",
            [ts - ts % 300 for ts in TIMES],
        ),
        ("bronze_to_silver", "unix_seconds(event_time)", TIMES),
        ("stream_silver_append", "unix_seconds(event_time)", TIMES),
        ("stream_late_trip_alerts", "started", TIMES),
        ("stream_vehicle_sessions", "first_seen", TIMES),
        ("stream_late_vehicle_positions", "position_timestamp", TIMES),
    ],
)
def test_preserves_event_timestamps(spark, tmp_path, job, seconds, expected):
    result_df = recording_jobs()[job](spark, write_recording_at_times(tmp_path, TIMES))
    assert collect_sorted_tuples(result_df.selectExpr(seconds)) == list(zip(expected))


def test_streaming_and_nightly_gold_counts_match(spark, tmp_path):
    recording = write_recording_at_times(tmp_path, TIMES)
    nightly_counts, streaming_counts = (
        collect_sorted_tuples(
            recording_jobs()[job](spark, recording),
            F.unix_date("service_date"),
            "n_predictions",
        )
        for job in ("route_daily_metrics", "stream_daily_metrics")
    )
    assert nightly_counts == streaming_counts
    assert [n for _, n in nightly_counts] == [2, 1, 2]


@pytest.mark.parametrize("job", ["route_window_delay", "stream_sliding_route_delay"])
def test_out_of_range_timestamps_are_counted_in_null_window(spark, tmp_path, job):
    timestamps = [T0, OUT_OF_RANGE_TIMESTAMP, -OUT_OF_RANGE_TIMESTAMP]
    windows_df = recording_jobs()[job](
        spark, write_recording_at_times(tmp_path, timestamps)
    )
    assert collect_sorted_tuples(
        windows_df.filter("window_start IS NULL"), "n_predictions"
    ) == [(2,)]


def test_polls_from_any_year_are_landed_and_published(spark, tmp_path):
    polls = [
        {
            "poll_id": n,
            "feed_type": "trip_updates",
            "fetched_at": to_utc_datetime(T0 + n),
            "payload": wire.feed(ts, wire.trip_update(wire.stop(arrival=n))),
        }
        for n, ts in enumerate([0, T0, 1000 * T0, 1001 * T0])
    ]
    recording = write_recording(tmp_path, feed_snapshots=polls)
    daily_df = recording_jobs()["feed_to_serving_run"](spark, recording)
    actual = collect_sorted_tuples(daily_df, "live_avg_delay_sec", "max_delay_sec")
    assert actual == [(0, 0), (1, 1), (2, 2), (3, None)]
