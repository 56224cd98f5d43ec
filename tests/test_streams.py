"""Tests for streaming jobs that are stopped and restarted between input batches."""

import random
from itertools import groupby

import pytest

from punctua.definitions import load_sql_definition
from punctua.operators.cleaning import PREDICTION_ORDER
from punctua.plans.gold import rebuild_days
from punctua.plans.layers import Layers, silver_table
from punctua.session import session_settings
from punctua.sources.landing_folder import LandingFolder
from punctua.streaming import alerts, incremental, live_delay, sessions, vehicles
from punctua.streaming.memory import MicroBatch
from punctua.streaming.runner import Schedule, stream_landed_records
from tests.support import shuffles
from tests.support.compare import assert_same_rows, query, collect_sorted_tuples
from tests.support.rows import (
    DAY,
    MIDNIGHT,
    NEXT_DAY,
    T0,
    FileStreamSource,
    json_line,
    land,
    position,
    prediction,
    make_predictions_df,
    read_rows,
    write_recording,
)


class StreamTestHarness:
    """Feeds rows to a streaming job and runs it from its checkpoint until it has caught up."""

    def __init__(self, spark, base_dir, start, source, *tables):
        self.spark = spark
        self.start = start
        self.tables = tables
        self.inbox = FileStreamSource(spark, base_dir, source)
        self.checkpoint = base_dir / "checkpoint"

    def deliver(self, *rows):
        if rows:
            self.inbox.add(*rows)
        schedule = Schedule.once(str(self.checkpoint))
        self.start(self.inbox.stream(), *self.tables, schedule).awaitTermination()
        return self.tables[-1].read()

    def deliver_all(self, batches, restarts):
        """Run once per batch if ``restarts``, otherwise once with consecutive micro-batches."""
        for rows in batches[:-1]:
            (self.deliver if restarts else self.inbox.add)(*rows)
        return self.deliver(*batches[-1])

    def state(self):
        return self.spark.read.format("statestore").load(str(self.checkpoint))

    def remembered(self, key_col):
        return remembered(self.spark, self.checkpoint, key_col)


def remembered(spark, checkpoint_dir, key_col):
    """Return the distinct values of ``key_col`` in a stateful job's last committed state."""
    last_batch_id = max(
        int(path.name) for path in checkpoint_dir.glob("commits/[0-9]*")
    )
    return collect_sorted_tuples(
        spark.read.parquet(f"{checkpoint_dir}/memory/{last_batch_id % 2}")
        .select(key_col)
        .distinct()
    )


@pytest.fixture
def rig(spark, tmp_path):
    def make_harness(start, source, table_factory):
        return StreamTestHarness(
            spark,
            tmp_path,
            start,
            source,
            table_factory(spark, str(tmp_path / "table")),
        )

    return make_harness


def make_out_of_order_batches(rows, interval_sec):
    """Batch rows by arrival time, delaying each by up to the two-minute watermark threshold."""
    rng = random.Random(5)
    keyed_rows = [
        ((row["feed_timestamp"] + rng.choice([0, 60, 120])) // interval_sec, row)
        for row in rows
    ]
    keyed_rows.sort(key=lambda pair: pair[0])
    return [
        [row for _, row in group]
        for _, group in groupby(keyed_rows, key=lambda pair: pair[0])
    ]


def counts(live_df):
    return {
        int(s.timestamp()) - T0: n
        for s, n in collect_sorted_tuples(live_df, "window_start", "n_predictions")
    }


def test_window_counts_each_row_once_across_restarts(rig):
    job = rig(live_delay.start_live_delay, "trip_updates", live_delay.live_table)
    job.deliver(prediction(T0, 60), prediction(T0, 30, route_id="B"))
    job.deliver(prediction(T0 + 200, 180))
    live_df = job.deliver()
    metrics = collect_sorted_tuples(
        live_df, "route_id", "avg_delay_sec", "n_predictions"
    )
    assert metrics == [("A", 120, 2), ("B", 30, 1)]


def test_landing_stream_splits_lines_only_on_lf_and_crlf(spark, tmp_path):
    line = json_line(prediction())
    # Simulate corruption: one carriage return inside a record and another joining two records.
    lines = f"{line}\r", line.replace(", ", ",\r", 1), f"{line}\r{line}"
    land(tmp_path / "landing", DAY, "trip_updates_1.json", *lines)
    stream_df = stream_landed_records(
        LandingFolder(spark, str(tmp_path / "landing")), "trip_updates"
    )
    table = live_delay.live_table(spark, str(tmp_path / "table"))
    schedule = Schedule.once(str(tmp_path / "checkpoint"))
    live_delay.start_live_delay(stream_df, table, schedule).awaitTermination()
    assert counts(table.read()) == {0: 2}


def test_watermark_closes_windows_and_evicts_state(rig):
    job = rig(live_delay.start_live_delay, "trip_updates", live_delay.live_table)
    job.deliver(prediction(T0 + 10), prediction(T0 + 419), prediction(T0 + 9000, None))
    assert counts(job.deliver(prediction(T0 + 20), prediction(T0 + 420))) == {
        0: 2,
        300: 2,
    }
    assert counts(job.deliver(prediction(T0 + 299), prediction(T0 + 300))) == {
        0: 2,
        300: 3,
    }
    assert job.state().count() == 1


def test_batch_replay_after_upsert_is_idempotent(spark, rig, monkeypatch):
    job = rig(live_delay.start_sliding_delay, "trip_updates", live_delay.sliding_table)
    job.deliver(prediction(T0))
    upsert = job.tables[0].upsert

    def upsert_then_fail(*args):
        upsert(*args)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(job.tables[0], "upsert", upsert_then_fail)
        job.deliver(prediction(T0 + 300))
    assert counts(job.deliver()) == {-600: 1, -300: 2, 0: 2, 300: 1}


def test_silver_append_deduplicates_to_one_intact_row_per_key(spark, recording):
    columns = ["trip_id", "stop_id", "service_date", *PREDICTION_ORDER]
    candidates = query(recording, load_sql_definition("silver_candidates"))
    silver_df = incremental.run_stream_silver_append(spark, recording)
    actual = collect_sorted_tuples(
        silver_df.selectExpr("unix_seconds(event_time)", *columns)
    )
    allowed = {(row["feed_timestamp"], *map(row.get, columns)) for row in candidates}
    assert set(actual) <= allowed
    assert [row[:3] for row in actual] == sorted({row[:3] for row in allowed})


def test_silver_append_retains_keys_only_within_watermark(spark, tmp_path):
    silver = Layers.in_scratch(spark).silver
    job = StreamTestHarness(
        spark, tmp_path, incremental.start_silver_append, "trip_updates", silver
    )
    job.deliver(prediction(0, 1), prediction(T0, 2))
    job.deliver(prediction(T0, 99), prediction(T0 - 120, 3), prediction(T0 + 1000, 4))
    assert collect_sorted_tuples(job.deliver(prediction(T0, 98)), "delay_sec") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert job.remembered("feed_timestamp") == [(T0 + 1000,)]


def test_silver_append_computes_watermark_without_extra_scan(spark, tmp_path):
    recording = write_recording(
        tmp_path, trip_updates=[prediction(T0), prediction(T0 + 500)]
    )
    with shuffles.executed_plans(spark) as plans:
        incremental.run_stream_silver_append(spark, recording)
    # One query counts the batch, one appends it and one saves its latest keys to state.
    assert sum("InMemoryTableScan" in plan for plan in plans) == 3


def test_silver_append_preserves_watermark_when_event_time_does_not_advance(rig):
    job = rig(incremental.start_silver_append, "trip_updates", silver_table)
    null_timestamp_row = prediction(delay=1, feed_timestamp=None)
    batches = [
        [prediction(T0 + 9000, trip_id=None)],
        [null_timestamp_row, null_timestamp_row],
        [prediction(T0 - 130, 2), prediction(T0, 3), prediction(T0, 3)],
        [null_timestamp_row, prediction(T0, 99)],
        [prediction(T0 - 120, 4, stop_id=""), prediction(T0 - 121, 98)],
    ]
    silver_df = job.deliver_all(batches, restarts=False)
    assert collect_sorted_tuples(silver_df, "delay_sec") == [(1,), (2,), (3,), (4,)]
    assert job.remembered("feed_timestamp") == [(T0 - 120,), (T0,), (None,)]


def test_silver_append_evicts_expired_keys_when_replaying_written_batch(
    rig, monkeypatch
):
    job = rig(incremental.start_silver_append, "trip_updates", silver_table)
    job.deliver(prediction(T0, 1))

    def fail(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(MicroBatch, "remember", fail)
        job.deliver(prediction(T0 + 500, 2))
    assert collect_sorted_tuples(job.deliver(), "delay_sec") == [(1,), (2,)]
    assert job.remembered("feed_timestamp") == [(T0 + 500,)]


def test_streaming_and_nightly_jobs_share_silver_table(spark, tmp_path):
    layers = Layers.in_scratch(spark)
    job = StreamTestHarness(
        spark, tmp_path, incremental.start_silver_append, "trip_updates", layers.silver
    )
    job.deliver(prediction(T0, 1))
    nightly_df = make_predictions_df(spark, prediction(T0, 2), prediction(MIDNIGHT, 3))
    rebuild_days(nightly_df, layers.silver, layers.gold)
    assert collect_sorted_tuples(
        job.deliver(prediction(MIDNIGHT + 1, 4)), "delay_sec"
    ) == [(2,), (3,), (4,)]
    assert collect_sorted_tuples(
        layers.silver.read([DAY, NEXT_DAY])
    ) == collect_sorted_tuples(layers.silver.read())


@pytest.mark.parametrize(
    ("start", "table", "counted"),
    [
        (incremental.start_silver_append, silver_table, "count(*)"),
        (alerts.start_late_trip_alerts, alerts.alerts_table, "sum(n_readings)"),
    ],
)
def test_batch_replay_after_saving_state_is_idempotent(
    rig, monkeypatch, start, table, counted
):
    job = rig(start, "trip_updates", table)
    job.deliver(prediction(T0, 400))
    save_state = MicroBatch.remember

    def save_state_then_fail(*args):
        save_state(*args)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(MicroBatch, "remember", save_state_then_fail)
        job.deliver(prediction(T0 + 200, 400))
    assert collect_sorted_tuples(job.deliver().selectExpr(counted)) == [(2,)]


def test_batch_rewrites_only_affected_time_slots_in_live_and_silver_tables(
    spark, rig, tmp_path
):
    live_job = rig(live_delay.start_live_delay, "trip_updates", live_delay.live_table)
    layers = Layers.in_scratch(spark)
    (tmp_path / "gold").mkdir()
    start = incremental.start_daily_metrics
    gold_job = StreamTestHarness(
        spark, tmp_path / "gold", start, "trip_updates", layers.silver, layers.gold
    )
    for job in (live_job, gold_job):
        job.deliver(prediction(T0), prediction(T0 + 3600))
        earlier_file, current_file = job.tables[0].data_files(DAY)
        job.deliver(prediction(T0 + 3900))
        unchanged_file, rewritten_file = job.tables[0].data_files(DAY)
        assert unchanged_file == earlier_file and rewritten_file != current_file
        assert job.tables[0].read().count() == 3


def test_streaming_gold_matches_nightly_gold(spark, recording):
    expected = query(recording, load_sql_definition("route_daily_metrics"))
    assert_same_rows(incremental.run_stream_daily_metrics(spark, recording), expected)


def test_streaming_gold_is_independent_of_batch_boundaries(
    spark, awkward_recording, tmp_path
):
    layers = Layers.in_scratch(spark)
    start = incremental.start_daily_metrics
    job = StreamTestHarness(
        spark, tmp_path, start, "trip_updates", layers.silver, layers.gold
    )
    rows = read_rows(awkward_recording, "trip_updates")
    for batch in (rows[0::2], rows[1::2], rows[0::3]):
        gold_df = job.deliver(*batch)
    assert_same_rows(
        gold_df, query(awkward_recording, load_sql_definition("route_daily_metrics"))
    )


def test_late_duplicate_reassigns_prediction_to_another_route(spark, tmp_path):
    layers = Layers.in_scratch(spark)
    start = incremental.start_daily_metrics
    job = StreamTestHarness(
        spark, tmp_path, start, "trip_updates", layers.silver, layers.gold
    )
    job.deliver(prediction(T0, 60), prediction(MIDNIGHT))
    next_day_files = layers.gold.data_files(NEXT_DAY)
    gold_df = job.deliver(prediction(T0, 59, route_id="B"))
    assert collect_sorted_tuples(gold_df, "service_date", "route_id") == [
        (DAY, "B"),
        (NEXT_DAY, "A"),
    ]
    assert layers.gold.data_files(NEXT_DAY) == next_day_files


def test_latest_positions_are_independent_of_batch_boundaries(rig, awkward_recording):
    job = rig(
        vehicles.start_latest_positions, "vehicle_positions", vehicles.latest_table
    )
    rows = read_rows(awkward_recording, "vehicle_positions")
    for offset in range(3):
        latest_df = job.deliver(*rows[offset::3])
    assert_same_rows(
        latest_df,
        query(awkward_recording, load_sql_definition("stream_vehicle_latest")),
    )


def test_late_event_merges_sessions_and_inactivity_evicts_state(rig):
    job = rig(
        sessions.start_vehicle_sessions, "vehicle_positions", sessions.sessions_table
    )
    assert job.deliver(position(MIDNIGHT - 300), position(MIDNIGHT + 60)).count() == 2
    merged_df = job.deliver(position(MIDNIGHT, current_status=None))
    assert collect_sorted_tuples(merged_df) == [
        ("v1", MIDNIGHT - 300, MIDNIGHT + 60, 3, 2)
    ]
    job.deliver(position(MIDNIGHT + 5000, vehicle_id="v2"))
    assert job.remembered("vehicle_id") == [("v2",)]


def test_sessions_resume_after_restart_with_different_shuffle_partitions(spark, rig):
    job = rig(
        sessions.start_vehicle_sessions, "vehicle_positions", sessions.sessions_table
    )
    job.deliver(*(position(T0, vehicle_id=f"v{n}") for n in range(20)))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        sessions_df = job.deliver(
            *(position(T0 + 60, vehicle_id=f"v{n}") for n in range(20))
        )
    assert (
        collect_sorted_tuples(sessions_df, "first_seen", "last_seen", "n_reports")
        == [(T0, T0 + 60, 2)] * 20
    )


@pytest.mark.parametrize("restarts", [True, False])
def test_sessions_from_out_of_order_rows_match_batch_result(rig, tmp_path, restarts):
    rng = random.Random(2)
    rows = [
        position(
            T0 + 60 * rng.randrange(20), vehicle_id=f"v{n % 80}", current_status=n % 3
        )
        for n in range(400)
    ]
    job = rig(
        sessions.start_vehicle_sessions, "vehicle_positions", sessions.sessions_table
    )
    sessions_df = job.deliver_all(make_out_of_order_batches(rows, 300), restarts)
    recording = write_recording(tmp_path, vehicle_positions=rows)
    assert_same_rows(
        sessions_df, query(recording, load_sql_definition("stream_vehicle_sessions"))
    )


def test_alert_opens_immediately_accepts_corrections_and_expires_from_state(rig):
    job = rig(alerts.start_late_trip_alerts, "trip_updates", alerts.alerts_table)
    opened_df = job.deliver(prediction(T0, 400), prediction(T0 + 60, 500))
    assert collect_sorted_tuples(opened_df) == [("t1", T0, T0 + 60, 2, 500, None)]
    corrected_df = job.deliver(prediction(T0, 300), prediction(T0 + 360, 0))
    assert collect_sorted_tuples(corrected_df) == [
        ("t1", T0 + 60, T0 + 60, 1, 500, T0 + 360)
    ]
    job.deliver(prediction(T0 + 5000, trip_id="t2"))
    assert job.remembered("trip_id") == [("t2",)]


@pytest.mark.parametrize("restarts", [True, False])
def test_alerts_from_out_of_order_rows_match_batch_result(rig, tmp_path, restarts):
    rng = random.Random(4)
    delays = [0, 300, 301, 400, 500, 900]
    rows = [
        prediction(T0 + 60 * rng.randrange(20), rng.choice(delays), trip_id=f"t{trip}")
        for trip in range(120)
        for _ in range(rng.choice([3, 8, 30]))
    ]
    job = rig(alerts.start_late_trip_alerts, "trip_updates", alerts.alerts_table)
    alerts_df = job.deliver_all(make_out_of_order_batches(rows, 240), restarts)
    recording = write_recording(tmp_path, trip_updates=rows)
    assert_same_rows(
        alerts_df, query(recording, load_sql_definition("stream_late_trip_alerts"))
    )


def test_warnings_join_positions_exactly_once_across_restarts(spark, tmp_path):
    trip_source, position_source = (
        FileStreamSource(spark, tmp_path, name)
        for name in ("trip_updates", "vehicle_positions")
    )
    table = vehicles.sightings_table(spark, str(tmp_path / "table"))
    schedule = Schedule.once(str(tmp_path / "checkpoint"))

    def process_batch(warning_offsets, position_offsets):
        trip_source.add(*(prediction(T0 + offset, 301) for offset in warning_offsets))
        position_source.add(*(position(T0 + offset) for offset in position_offsets))
        job = vehicles.start_late_sightings(
            trip_source.stream(), position_source.stream(), table, schedule
        )
        job.awaitTermination()

    process_batch([0], [-61, -60])
    process_batch([0, 50], [-60, 0, 1])
    process_batch([9000], [9500])
    pairs = collect_sorted_tuples(table.read(), "feed_timestamp", "position_timestamp")
    assert [(a - T0, b - T0) for a, b in pairs] == [(0, -60), (0, 0), (50, 0), (50, 1)]
    state_timestamps = remembered(spark, tmp_path / "checkpoint", "feed_timestamp")
    assert state_timestamps == [(T0 + 9000,), (T0 + 9500,)]


def test_sightings_use_at_most_one_sort_merge_join_with_hot_vehicle_key(
    spark, tmp_path
):
    hot_rows = [position(latitude=41 + n / 1e4) for n in range(600)]
    fleet_rows = [position(vehicle_id=f"v{n}") for n in range(2, 3000)]
    invalid_rows = [
        position(vehicle_id=None),
        position(vehicle_id=""),
        position(latitude=None),
    ]
    warnings = [
        prediction(T0, 301, vehicle_id=name)
        for name in ("v1", "v2", "unseen", "", None)
    ]
    recording = write_recording(
        tmp_path,
        trip_updates=2 * warnings,
        vehicle_positions=2 * (hot_rows + fleet_rows + invalid_rows),
    )
    low_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "16k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, low_broadcast_conf), shuffles.executed_plans(
        spark
    ) as plans:
        sightings_df = vehicles.run_stream_late_vehicle_positions(spark, recording)
    assert collect_sorted_tuples(sightings_df.groupBy("vehicle_id").count()) == [
        ("v1", 600),
        ("v2", 1),
    ]
    assert sum(plan.count("SortMergeJoin") for plan in plans) <= 1
