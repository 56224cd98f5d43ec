"""Tests that a deployment runs the live view and the daily job concurrently."""

from threading import Barrier

import pytest

from punctua.sources.recording import Recording
from punctua.sources.serving_table import ServingTable
from punctua.streaming import end_to_end
from punctua.streaming.runner import start_foreach_batch


def test_live_view_runs_concurrently_and_completes_when_daily_job_fails(
    spark, awkward_recording, tmp_path, monkeypatch
):
    barrier = Barrier(2, timeout=120)
    batch_counts = []

    def count_batch(batch_df):
        barrier.wait()
        batch_counts.append(batch_df.count())

    def start_count_query(stream_df, _table, schedule):
        return start_foreach_batch(stream_df, count_batch, schedule)

    def fail_daily_job(*_):
        barrier.wait()
        raise OSError("made-up failure of the daily job")

    monkeypatch.setattr(end_to_end, "start_live_delay", start_count_query)
    monkeypatch.setattr(end_to_end, "process_requests", fail_daily_job)
    deployment = end_to_end.Deployment(
        spark, str(tmp_path), ServingTable(spark, "unused")
    )
    original_conf = spark.conf.getAll
    with pytest.raises(OSError, match="made-up"):
        deployment.catch_up(
            Recording(spark, awkward_recording).stream("feed_snapshots")
        )
    assert len(batch_counts) == 1 and batch_counts[0] > 0
    assert spark.conf.getAll == original_conf
