"""Tests that evicting tracker state does not affect results for rows that can still arrive."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from punctua.functions.clock import DAY_SEC
from punctua.streaming.alerts import AlertTracker
from punctua.streaming.memory import Watermark
from punctua.streaming.sessions import SessionTracker
from tests.support.compare import collect_sorted_tuples

GAP_SEC = 3
WATERMARKS = [DAY_SEC - 4, DAY_SEC + 5]


@pytest.fixture(scope="module")
def spans(spark):
    """Generate a few random reports near a day boundary for each of 1,000 keys."""
    rng = random.Random(3)
    reports = [
        {
            "key": str(key),
            "first_seen": DAY_SEC + rng.randint(-10, 10),
            "value": rng.choice([0, 300, 301, 500]),
            "is_prompt": rng.random() < 0.5,
        }
        for key in range(1000)
        for _ in range(rng.randint(1, 15))
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(reports))
    return df.withColumns({"last_seen": F.col("first_seen"), "n": F.lit(1)})


def assert_state_eviction_is_safe(tracker, spans_df, watermark):
    """Assert that two batches with state eviction in between match a single pass.

    The first batch holds all rows behind the watermark plus some others; the second holds the rest.
    """

    def collect_results(df):
        return set(collect_sorted_tuples(tracker.results(tracker.combined(df))))

    in_first_batch = (F.col("first_seen") < watermark) | F.col("is_prompt")
    first_df = spans_df.filter(in_first_batch)
    second_df = spans_df.filter(~in_first_batch).drop("is_prompt")
    state_df = tracker.still_open(
        tracker.combined(first_df), Watermark(watermark)
    ).checkpoint()
    assert state_df.filter(F.col("last_seen") + GAP_SEC < watermark).isEmpty()

    finalized = collect_results(first_df) - collect_results(state_df)
    assert finalized | collect_results(
        state_df.unionByName(second_df)
    ) == collect_results(spans_df)


@pytest.mark.parametrize("watermark", WATERMARKS)
def test_alerts_resume_from_retained_state(spans, watermark):
    readings_df = spans.withColumnsRenamed(
        {"key": "trip_id", "value": "peak_delay_sec", "n": "n_readings"}
    )
    assert_state_eviction_is_safe(AlertTracker(GAP_SEC), readings_df, watermark)


@pytest.mark.parametrize("watermark", WATERMARKS)
def test_sessions_resume_from_retained_state(spans, watermark):
    reports_df = spans.withColumnsRenamed(
        {"key": "vehicle_id", "value": "n_stopped", "n": "n_reports"}
    )
    assert_state_eviction_is_safe(SessionTracker(GAP_SEC), reports_df, watermark)
