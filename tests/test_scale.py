"""Scalability tests for data skew, scan pruning and idempotent task retries."""

import multiprocessing
import random
import re
from concurrent.futures import ProcessPoolExecutor
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from punctua.operators.days import day_end, day_start, filter_by_service_dates
from punctua.operators.landing_lines import feed_lines, parse_lines
from punctua.operators.metrics import gold_from_landed, route_window_delay
from punctua.operators.validation import inspect_files
from punctua.plans.gold import rebuild_days
from punctua.plans.layers import Layers
from punctua.reports.trips import final_stop_delays
from punctua.sources.landing_folder import LandingFolder
from punctua.sources.partitioned_table import DayTable
from punctua.sources.recording import Recording
from tests.support.compare import collect_sorted_tuples
from tests.support.event_log import trace_jobs
from tests.support.rows import (
    DAY,
    MIDNIGHT,
    T0,
    make_df,
    prediction,
    make_predictions_df,
    read_rows,
    write_recording,
)

# One or two jobs for each grouping, sorting or join pattern the library applies to landed rows.
TRACED_JOBS = [
    "route_daily_metrics",
    "stop_daily_metrics",
    "silver_reject_audit",
    "final_stop_delays",
    "prediction_revision_history",
    "knock_on_delay",
    "watermark_loss_audit",
    "prediction_position_match",
    "stop_dwell_visits",
    "nearby_stop_pairs",
    "final_delay_model",
    "stream_silver_append",
    "stream_vehicle_sessions",
    "stream_late_trip_alerts",
    "stream_late_vehicle_positions",
]


def add_key_skew(rows, make_overrides):
    """Skew rows so a third are conflicting duplicates and another third share each hot ID."""
    rng = random.Random(1)
    hot_ids = {"trip_id": "hot", "route_id": "hot", "vehicle_id": "hot"}
    hot_stop = {"stop_id": "hot"}
    skewed = [
        row | rng.choice([hot_ids, {}]) | rng.choice([hot_stop, {}]) for row in rows
    ]
    base_row = rows[len(rows) // 2] | hot_ids | hot_stop | {"current_status": 1}
    return skewed + [base_row | make_overrides(n) for n in range(len(rows) // 2)]


@pytest.fixture(scope="module")
def trace(medium_recording, tmp_path_factory):
    trip_updates = read_rows(medium_recording, "trip_updates")
    positions = read_rows(medium_recording, "vehicle_positions")
    recording = write_recording(
        tmp_path_factory.mktemp("hot"),
        trip_updates=add_key_skew(trip_updates, lambda n: {"arrival_delay": n}),
        vehicle_positions=add_key_skew(positions, lambda n: {"latitude": 41 + n / 1e6}),
    )
    trace_dir = tmp_path_factory.mktemp("trace")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(trace_jobs, TRACED_JOBS, recording, trace_dir).result()


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("job", TRACED_JOBS)
def test_hot_keys_do_not_cause_task_skew(trace, job):
    large_stages = [
        counts for counts in trace.rows_read[job].values() if sum(counts) > 3000
    ]
    assert large_stages
    assert max(max(counts) / sum(counts) for counts in large_stages) < 0.25


def test_jobs_avoid_cartesian_and_nested_loop_joins(trace):
    assert trace.plans
    assert not [
        text for text in trace.plans if "Cartesian" in text or "NestedLoop" in text
    ]


def test_silver_write_shuffles_once(trace):
    plans = [
        text
        for text in trace.plans
        if re.search(r"Arguments: \S+/silver/trip_updates,", text)
    ]
    assert plans[0].count(") Exchange") == 1


def test_route_window_delay_prunes_columns_and_shuffles_once(
    spark, small_recording, plan
):
    text = plan(route_window_delay(Recording(spark, small_recording).trip_updates()))
    assert "trip_id" not in text and "stop_id" not in text and "landed_at" not in text
    assert "IsNotNull(route_id)" in text
    assert text.count(") Exchange") == 1


def test_final_stop_delays_shuffles_once(spark, small_recording, plan):
    text = plan(final_stop_delays(Recording(spark, small_recording).trip_updates()))
    assert text.count(") Exchange") == 1


def test_service_date_filter_is_pushed_down_as_ranges(spark, small_recording, plan):
    days = [date(2026, 10, 20), date(2026, 10, 21), date(2026, 11, 5)]
    text = plan(
        gold_from_landed(
            filter_by_service_dates(
                Recording(spark, small_recording).trip_updates(), days
            )
        )
    )
    (pushed_filters,) = (
        line for line in text.splitlines() if line.startswith("PushedFilters")
    )
    assert f"LessThanOrEqual(feed_timestamp,{day_end(days[1])})" in pushed_filters
    assert f"GreaterThanOrEqual(feed_timestamp,{day_start(days[2])})" in pushed_filters


def test_service_date_filter_prunes_partitions(spark, plan):
    layers = Layers.in_scratch(spark)
    predictions_df = make_predictions_df(spark, prediction(T0), prediction(MIDNIGHT))
    rebuild_days(predictions_df, layers.silver, layers.gold)
    text = plan(layers.silver.read().filter(F.col("service_date") == DAY))
    (filters,) = (
        line for line in text.splitlines() if line.startswith("PartitionFilters")
    )
    assert str(DAY) in filters


def test_validation_and_parsing_avoid_python_udfs_and_shuffles(
    spark, small_recording, plan
):
    files_df = spark.read.parquet(
        Recording(spark, small_recording).path("landing_files")
    )
    for text in (
        plan(inspect_files(files_df)),
        plan(parse_lines(feed_lines(files_df))),
    ):
        assert "Python" not in text and "Arrow" not in text and "Exchange" not in text


def inject_task_failures(df):
    """Wrap ``df`` so each task fails its first attempt after emitting all of its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(fail_once, df.schema)


def test_task_retries_do_not_duplicate_landing_files(spark, tmp_path):
    rows = [
        {
            "folder_date": DAY,
            "file_name": f"trip_updates_{n}.json",
            "content": f"line {n}",
        }
        for n in range(20)
    ]
    files_df = make_df(spark, "landing_files", rows).drop("modified_at")
    landing = LandingFolder(spark, str(tmp_path))
    assert landing.write(inject_task_failures(files_df)) == 20
    assert collect_sorted_tuples(
        landing.files().drop("modified_at")
    ) == collect_sorted_tuples(files_df)


def test_task_retries_do_not_duplicate_table_rows(spark, tmp_path):
    df = spark.range(1000).withColumn("service_date", F.lit(DAY))
    table = DayTable(spark, str(tmp_path), df.schema)
    assert table.replace(inject_task_failures(df), [DAY], even=True) == [DAY]
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)
