"""Test that deduplication uses bounded range partitions, even with few shuffle partitions set."""

import itertools
import random
import uuid

import pyarrow.parquet as pq
import pytest

from punctua.operators import ordered
from punctua.operators.cleaning import (
    PREDICTION_KEY,
    PREDICTION_ORDER,
    clean_predictions,
    filter_complete_predictions,
)
from punctua.plans import summaries
from punctua.plans.gold import rebuild_days
from punctua.plans.layers import Layers
from punctua.reports.routes import network_delay_rollup
from punctua.session import session_settings
from punctua.sources.recording import Recording
from punctua.streaming import incremental
from punctua.streaming.runner import Schedule
from tests.support import shuffles
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import T0, prediction, make_predictions_df, write_recording

N_DAYS = 4
N_SNAPSHOTS = 10
N_TRIPS = 10
N_STOPS = 10
N_ROWS = N_DAYS * N_SNAPSHOTS * N_TRIPS * N_STOPS
RANGE_ROWS, N_RANGES = 600, 7

SINGLE_PARTITION_CONF = {"spark.sql.shuffle.partitions": "1"}
NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_feed_rows():
    rng = random.Random(1)
    for day in range(N_DAYS):
        trips = [rng.randbytes(8).hex() for _ in range(N_TRIPS)]
        for snapshot in range(N_SNAPSHOTS):
            timestamp = T0 + 86_400 * day + 30 * snapshot
            for trip in trips:
                delay = rng.randrange(600)
                for n in range(N_STOPS):
                    yield prediction(
                        timestamp, delay, trip_id=trip, stop_id=f"s{n}", stop_sequence=n
                    )


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = write_recording(
        tmp_path_factory.mktemp("feed"), trip_updates=list(generate_feed_rows())
    )
    return Recording(spark, folder)


@pytest.fixture(autouse=True)
def small_ranges(monkeypatch):
    monkeypatch.setattr(ordered, "RANGE_ROWS", RANGE_ROWS)


def test_range_deduplication_is_correct_and_balanced_with_hot_keys(spark):
    hot_key_rows = [prediction(T0, n, stop_sequence=n % 3 or None) for n in range(3000)]
    null_ts_rows = [row | {"feed_timestamp": None} for row in hot_key_rows]
    conflicts = [
        row | {"arrival_delay": 300} for row in list(generate_feed_rows())[::9]
    ]
    df = filter_complete_predictions(
        make_predictions_df(
            spark, *generate_feed_rows(), *hot_key_rows, *null_ts_rows, *conflicts
        )
    )
    df = df.select(*PREDICTION_KEY, *PREDICTION_ORDER)
    deduped_df = ordered.first_per_key_range_partitioned(
        df, PREDICTION_KEY, PREDICTION_ORDER
    )
    expected_df = ordered.first_per_key(df, PREDICTION_KEY, PREDICTION_ORDER)
    assert sorted(deduped_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )
    assert shuffles.measure_sort_rows(deduped_df) == [N_ROWS + len(conflicts) + 2]
    assert max(deduped_df.rdd.glom().map(len).collect()) < 1.5 * RANGE_ROWS


def test_daily_metrics_merge_backlog_using_range_partitions(spark, feed, tmp_path):
    layers = Layers.in_scratch(spark)
    schedule = Schedule.once(str(tmp_path))
    with session_settings(spark, SINGLE_PARTITION_CONF):
        stream_df = feed.stream("trip_updates")
        query = incremental.start_daily_metrics(
            stream_df, layers.silver, layers.gold, schedule
        )
        query.awaitTermination()
    assert N_RANGES in shuffles.get_task_counts(spark, str(query.runId))
    assert (
        collect_sorted_tuples(layers.gold.read(), "n_predictions")
        == [(N_ROWS // N_DAYS,)] * N_DAYS
    )


def test_cleaning_shuffles_fewer_bytes_than_hash_partitioning(feed):
    df = filter_complete_predictions(feed.trip_updates()).select(
        *PREDICTION_KEY, *PREDICTION_ORDER
    )
    baseline_df = ordered.first_per_key(df, PREDICTION_KEY, PREDICTION_ORDER)
    clean_df = clean_predictions(feed.trip_updates())
    assert shuffles.measure_shuffle_bytes(
        clean_df
    ) < 0.8 * shuffles.measure_shuffle_bytes(baseline_df)


def test_id_sketches_are_built_using_range_partitions(spark, feed, tmp_path):
    table = summaries.id_sketch_table(spark, str(tmp_path))
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(spark, SINGLE_PARTITION_CONF):
            summaries.build_id_sketches(feed.trip_updates(), table)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert N_RANGES in shuffles.get_task_counts(spark, job_group)
    assert (
        collect_sorted_tuples(table.read(), "n_predictions")
        == [(N_ROWS // N_DAYS,)] * N_DAYS
    )


def test_silver_append_processes_backlog_using_range_partitions(spark, feed, tmp_path):
    silver = Layers.in_scratch(spark).silver
    schedule = Schedule.once(str(tmp_path))
    with session_settings(spark, SINGLE_PARTITION_CONF):
        query = incremental.start_silver_append(
            feed.stream("trip_updates"), silver, schedule
        )
        query.awaitTermination()
    assert N_RANGES in shuffles.get_task_counts(spark, str(query.runId))
    assert silver.read().count() == N_ROWS


def test_backfill_does_not_write_one_file_per_task_and_day(spark, feed, tmp_path):
    layers = Layers.at(
        spark, *(str(tmp_path / name) for name in ("silver", "gold", "staging"))
    )
    with session_settings(spark, NO_COALESCING_CONF):
        rebuild_days(feed.trip_updates(), layers.silver, layers.gold)
    assert len(list((tmp_path / "silver").rglob("*.parquet"))) < N_RANGES + N_DAYS
    assert layers.silver.read().count() == N_ROWS


def test_rollup_shuffles_few_partial_aggregates_per_trip(spark, feed):
    with session_settings(spark, NO_COALESCING_CONF):
        shuffle_counts = shuffles.measure_shuffle_rows(
            network_delay_rollup(feed.trip_updates())
        )
    _, (_, n_trip_sums), *_ = reversed(shuffle_counts)
    assert n_trip_sums < (N_RANGES + N_DAYS) * N_TRIPS


def test_backfill_clusters_rows_by_trip_within_files(spark, feed, tmp_path):
    layers = Layers.at(
        spark, *(str(tmp_path / name) for name in ("silver", "gold", "staging"))
    )
    rebuild_days(feed.trip_updates(), layers.silver, layers.gold)
    paths = (tmp_path / "silver").rglob("*.parquet")
    trip_ids_per_file = [pq.read_table(path)["trip_id"].to_pylist() for path in paths]
    assert sum(map(len, trip_ids_per_file)) == N_ROWS
    for trip_ids in trip_ids_per_file:
        assert len(list(itertools.groupby(trip_ids))) == len(set(trip_ids))


def test_cleaning_shuffles_fewer_bytes_than_key_first_column_order(spark):
    rng = random.Random(1)
    trips = [
        (rng.randbytes(5).hex(), rng.sample(range(10_000, 99_999), 8))
        for _ in range(500)
    ]
    landed_rows = (
        prediction(
            T0, rng.randrange(200), trip_id=trip, stop_id=str(stop), stop_sequence=n
        )
        for trip, stops in trips
        for n, stop in enumerate(stops)
    )
    df = make_predictions_df(spark, *landed_rows)
    key_first_df = filter_complete_predictions(df).select(
        *PREDICTION_KEY, *PREDICTION_ORDER
    )
    baseline_df = ordered.first_per_key_range_partitioned(
        key_first_df, PREDICTION_KEY, PREDICTION_ORDER
    )
    clean_df = clean_predictions(df)
    assert shuffles.measure_shuffle_bytes(
        clean_df
    ) < 0.95 * shuffles.measure_shuffle_bytes(baseline_df)
    assert collect_sorted_tuples(
        clean_df.drop("service_date")
    ) == collect_sorted_tuples(baseline_df)


def test_cleaning_does_not_buffer_large_input_split_for_shuffle(spark, monkeypatch):
    monkeypatch.setattr(ordered, "RANGE_ROWS", 2)
    df = make_predictions_df(spark, *(prediction(T0 + n // 2, n) for n in range(420)))
    clean_df = clean_predictions(df.coalesce(1))
    assert shuffles.measure_buffered_rows(clean_df) == 0
    assert sorted(row.delay_sec for row in clean_df.collect()) == list(range(0, 420, 2))


def test_partition_count_scales_with_row_count_for_small_input_splits(
    spark, monkeypatch
):
    monkeypatch.setattr(ordered, "RANGE_ROWS", 2)
    deduped_df = ordered.first_per_key_range_partitioned(
        spark.range(0, 420, 1, 105), ["id"], ["id"]
    )
    assert deduped_df.rdd.getNumPartitions() == 211
