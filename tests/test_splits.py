"""Tests that feed rows are read in small input splits even if the session allows larger ones."""

import random
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from punctua.catalog import recording_jobs
from punctua.models import final_delay
from punctua.plans.layers import Layers
from punctua.session import session_settings
from punctua.sources.recording import Recording
from punctua.streaming import incremental
from punctua.streaming.runner import Schedule
from tests.support.rows import T0, make_arrow_table, prediction
from tests.support.shuffles import get_task_counts

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
N_ROWS, N_SPLITS = 2000, 3

SORTING_JOBS = [
    "knock_on_delay",
    "distinct_trips_by_period",
    "idempotent_backfill",
    "on_time_performance",
    "segment_delay_gain",
    "trip_delay_summary",
    "network_delay_rollup",
]


@pytest.fixture(scope="module")
def bulky_recording(tmp_path_factory):
    """Write 20 MB of predictions, using artificially long vehicle IDs to keep the row count low."""
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("bulky")
    rows = (
        prediction(T0 + n, vehicle_id=rng.randbytes(5000).hex()) for n in range(N_ROWS)
    )
    table = make_arrow_table("trip_updates", rows)
    pq.write_table(
        table, path / "trip_updates.parquet", row_group_size=50, compression="none"
    )
    pq.write_table(make_arrow_table("run_requests", []), path / "run_requests.parquet")
    return str(path)


@pytest.fixture(autouse=True)
def one_task_per_stage(spark):
    conf = {
        MAX_PARTITION_BYTES_KEY: "128m",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.shuffle.partitions": "1",
    }
    with session_settings(spark, conf):
        yield


def test_small_splits_preserve_all_rows_and_session_state(spark, bulky_recording):
    original_conf = spark.conf.getAll
    df = Recording(spark, bulky_recording).trip_updates()
    assert (df.rdd.getNumPartitions(), df.count()) == (N_SPLITS, N_ROWS)
    assert df.sparkSession is spark and spark.conf.getAll == original_conf
    assert not [
        table for table in spark.catalog.listTables("global_temp") if table.namespace
    ]


def test_respects_smaller_session_split_size(spark, bulky_recording):
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: "2MB"}):
        df = Recording(spark, bulky_recording).trip_updates()
        assert df.rdd.getNumPartitions() == 10


def test_read_succeeds_when_launch_config_is_set_after_startup(spark, bulky_recording):
    session = SparkSession.builder.config("spark.executor.cores", "3").getOrCreate()
    assert Recording(session, bulky_recording).trip_updates().count() == N_ROWS


@pytest.mark.parametrize("job", SORTING_JOBS)
def test_job_sorts_in_small_splits(spark, bulky_recording, job):
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        recording_jobs()[job](spark, bulky_recording).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert N_SPLITS in get_task_counts(spark, job_group_id)


def test_daily_metrics_sort_backlog_in_small_splits(spark, bulky_recording, tmp_path):
    layers = Layers.in_scratch(spark)
    schedule = Schedule.once(str(tmp_path))
    stream_df = Recording(spark, bulky_recording).stream("trip_updates")
    query = incremental.start_daily_metrics(
        stream_df, layers.silver, layers.gold, schedule
    )
    query.awaitTermination()
    assert N_SPLITS in get_task_counts(spark, str(query.runId))
    assert layers.gold.read().first().n_predictions == N_ROWS


def test_silver_append_sorts_backlog_in_small_splits(spark, bulky_recording, tmp_path):
    silver = Layers.in_scratch(spark).silver
    stream_df = Recording(spark, bulky_recording).stream("trip_updates")
    query = incremental.start_silver_append(
        stream_df, silver, Schedule.once(str(tmp_path))
    )
    query.awaitTermination()
    assert N_SPLITS in get_task_counts(spark, str(query.runId))
    assert silver.read().count() == N_ROWS


def test_delay_model_trains_on_small_splits(spark, bulky_recording, monkeypatch):
    partition_sizes = []

    def record_partition_sizes(training_df, _features, _target):
        partition_sizes.extend(training_df.rdd.glom().map(len).collect())

    monkeypatch.setattr(final_delay, "fit_robust", record_partition_sizes)
    df = spark.read.parquet(f"{bulky_recording}/trip_updates.parquet")
    examples_df = final_delay.delay_examples(df.withColumn("route_id", df.vehicle_id))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64m"}):
        final_delay.FinalDelayModel.fit(examples_df)
    assert sum(partition_sizes) == N_ROWS - 1
    assert max(partition_sizes) < 0.6 * N_ROWS
