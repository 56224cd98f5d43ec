"""Test that prediction history reuses the range partitioning from deduplication.

All predictions for a stop call (service date, trip and stop) stay in the same partition.
"""

import pytest

from punctua.operators import ordered
from punctua.plans import revisions
from punctua.session import session_settings
from tests.support import shuffles
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import (
    DAY,
    MIDNIGHT,
    NEXT_DAY,
    T0,
    prediction,
    make_predictions_df,
)

N_DAYS, N_TRIPS, N_SNAPSHOTS = 4, 100, 10
N_ROWS = N_DAYS * N_TRIPS * N_SNAPSHOTS
RANGE_ROWS, N_RANGES = 600, 7


def make_revised_predictions():
    return [
        prediction(T0 + 86_400 * day + 30 * snapshot, snapshot, trip_id=f"t{trip}")
        for day in range(N_DAYS)
        for snapshot in range(N_SNAPSHOTS)
        for trip in range(N_TRIPS)
    ]


@pytest.fixture(autouse=True)
def small_ranges(monkeypatch):
    monkeypatch.setattr(ordered, "RANGE_ROWS", RANGE_ROWS)


def test_history_write_uses_one_shuffle_and_one_sort(spark, tmp_path):
    history = revisions.history_table(spark, str(tmp_path))
    with shuffles.executed_plans(spark) as plans:
        revisions.build_history(
            make_predictions_df(spark, *make_revised_predictions()), history
        )
    assert (plans[-1].count("Exchange"), plans[-1].count("Sort")) == (1, 1)
    assert history.read().count() == N_ROWS


def test_versioning_adds_partitions_to_bound_partition_size(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        versions_df = revisions.build_prediction_versions(
            make_predictions_df(spark, *make_revised_predictions())
        )
        partition_sizes = versions_df.rdd.glom().map(len).collect()
    assert len(partition_sizes) == N_RANGES
    assert max(partition_sizes) < 1.5 * RANGE_ROWS


def test_hot_key_is_deduplicated_before_range_partitioning(spark):
    hot_key_rows = [prediction(T0 + n % 100, n, trip_id="hot") for n in range(3000)]
    versions_df = revisions.build_prediction_versions(
        make_predictions_df(spark, *make_revised_predictions(), *hot_key_rows)
    )
    assert shuffles.measure_sort_rows(versions_df) == [N_ROWS + 100]
    hot_key_df = versions_df.filter("trip_id = 'hot'")
    assert collect_sorted_tuples(hot_key_df, "version_no", "delay_sec") == [
        (n + 1, n) for n in range(100)
    ]


def test_versioning_handles_duplicates_missing_fields_and_invalid_timestamps(spark):
    out_of_range_timestamp = 1_000_000 * T0
    rows = [
        prediction(MIDNIGHT - 3, 5),
        prediction(MIDNIGHT - 3, 1, stop_sequence=None),
        prediction(MIDNIGHT - 2, None, departure_delay=5),
        prediction(MIDNIGHT - 1, 9),
        prediction(MIDNIGHT, 9),
        prediction(delay=7, feed_timestamp=None),
        prediction(delay=8, feed_timestamp=out_of_range_timestamp),
        prediction(delay=None),
        *(prediction(**{name: None}) for name in ("trip_id", "stop_id", "route_id")),
        *(prediction(**{name: ""}) for name in ("trip_id", "stop_id")),
    ]
    assert collect_sorted_tuples(
        revisions.build_prediction_versions(make_predictions_df(spark, *rows, *rows))
    ) == [
        (DAY, "t1", "s1", 1, 5, MIDNIGHT - 3, MIDNIGHT - 1, 2),
        (DAY, "t1", "s1", 2, 9, MIDNIGHT - 1, None, 1),
        (NEXT_DAY, "t1", "s1", 1, 9, MIDNIGHT, None, 1),
        (None, "t1", "s1", 1, 7, None, out_of_range_timestamp, 1),
        (None, "t1", "s1", 2, 8, out_of_range_timestamp, None, 1),
    ]
    assert (
        collect_sorted_tuples(
            revisions.build_prediction_versions(make_predictions_df(spark))
        )
        == []
    )
