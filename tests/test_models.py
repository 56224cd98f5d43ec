"""Test model accuracy on holdout data and check for leakage of future data."""

import math
import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from punctua.definitions import load_sql_definition
from punctua.models import DEFAULT_HOLDOUT_FROM, route_clusters, route_shapes
from punctua.models.final_delay import run_final_delay_model
from punctua.models.forecast import run_route_delay_forecast
from punctua.models.late_trip import run_late_trip_classifier
from punctua.operators.days import day_start
from tests.support.compare import (
    assert_same_rows,
    query,
    records,
    collect_sorted_tuples,
)
from tests.support.feeds import to_local_date
from tests.support.rows import T0, position, positions, read_rows, write_recording

HOLDOUT_START = day_start(DEFAULT_HOLDOUT_FROM)


def score_and_validate(job, spark, recording, definition):
    """Run the job, validate its output and return the rows.

    The last column (the model output) must be finite; the others must match the SQL definition.
    """
    result_df = job(spark, recording).checkpoint()
    expected = query(recording, load_sql_definition(definition))
    assert_same_rows(result_df.select(*result_df.columns[:-1]), expected)
    rows = records(result_df)
    assert all(math.isfinite(row[result_df.columns[-1]]) for row in rows)
    return rows


def mean_absolute_error(rows, prediction_col, label_col):
    return fmean(abs(row[prediction_col] - row[label_col]) for row in rows)


def test_final_delay_model_outperforms_feed_baseline(spark, medium_recording):
    rows = score_and_validate(
        run_final_delay_model, spark, medium_recording, "held_out_predictions"
    )
    feed_mae = mean_absolute_error(rows, "feed_delay_sec", "final_delay_sec")
    assert (
        mean_absolute_error(rows, "predicted_delay_sec", "final_delay_sec")
        <= 0.9 * feed_mae
    )


def test_late_trip_classifier_meets_auc_threshold(spark, medium_recording):
    rows = score_and_validate(
        run_late_trip_classifier, spark, medium_recording, "held_out_trips"
    )
    late_scores = [row["late_probability"] for row in rows if row["ended_late"]]
    on_time_scores = [row["late_probability"] for row in rows if not row["ended_late"]]
    assert all(0 <= probability <= 1 for probability in late_scores + on_time_scores)
    assert fmean(a > b for a in late_scores for b in on_time_scores) >= 0.75


def test_forecast_outperforms_naive_baseline(spark, medium_recording):
    rows = score_and_validate(
        run_route_delay_forecast, spark, medium_recording, "held_out_windows"
    )
    naive_mae = mean_absolute_error(rows, "previous_avg_delay_sec", "avg_delay_sec")
    assert (
        mean_absolute_error(rows, "forecast_delay_sec", "avg_delay_sec")
        <= 0.9 * naive_mae
    )


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (run_final_delay_model, "held_out_predictions"),
        (run_late_trip_classifier, "held_out_trips"),
        (run_route_delay_forecast, "held_out_windows"),
    ],
    ids=["final delay", "late trip", "forecast"],
)
@pytest.mark.parametrize(
    "history_from", [0, HOLDOUT_START], ids=["with history", "without"]
)
def test_edge_case_rows_have_finite_scores(
    spark, awkward_recording, tmp_path, job, definition, history_from
):
    rows = read_rows(awkward_recording, "trip_updates")
    filtered_rows = [row for row in rows if row["feed_timestamp"] >= history_from]
    assert score_and_validate(
        job, spark, write_recording(tmp_path, trip_updates=filtered_rows), definition
    )


@pytest.mark.parametrize(
    ("job", "known_at", "key"),
    [
        (run_final_delay_model, "feed_timestamp", ["trip_id", "stop_id"]),
        (run_late_trip_classifier, "cutoff", ["trip_id"]),
        (run_route_delay_forecast, "unix_seconds(window_start) - 1", ["route_id"]),
    ],
    ids=["final delay", "late trip", "forecast"],
)
def test_future_data_does_not_leak_into_earlier_scores(
    spark, small_recording, tmp_path, job, known_at, key
):
    def compute_scores(recording):
        result_df = job(spark, recording)
        rows = collect_sorted_tuples(
            result_df.selectExpr(known_at, *key, result_df.columns[-1])
        )
        return {row[:-1]: row[-1] for row in rows}

    original_scores = compute_scores(small_recording)
    cutoff = sorted(original_scores)[len(original_scores) // 2][0]
    modified_rows = [
        row | {"arrival_delay": 777} if row["feed_timestamp"] > cutoff else row
        for row in read_rows(small_recording, "trip_updates")
    ]
    modified_scores = compute_scores(
        write_recording(tmp_path, trip_updates=modified_rows)
    )
    past_keys = [k for k in original_scores if k[0] <= cutoff]
    assert [modified_scores[k] for k in past_keys] == pytest.approx(
        [original_scores[k] for k in past_keys]
    )
    assert modified_scores != pytest.approx(original_scores)


def test_four_clusters_reduce_within_cluster_variance(spark, medium_recording):
    job = route_clusters.run_route_profile_clusters
    rows = score_and_validate(job, spark, medium_recording, "route_profiles")
    profiles = np.array([[row[band] for band in route_clusters.BANDS] for row in rows])
    clusters = np.array([row["cluster_id"] for row in rows])

    def compute_inertia(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(clusters) == {0, 1, 2, 3}
    assert sum(
        compute_inertia(profiles[clusters == c]) for c in range(4)
    ) <= 0.6 * compute_inertia(profiles)


@pytest.mark.parametrize(
    "shares", [[0.5], [0, 0.5, 0.5, 1], [0] * 500 + [1e-9, 2e-9, 3e-9, 1]]
)
def test_identical_profiles_share_a_cluster_and_no_cluster_is_empty(spark, shares):
    profiles = pa.table(
        {band: pa.array(shares, pa.float64()) for band in route_clusters.BANDS}
    )
    clustered_df = route_clusters.cluster_profiles(spark.createDataFrame(profiles))
    assignments = set(collect_sorted_tuples(clustered_df, "late_night", "cluster_id"))
    assert len(assignments) == len(set(shares))
    assert {cluster for _, cluster in assignments} == set(
        range(min(4, len(set(shares))))
    )


def generate_trip_positions(trip_id, rng, offsets_m):
    """Generate positions for two legs, each curving 400 m from the straight line between stops.

    ``offsets_m`` maps a position's index to an additional northward offset in metres.
    """
    rows = []
    for step in range(41):
        leg, progress = divmod(step / 20, 1)
        east_m = 1500 * step / 20 + rng.gauss(0, 6)
        north_m = (
            400 * math.sin(math.pi * progress)
            + rng.gauss(0, 6)
            + offsets_m.get(step, 0)
        )
        rows.append(
            position(
                T0 + 30 * step,
                trip_id=trip_id,
                vehicle_id=trip_id,
                latitude=1 + north_m / 111_195,
                longitude=1 + east_m / 111_195,
                current_status=2 if progress else 1,
                stop_id=None if step == 7 else f"s{leg + (progress > 0):.0f}",
            )
        )
    return rows


def test_paths_follow_curves_and_only_sustained_detours_are_flagged(spark):
    rng = random.Random(6)
    trip_offsets = {f"usual {n}": {} for n in range(10)}
    trip_offsets |= {
        "faulty": {5: 4000, 30: -3000},
        "detour": dict.fromkeys(range(26, 33), 350),
    }
    rows = [
        row
        for trip_id, offsets_m in trip_offsets.items()
        for row in generate_trip_positions(trip_id, rng, offsets_m)
    ]
    rows.append(position(trip_id="unmapped", route_id="B", stop_id=None))
    map_df = route_shapes.route_map(positions(spark, *rows)).checkpoint()

    trips = collect_sorted_tuples(
        map_df.filter("feature = 'trip'"),
        "trip_id",
        "n_off_path",
        "left_path",
        "left_at",
    )
    assert trips == [
        ("detour", 7, True, T0 + 30 * 26),
        ("faulty", 2, False, None),
        ("unmapped", None, None, None),
        *((f"usual {n}", 0, False, None) for n in range(10)),
    ]
    legs_df = map_df.filter("feature = 'leg'")
    legs = collect_sorted_tuples(
        legs_df, "from_stop_id", "to_stop_id", "n_trips", "geometry"
    )
    assert [leg[:3] for leg in legs] == [("s0", "s1", 12), ("s1", "s2", 12)]
    for *_, wkt in legs:
        vertices = wkt[len("LINESTRING (") : -1].split(",")
        latitudes = [float(vertex.split()[1]) for vertex in vertices]
        assert (max(latitudes) - 1) * 111_195 == pytest.approx(400, abs=25)


def test_low_frequency_branch_is_mapped_and_not_flagged(spark):
    rng = random.Random(7)

    def generate_branch_trip(trip_id, stop_id, north_m):
        rows = generate_trip_positions(
            trip_id, rng, {step: north_m * (step - 20) / 20 for step in range(21, 41)}
        )
        return rows[:21] + [row | {"stop_id": stop_id} for row in rows[21:]]

    rows = [
        row for n in range(100) for row in generate_trip_positions(f"main {n}", rng, {})
    ]
    rows += [
        row
        for n in range(20)
        for row in generate_branch_trip(f"branch {n}", "north", 2000)
    ]
    map_df = route_shapes.route_map(
        positions(spark, *rows, *generate_branch_trip("lost", "south", -2000))
    )
    map_df = map_df.checkpoint()
    legs = collect_sorted_tuples(
        map_df.filter("feature = 'leg'"), "to_stop_id", "n_trips", "is_regular"
    )
    assert legs == [
        ("north", 20, True),
        ("s1", 121, True),
        ("s2", 100, True),
        ("south", 1, False),
    ]
    assert collect_sorted_tuples(map_df.filter("left_path"), "trip_id") == [("lost",)]


def test_injected_detours_are_flagged_with_few_false_positives(spark, medium_recording):
    rows = read_rows(medium_recording, "vehicle_positions")
    rows_by_trip = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["feed_timestamp"]):
        if row["trip_id"] and row["route_id"] and row["vehicle_id"] and row["latitude"]:
            rows_by_trip[row["trip_id"], to_local_date(row["feed_timestamp"])].append(
                row
            )
    # Inject detours into ten trips by shifting twelve mid-trip positions a few km north-east.
    detour_keys = random.Random(8).sample(
        sorted(key for key in rows_by_trip if len(rows_by_trip[key]) > 25), 10
    )
    for row in (row for key in detour_keys for row in rows_by_trip[key][8:20]):
        row["latitude"], row["longitude"] = (
            row["latitude"] + 0.02,
            (row["longitude"] or 0) + 0.03,
        )

    map_rows = records(route_shapes.route_map(positions(spark, *rows)))
    trips = [row for row in map_rows if row["feature"] == "trip"]
    assert {
        (row["trip_id"], row["service_date"]) for row in trips if row["left_path"]
    } >= {*detour_keys}
    assert sum(row["left_path"] is False for row in trips) >= 0.97 * len(trips)
