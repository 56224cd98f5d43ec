"""Correctness tests for operators that distribute a key or spatial region across tasks."""

import math
import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from punctua.operators.joins import tiled_join
from punctua.operators.ordered import with_running_totals
from punctua.operators.spatial import (
    find_points_far_from_lines,
    find_links_within_radius,
    find_pairs_within_radius,
)
from punctua.reports.fleet import stop_dwell_visits
from punctua.session import session_settings
from tests.support import shuffles
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import MIDNIGHT, position, positions

METRES_PER_DEGREE = math.pi * 6_371_000 / 180
NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def great_circle_distance_m(a, b):
    def to_unit_vector(point):
        lat = math.radians(point["latitude"])
        lon = math.radians(point["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2 * 6_371_000 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)
    )


@pytest.mark.parametrize("block", [None, "id div 7"])
def test_running_totals_match_window_functions(spark, block):
    df = spark.range(500).selectExpr(
        "id",
        "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 10 < 9 THEN string(id % 40) END AS key",
        "nullif(hash(id) % 50, 3) AS value",
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = df.select(
        "id",
        F.zeroifnull(F.sum("value").over(preceding_window)).alias("v_before"),
        F.sum("value").over(key_window).alias("v_total"),
        F.max("value").over(preceding_window).alias("m_before"),
    )
    value = F.col("value")
    block = block and F.expr(block)
    with session_settings(spark, NO_COALESCING_CONF):
        actual_df = with_running_totals(
            df, ["key"], ["id"], sums={"v": value}, maxima={"m": value}, block=block
        )
        assert collect_sorted_tuples(
            actual_df, *expected_df.columns
        ) == collect_sorted_tuples(expected_df)


def test_tiled_join_distributes_hot_key_across_tasks(spark):
    left = spark.range(200).selectExpr("least(id, 2) AS key", "id AS a").coalesce(1)
    right = left.withColumnRenamed("a", "b")
    joined_df = tiled_join(left, right, ["key"], tile_rows=5)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left.join(right, "key")
    )
    rows_per_task = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(rows_per_task) < sum(rows_per_task) / 3


def test_tiled_join_counts_keys_once_and_shuffles_each_side_once(spark):
    left = spark.range(20_000).selectExpr("greatest(id, 999) AS key", "id AS a")
    right = spark.range(20_000).selectExpr("id AS key", "id AS b")
    low_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    with session_settings(spark, low_broadcast_conf), shuffles.executed_plans(
        spark
    ) as plans:
        assert len(tiled_join(left, right, ["key"]).collect()) == 20_000
    assert sum(plan.count("Exchange") for plan in plans) == 3


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_tiled_join_matches_inner_join_on_null_duplicate_and_unmatched_keys(
    spark, broadcast_limit
):
    left_keys = [None] * 9 + ["crowded"] * 9 + ["left only"] * 9 + ["", "", "plain"]
    right_keys = [
        None,
        None,
        "crowded",
        "crowded",
        "crowded",
        "",
        "plain",
        "right only",
    ]
    left, right = (
        spark.createDataFrame(
            pa.table({"key": keys, name: [n % 2 for n in range(len(keys))]})
        )
        for name, keys in (("a", left_keys), ("b", right_keys))
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        for a, b in ((left, right), (left.limit(0), right), (left, right.limit(0))):
            assert collect_sorted_tuples(
                tiled_join(a, b, ["key"], tile_rows=2)
            ) == collect_sorted_tuples(a.join(b, "key"))


def test_radius_search_finds_all_pairs_including_near_pole_and_antimeridian(spark):
    rng = random.Random(3)
    points = []
    for lat, lon, spread in [
        (0, 0, 0.01),
        (41, -72, 0.01),
        (-16, 180, 0.01),
        (89.99, 0, 180),
    ]:
        for _ in range(80):
            latitude = lat + rng.uniform(-0.01, 0.01)
            longitude = (lon + rng.uniform(-spread, spread) + 180) % 360 - 180
            points.append(
                {"id": len(points), "latitude": latitude, "longitude": longitude}
            )
    expected = [
        (a["id"], b["id"])
        for a, b in combinations(points, 2)
        if great_circle_distance_m(a, b) <= 400
    ]
    actual_df = find_pairs_within_radius(
        spark.createDataFrame(pa.Table.from_pylist(points)), "id", 400
    )
    assert collect_sorted_tuples(actual_df, "id_a", "id_b") == expected


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = frozenset({a, b, *components.get(a, ()), *components.get(b, ())})
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def test_dense_clusters_yield_sparse_links_with_same_connected_components(spark):
    rng = random.Random(8)

    def make_cluster(size, north_m, east_m):
        for _ in range(size):
            yield [
                (m + rng.uniform(-40, 40)) / METRES_PER_DEGREE
                for m in (north_m, east_m)
            ]

    # One large cluster, plus pairs of small clusters that can connect only via boundary points.
    coords = list(make_cluster(600, -5000, 0))
    for i in range(40):
        coords += [*make_cluster(5, 2000 * i, 0), *make_cluster(5, 2000 * i, 630 + i)]
    points = [
        {"node": n, "latitude": y, "longitude": x} for n, (y, x) in enumerate(coords)
    ]
    nearby_pairs = (
        pair
        for pair in combinations(points, 2)
        if great_circle_distance_m(*pair) <= 600
    )
    all_links = [(a["node"], b["node"]) for a, b in nearby_pairs]
    links = collect_sorted_tuples(
        find_links_within_radius(
            spark.createDataFrame(pa.Table.from_pylist(points)), 600
        )
    )
    assert 41 < len(find_connected_components(all_links)) < 81
    assert find_connected_components(links) == find_connected_components(all_links)
    assert len(links) < 2 * len(points)


def test_line_distance_is_measured_to_segments_not_vertices(spark):
    def make_point(east_m, north_m):
        longitude = (179.99 + east_m / METRES_PER_DEGREE + 180) % 360 - 180
        return {"latitude": north_m / METRES_PER_DEGREE, "longitude": longitude}

    rng = random.Random(4)
    offsets = [(rng.uniform(-300, 5300), rng.uniform(-200, 200)) for _ in range(3000)]
    rows = [
        {"id": n, "line": "A", **make_point(*offset)}
        for n, offset in enumerate(offsets)
    ]
    rows.append({"id": -1, "line": "B", **make_point(0, 0)})
    line = {
        "line": "A",
        "vertices": [make_point(0, 0), make_point(0, 0), make_point(5000, 0)],
    }
    points, lines = (
        spark.createDataFrame(pa.Table.from_pylist(r)) for r in (rows, [line])
    )
    far_ids = [
        n
        for n, (x, y) in enumerate(offsets)
        if math.hypot(max(-x, x - 5000, 0), y) > 100
    ]
    assert collect_sorted_tuples(
        find_points_far_from_lines(points, lines, ["line"], 100), "id"
    ) == list(zip([-1, *far_ids]))


def test_line_distance_search_is_exact_for_any_segment_length(spark):
    def make_point(latitude, east_m=0):
        metres_per_lon_degree = METRES_PER_DEGREE * math.cos(math.radians(latitude))
        return {
            "latitude": float(latitude),
            "longitude": east_m / metres_per_lon_degree,
        }

    end_lats = [0.001, 0.1, 2, 50, -85]
    lines = [
        {"line": n, "vertices": [make_point(0), make_point(end)]}
        for n, end in enumerate(end_lats)
    ]
    rows = [
        {"line": n, "east_m": east_m, **make_point(latitude, east_m)}
        for n, end in enumerate(end_lats)
        for latitude in (0, end)
        for east_m in (-101, -99, 99, 101)
    ]
    points, lines = (
        spark.createDataFrame(pa.Table.from_pylist(r)) for r in (rows, lines)
    )
    expected = sorted(
        (row["line"], row["east_m"]) for row in rows if abs(row["east_m"]) > 100
    )
    assert (
        collect_sorted_tuples(
            find_points_far_from_lines(points, lines, ["line"], 100), "line", "east_m"
        )
        == expected
    )


def test_dwell_visit_spans_multiple_day_boundaries(spark):
    times = range(MIDNIGHT - 900, MIDNIGHT + 2 * 86_400 + 900, 300)
    in_transit = position(MIDNIGHT - 1, vehicle_id="v2", current_status=2)
    rows = [
        *map(position, times),
        in_transit,
        *(position(t, vehicle_id="v2") for t in times[:6]),
    ]
    visits_df = stop_dwell_visits(positions(spark, *rows))
    assert collect_sorted_tuples(visits_df, "vehicle_id", "arrived", "n_fixes") == [
        ("v1", times[0], len(times)),
        ("v2", times[0], 3),
        ("v2", MIDNIGHT, 3),
    ]
