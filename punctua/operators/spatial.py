"""Distance joins that use a spatial grid index to compare only nearby candidates.

3D space is divided into cubes, and rows are joined on the cubes they fall in or overlap. A chord
is never longer than its arc, so no match is missed, and unlike a latitude/longitude grid this
works at the poles and across the antimeridian.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctua.functions.geo import cartesian_m, distance_m
from punctua.operators.joins import tiled_join
from punctua.sources.workspace import materialized

Vector = Sequence[Column]

_POINT = ["latitude", "longitude"]
_POINT_A = ["latitude_a", "longitude_a"]
_POINT_B = ["latitude_b", "longitude_b"]
_CUBE = ["cube_x", "cube_y", "cube_z"]

# Prevents floating-point error from pushing a point on the search boundary out of its cubes.
_TOLERANCE_M = 0.01

# Finer cubes leave fewer cube pairs to check point by point; coarser ones group more points.
_CUBES_PER_RADIUS = 8

# Scale factor between grid levels, and therefore the maximum number of segments per polyline edge.
_GRID_STEP = 16


def find_pairs_within_radius(
    points: DataFrame, id_col: str, radius_m: float
) -> DataFrame:
    """Return each unique pair of points at most ``radius_m`` apart, with its ``distance_m``.

    ``points`` has a unique ``id_col``, ``latitude`` and ``longitude``; the result has these columns
    with the suffixes ``_a`` and ``_b``, where ``_a`` has the smaller id.
    """
    width_m = 2 * (radius_m + _TOLERANCE_M)
    indexed = _assign_cube(
        _select_with_suffix(points, id_col, "a"), cartesian_m(*_POINT_A), width_m
    )
    probes = _explode_to_nearest_cubes(
        _select_with_suffix(points, id_col, "b"), cartesian_m(*_POINT_B), width_m
    )
    return (
        tiled_join(indexed, probes, _CUBE)
        .filter(F.col(f"{id_col}_a") < F.col(f"{id_col}_b"))
        .withColumn("distance_m", distance_m(*_POINT_A, *_POINT_B))
        .filter(F.col("distance_m") <= radius_m)
        .drop(*_CUBE)
    )


def find_links_within_radius(points: DataFrame, radius_m: float) -> DataFrame:
    """Return ``node`` edges (``a``, ``b``) with the same connectivity as all pairs in the radius.

    The edge count is linear in the number of points, regardless of density. All points in a small
    cube are within the radius of each other, so each is linked to the cube's leader (its minimum
    node), and the neighbour search runs only on leaders. Two leaders just outside the radius are
    still linked if any pair of their points is within it.
    """
    width_m = radius_m / _CUBES_PER_RADIUS
    indexed = _assign_cube(points, cartesian_m(*_POINT), width_m)
    leader = F.min(F.struct("node", *_POINT)).alias("leader")
    cube_leaders = materialized(indexed.groupBy(*_CUBE).agg(leader))
    members = indexed.join(cube_leaders, _CUBE).withColumn(
        "leader", F.col("leader.node")
    )

    # Pad the radius, since each point is less than two cube widths from its leader.
    candidates = find_pairs_within_radius(
        cube_leaders.select("leader.*"), "node", radius_m + 4 * width_m
    )
    leaders_in_radius = (F.col("distance_m") <= radius_m).alias("in_reach")
    candidates = materialized(candidates.select("node_a", "node_b", leaders_in_radius))
    members_in_radius = distance_m(*_POINT_A, *_POINT_B) <= radius_m
    members_a, members_b = (
        _select_with_suffix(members, "leader", suffix) for suffix in "ab"
    )
    indirect = (
        candidates.filter("NOT in_reach")
        .join(members_a, F.expr("leader_a = node_a"))
        .join(members_b, F.expr("leader_b = node_b") & members_in_radius, "left_semi")
    )
    cols = ["node_a", "node_b"]
    cube_edges = (
        candidates.filter("in_reach")
        .select(*cols)
        .union(indirect.select(*cols).distinct())
    )
    return members.select("node", "leader").union(cube_edges).toDF("a", "b")


def find_points_far_from_lines(
    points: DataFrame, lines: DataFrame, key: Sequence[str], radius_m: float
) -> DataFrame:
    """Return the points more than ``radius_m`` from every polyline with the same ``key``.

    A line's ``vertices`` is an array of points joined by straight edges. Longer edges are indexed
    on coarser grids, so the number of cubes per edge is bounded regardless of its length. There
    are only a few grid levels, and each processes just the points left unmatched by finer ones.
    """
    segments = materialized(
        _explode_to_bounding_cubes(
            _split_into_segments(lines, key, 4 * radius_m), radius_m + _TOLERANCE_M
        )
    )
    widths_m = sorted(
        row.width_m for row in segments.select("width_m").distinct().collect()
    )

    position = _vector_from_columns("position")
    offset = _subtract(position, _vector_from_columns("middle"))
    projection_m = _dot(offset, _vector_from_columns("heading"))
    overshoot_m = F.greatest(F.abs(projection_m) - F.col("half_m"), F.lit(0.0))
    in_radius = _squared_norm(offset) - projection_m**2 + overshoot_m**2 <= radius_m**2
    same_cube = [
        F.col(f"point.{name}") == F.col(f"piece.{name}") for name in (*key, *_CUBE)
    ]

    unmatched = points.withColumns(_vector_to_columns("position", cartesian_m(*_POINT)))
    for width_m in widths_m:
        indexed = _assign_cube(unmatched, position, width_m).alias("point")
        grid_segments = segments.filter(F.col("width_m") == width_m).alias("piece")
        unmatched = indexed.join(grid_segments, [*same_cube, in_radius], "left_anti")
    return unmatched.select(*points.columns)


def _select_with_suffix(points: DataFrame, id_col: str, suffix: str) -> DataFrame:
    return points.select(*(F.col(c).alias(f"{c}_{suffix}") for c in (id_col, *_POINT)))


def _split_into_segments(
    lines: DataFrame, key: Sequence[str], min_width_m: float
) -> DataFrame:
    """Split lines into segments (``middle``, ``heading``, ``half_m``) that fit grid ``width_m``."""
    n_edges = F.size("vertices") - 1
    edges = F.arrays_zip(
        F.slice("vertices", 1, n_edges).alias("start"),
        F.slice("vertices", 2, n_edges).alias("end"),
    )
    start, end = (
        cartesian_m(f"{v}.latitude", f"{v}.longitude") for v in ("start", "end")
    )
    origin = _vector_from_columns("origin")
    delta = _vector_from_columns("course")
    length_m = F.col("length_m")
    grid_level = F.floor(
        F.log(float(_GRID_STEP), F.greatest(length_m / min_width_m, F.lit(1.0)))
    )
    n_segments = F.floor(length_m / F.col("width_m")) + 1
    fraction = (F.col("piece_no") - 0.5) / n_segments
    geometry = {
        **_vector_to_columns(
            "middle", [x + fraction * dx for x, dx in zip(origin, delta, strict=True)]
        ),
        **_vector_to_columns(
            "heading", [F.zeroifnull(F.try_divide(dx, length_m)) for dx in delta]
        ),
        "half_m": length_m / n_segments / 2,
    }
    return (
        lines.select(*key, F.inline(edges))
        .withColumns(
            _vector_to_columns("origin", start)
            | _vector_to_columns("course", _subtract(end, start))
        )
        .withColumn("length_m", F.sqrt(_squared_norm(delta)))
        .withColumn("width_m", min_width_m * F.pow(_GRID_STEP, grid_level))
        .withColumn("piece_no", F.explode(F.sequence(F.lit(1), n_segments)))
        .withColumns(geometry)
        .select(*key, "width_m", *geometry)
    )


def _explode_to_bounding_cubes(segments: DataFrame, buffer_m: float) -> DataFrame:
    """Explode each segment to all cubes that intersect its bounding box padded by ``buffer_m``."""
    for cube, middle, heading in zip(
        _CUBE,
        _vector_from_columns("middle"),
        _vector_from_columns("heading"),
        strict=True,
    ):
        extent = F.abs(heading) * F.col("half_m") + buffer_m
        first, last = (
            F.floor(m / F.col("width_m")) for m in (middle - extent, middle + extent)
        )
        segments = segments.withColumn(cube, F.explode(F.sequence(first, last)))
    return segments


def _assign_cube(df: DataFrame, position: Vector, width_m: float) -> DataFrame:
    return df.withColumns(
        _vector_to_columns("cube", [F.floor(coord / width_m) for coord in position])
    )


def _explode_to_nearest_cubes(
    df: DataFrame, position: Vector, width_m: float
) -> DataFrame:
    """Explode each row to the eight cubes at its nearest corner, covering a half-width radius."""
    df = _assign_cube(df, [coord - width_m / 2 for coord in position], width_m)
    for cube in _CUBE:
        df = df.withColumn(cube, F.explode(F.array(F.col(cube), F.col(cube) + 1)))
    return df


def _vector_to_columns(prefix: str, vector: Vector) -> dict[str, Column]:
    """Map a vector to the columns ``<prefix>_x``, ``<prefix>_y`` and ``<prefix>_z``."""
    return {
        f"{prefix}_{axis}": value for axis, value in zip("xyz", vector, strict=True)
    }


def _vector_from_columns(prefix: str) -> Vector:
    return [F.col(f"{prefix}_{axis}") for axis in "xyz"]


def _subtract(a: Vector, b: Vector) -> Vector:
    return [x - y for x, y in zip(a, b, strict=True)]


def _dot(a: Vector, b: Vector) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def _squared_norm(vector: Vector) -> Column:
    return vector[0] ** 2 + vector[1] ** 2 + vector[2] ** 2
