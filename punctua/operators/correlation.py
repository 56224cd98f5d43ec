"""Correlate selected pairs of time series without replicating a series for every pair."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctua import schemas
from punctua.sources.workspace import materialized

# Series are hashed into groups of roughly this many points at most. Each task holds two groups.
GROUP_POINTS = 2_000_000
MIN_GROUPS = 8


def correlate_pairs(
    pairs: DataFrame, points: DataFrame, points_per_group: int = GROUP_POINTS
) -> DataFrame:
    """Add each pair's count of shared timestamps, ``n_points``, and the ``correlation`` over them.

    The first two columns of ``pairs`` identify the series. ``points`` has one ``value`` per
    ``series`` and integer ``time``; null times are ignored. The result is the Pearson correlation,
    or null if either series is constant.

    The pairs between two groups form a tile, which receives each series it needs once. A series is
    therefore replicated at most once per group, regardless of how many pairs it appears in.
    """
    packed = materialized(
        points.dropna(subset="time")
        .groupBy("series")
        .agg(F.sort_array(F.collect_list(F.struct("time", "value"))).alias("points"))
        .select("series", "points.time", "points.value")
    )
    n_points = packed.agg(F.sum(F.size("time"))).first()[0] or 0
    n_groups = max(MIN_GROUPS, math.ceil(n_points / points_per_group))
    id_cols = pairs.columns[:2]
    group_ids = [F.pmod(F.xxhash64(id_col), n_groups) for id_col in id_cols]
    tile_id = F.least(*group_ids) * n_groups + F.greatest(*group_ids)
    tiled = materialized(pairs.withColumn("_tile", tile_id))
    tile_series = (
        tiled.select("_tile", F.explode(F.array(*id_cols)))
        .toDF("tile", "series")
        .distinct()
    )
    schema = schemas.build_schema(
        pairs.schema, n_points=schemas.LONG, correlation=schemas.DOUBLE
    )
    return (
        tiled.groupBy("_tile")
        .cogroup(tile_series.join(packed, "series").groupBy("tile"))
        .applyInArrow(_correlate_tile, schema)
    )


def _correlate_tile(pairs: pa.Table, packed: pa.Table) -> pa.Table:
    series_by_name = {
        name.as_py(): (times.values.to_numpy(), values.values.to_numpy())
        for name, times, values in zip(
            packed["series"], packed["time"], packed["value"]
        )
    }
    empty_series = np.empty(0), np.empty(0)
    counts, correlations = [], []
    for names in zip(pairs[0].to_pylist(), pairs[1].to_pylist(), strict=True):
        (times_a, a), (times_b, b) = (
            series_by_name.get(name, empty_series) for name in names
        )
        _, idx_a, idx_b = np.intersect1d(
            times_a, times_b, assume_unique=True, return_indices=True
        )
        counts.append(len(idx_a))
        correlations.append(_pearson_correlation(a[idx_a], b[idx_b]))
    return (
        pairs.drop_columns("_tile")
        .append_column("n_points", pa.array(counts, pa.int64()))
        .append_column("correlation", pa.array(correlations, pa.float64()))
    )


def _pearson_correlation(a: np.ndarray, b: np.ndarray) -> float | None:
    if not len(a) or a.min() == a.max() or b.min() == b.max():
        return None
    a, b = a - a.mean(), b - b.mean()
    return float((a * b).sum() / math.sqrt((a * a).sum() * (b * b).sum()))
