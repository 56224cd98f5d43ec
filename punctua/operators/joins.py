"""Salted join for keys that are skewed on both sides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctua.session import get_shuffle_partitions
from punctua.sources.workspace import materialized

# Approximate number of left rows per key that a single task processes.
TILE_ROWS = 256


def tiled_join(
    left: DataFrame, right: DataFrame, join_keys: list[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys to spread them across tasks.

    A many-to-many join can produce huge output from small inputs, so Spark's own skew handling does
    not detect it. Each key's left rows are hashed into tiles (salt buckets), and its right rows are
    replicated to every tile. A key with few rows has one tile and needs no replication.

    ``left`` is counted eagerly, and only keys with multiple tiles are materialized. Spark then
    knows that this lookup table is small and can broadcast it without shuffling either side.
    """
    tile_counts = left.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / tile_rows).alias("_tiles")
    )
    hot_keys = materialized(tile_counts.filter(F.col("_tiles") > 1))
    n_tiles = F.coalesce("_tiles", F.lit(1))
    salt = F.pmod(F.xxhash64(*left.columns), n_tiles)
    all_salts = F.explode(F.sequence(F.lit(0), n_tiles - 1))
    salted = left.join(hot_keys, join_keys, "left").withColumn("_tile", salt)
    replicated = right.join(hot_keys, join_keys, "left").withColumn("_tile", all_salts)
    # An explicit partition count prevents AQE from coalescing the small partitions.
    n_partitions = get_shuffle_partitions(left.sparkSession)
    salted, replicated = (
        df.repartition(n_partitions, *join_keys, "_tile") for df in (salted, replicated)
    )
    return salted.join(replicated, [*join_keys, "_tile"]).drop("_tile", "_tiles")
