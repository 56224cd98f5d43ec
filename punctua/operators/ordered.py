"""Order-dependent operators that stay parallel under key skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctua.functions import ColumnOrName
from punctua.sources.workspace import checkpoint_df, materialized

# Target maximum rows per range partition. Sorting this many feed rows takes about 100 MB.
RANGE_ROWS = 500_000
# Fewer rows than this do not justify the overhead of a separate task and output file.
_SMALL_ROW_THRESHOLD = 2_000
_KEY_BUCKETS = 4096
_BYPASS_MERGE_THRESHOLD_KEY = "spark.shuffle.sort.bypassMergeThreshold"


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that keeps tasks under ``RANGE_ROWS`` and uses all cores if worthwhile."""
    cores = spark.sparkContext.defaultParallelism
    return max(n_rows // RANGE_ROWS + 1, min(n_rows // _SMALL_ROW_THRESHOLD, 2 * cores))


def repartition_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` by ``key``, deriving the partition count from the row count.

    ``df`` is materialized eagerly for the count. A later window over ``key`` needs no extra shuffle.
    """
    materialized_df = materialized(df)
    return materialized_df.repartition(
        task_count(df.sparkSession, materialized_df.count()), *key
    )


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName], n: int, place: str
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in the column ``place``.

    Column names in ``order`` sort ascending with nulls last. Spark applies the limit on both sides
    of the shuffle, so each task emits at most ``n`` rows per key regardless of skew.
    """
    order = [F.asc_nulls_last(col) if isinstance(col, str) else col for col in order]
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(place, row_number).filter(F.col(place) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. List the highest-cardinality key column first to sort faster."""
    return top_n_per_key(df, key, order, 1, "_place").drop("_place")


def first_per_key_range_partitioned(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    together: str | None = None,
    undivided: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate like ``first_per_key``, using range partitioning for mostly unique keys.

    A map-side sort would remove almost nothing, so rows are sorted only after the shuffle, with
    the task count derived from the row count. Adjacent keys stay co-located, so they compress well
    in the shuffle, combine well in later aggregations and are written to few table partitions.
    Each range is sorted by ``key``, with the key column ``together`` first if given.

    ``df`` is counted eagerly, then rescanned to sample the range bounds and to shuffle. A key
    cannot span ranges, so rows are counted per hash bucket and skewed buckets are deduplicated
    first. If ``undivided`` is a prefix of ``key``, rows that share that prefix also stay in one
    partition, so a window over those columns needs no extra shuffle.
    """
    undivided = undivided or key
    bucket = F.pmod(F.xxhash64(*undivided), _KEY_BUCKETS)
    bucketed = df.select(bucket.alias("bucket"), F.spark_partition_id().alias("split"))
    counts = (
        bucketed.groupingSets([["bucket"], ["split"]], "bucket", "split")
        .count()
        .collect()
    )
    bucket_sizes = {
        bucket_id: size for bucket_id, split, size in counts if split is None
    }
    n_rows = sum(bucket_sizes.values())
    largest_split = max(
        (size for bucket_id, _, size in counts if bucket_id is None), default=0
    )
    n_ranges = _choose_range_partition_count(df.sparkSession, n_rows, largest_split)
    skew_threshold = n_rows // _KEY_BUCKETS + max(
        n_rows // n_ranges // 4, _SMALL_ROW_THRESHOLD
    )
    skewed_ids = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    if skewed_ids:
        deduplicated = checkpoint_df(
            first_per_key(df.filter(bucket.isin(skewed_ids)), key, order)
        )
        df = df.filter(~bucket.isin(skewed_ids)).union(deduplicated)
    sort_key = sorted(key, key=lambda name: name != together)
    return first_per_key(df.repartitionByRange(n_ranges, *undivided), sort_key, order)


def with_running_totals(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Add running aggregates over each key's preceding rows, spreading large keys across tasks.

    Each name in ``sums`` adds ``<name>_before`` and the key's ``<name>_total``; each name in
    ``maxima`` adds ``<name>_before``, which is null for the first row. ``order`` must have no ties
    within a key.

    Rows are split into consecutive blocks that are scanned in parallel; only one summary row per
    block and key is scanned sequentially. Pass ``block`` as the block number if the ordering has a
    natural unit of bounded size. Otherwise range partitioning creates blocks of equal size.
    """
    sums, maxima = sums or {}, maxima or {}
    if block is None:
        partitioned = df.repartitionByRange(*key, *order)
        df = checkpoint_df(partitioned.withColumn("_block", F.spark_partition_id()))
    else:
        df = df.withColumn("_block", block)
    # Wrap the join key in a struct to make the join below null-safe.
    df = df.withColumn("_part", F.struct("_block", *key))

    aggregates = [(name, F.sum, value) for name, value in sums.items()]
    aggregates += [(name, F.max, value) for name, value in maxima.items()]
    all_blocks = Window.partitionBy(*(F.col("_part")[name] for name in key))
    prior_blocks = all_blocks.orderBy("_part._block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = (
        df.groupBy("_part")
        .agg(*(agg_fn(value).alias(name) for name, agg_fn, value in aggregates))
        .select(
            "_part",
            *(
                agg_fn(n).over(prior_blocks).alias(f"{n}_before")
                for n, agg_fn, _ in aggregates
            ),
            *(F.sum(name).over(all_blocks).alias(f"{name}_total") for name in sums),
        )
    )

    prior = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_cols = {
        f"{name}_before": F.zeroifnull(f"{name}_before")
        + F.zeroifnull(F.sum(value).over(prior))
        for name, value in sums.items()
    } | {
        f"{name}_before": F.greatest(f"{name}_before", F.max(value).over(prior))
        for name, value in maxima.items()
    }
    return (
        df.join(block_offsets, "_part")
        .withColumns(running_cols)
        .drop("_part", "_block")
    )


def _choose_range_partition_count(
    spark: SparkSession, n_rows: int, largest_split: int
) -> int:
    """Choose a range partition count that limits task memory on both sides of the shuffle.

    Up to the bypass merge threshold, a map task writes rows directly to disk. Above it, the task
    buffers its whole input split, and an unsplittable Parquet row group can have tens of millions
    of rows. The count is capped at the threshold if that keeps ranges under half the largest split.
    """
    bypass_limit = int(spark.conf.get(_BYPASS_MERGE_THRESHOLD_KEY, "200"))
    n_tasks = task_count(spark, n_rows)
    return (
        min(n_tasks, bypass_limit)
        if largest_split * bypass_limit > 2 * n_rows
        else n_tasks
    )
