"""Scratch storage that is shared by all executors and survives executor loss.

It is located in the shared directory set by ``spark.checkpoint.dir``. Only a local session without
that setting falls back to a temporary directory. Lazily evaluated results reference these files, so
this module never deletes them; configure a retention policy on the directory.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from punctua.session import is_local
from punctua.sources.splits import SPLIT_BYTES, read_in_small_splits

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def ensure_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch root, also making it the checkpoint directory if none is set."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="punctua-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch root."""
    return f"{ensure_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage for reuse without recomputation."""
    ensure_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialized(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table is columnar and gives the optimizer accurate size statistics. Use
    it for large intermediate results and in loops, where size estimates compound across iterations.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_in_small_splits(rows: DataFrame) -> DataFrame:
    """Like ``materialized``, but for narrow rows that are much larger in memory than on disk."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.option("parquet.block.size", SPLIT_BYTES // 4).parquet(path)
    return read_in_small_splits(
        spark, lambda session: session.read.schema(rows.schema).parquet(path)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
