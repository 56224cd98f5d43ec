"""File scans with small input splits, to limit task memory on highly compressed data.

Spark splits files by on-disk size. A feed row takes about 5 bytes on disk but 150 in a sort, so at
the default 128 MB a task that sorts, aggregates or caches its split needs gigabytes of memory.
"""

import uuid
from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from punctua.session import cap_size_settings

SPLIT_BYTES = 8 * 2**20

# Keep Spark's default ratio, which packs at most 32 files into a split.
_SPLIT_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
    "spark.sql.files.openCostInBytes": SPLIT_BYTES // 32,
}


def read_in_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read a table or stream with ``read_fn``, capping input splits at ``SPLIT_BYTES``.

    A file source looks up the split size at execution time, from the session that created it. The
    source is therefore created in a separate session and shared through a global temp view, leaving
    the caller's configuration unchanged. Parquet row groups are never split.
    """
    scan_session = spark.newSession()
    settings = spark.conf.getAll | cap_size_settings(spark, _SPLIT_SIZE_LIMITS)
    for name, value in settings.items() - scan_session.conf.getAll.items():
        # The settings may include static configs, which Spark refuses to modify at runtime.
        with suppress(AnalysisException):
            scan_session.conf.set(name, value)
    view_name = f"scan_{uuid.uuid4().hex}"
    read_fn(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
