"""Spark session creation for the CLI, and temporary configuration overrides.

Library functions work with any session: no result depends on its time zone or ANSI mode.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Feed rows compress to a few bytes each. With Spark's defaults, one input split would hold tens of
# millions of rows and its sort would spill. Payload and landing file rows, by contrast, are large:
# the default Parquet batch of 4,096 rows would take gigabytes.
_SQL_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.session.timeZone": "UTC",
}

# A key and its count take about 10 bytes in a shuffle but over 100 in an aggregation hash table.
_COUNTING_SIZE_LIMITS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20}


def build_session(
    app_name: str = "punctua",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the library defaults. If omitted, ``master`` comes from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = {
        **_SQL_DEFAULTS,
        SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(spark)),
    }
    for name, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(name, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries in ``defaults`` that neither the cluster nor the caller has configured."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def cap_size_settings(
    spark: SparkSession, byte_limits: Mapping[str, int]
) -> dict[str, str]:
    """Return the session's values for the given size settings, capped at ``byte_limits``."""

    def get_size_bytes(name: str) -> int:
        number, unit = re.search(
            r"(\d+)([kmgtp]?)", spark.conf.get(name).lower()
        ).groups()
        return int(number) * 1024 ** "bkmgtp".index(unit or "b")

    return {
        name: str(min(get_size_bytes(name), limit))
        for name, limit in byte_limits.items()
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to one per core in local mode."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def tuned_for_counting(
    spark: SparkSession, min_partitions: int = 1
) -> AbstractContextManager[None]:
    """Return a context manager that tunes the session for counting by high-cardinality keys.

    AQE coalesces shuffle partitions by compressed size, which can give a task more keys than fit in
    memory. It never splits aggregation partitions, so shuffles start with at least
    ``min_partitions``.
    """
    settings = cap_size_settings(spark, _COUNTING_SIZE_LIMITS)
    if min_partitions > int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)):
        settings[SHUFFLE_PARTITIONS_SETTING] = str(min_partitions)
    return session_settings(spark, settings)
