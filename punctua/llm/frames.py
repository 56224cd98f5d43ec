"""Helpers for passing input columns through an operator and materializing intermediate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctua.session import session_settings
from punctua.sources.workspace import materialized

_STORAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased_cols = (col.alias(name) for name, col in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    result_names = {name.lower() for name in result_cols}
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared scratch folder so it survives executor loss.

    Upstream shuffle files are cleaned up immediately, so a pipeline needs only as much local disk
    as its largest step. In joins with a materialized table, Spark can split skewed keys, and it
    broadcasts the table only if its files are small. File size bounds the in-memory size of ids and
    hashes, but not of text, which compresses well.
    """
    with session_settings(df.sparkSession, _STORAGE_CONF):
        return materialized(df)
