"""Exact quantiles from histograms.

Counting by value allows partial aggregation, which shrinks the data before the shuffle. Only the
distinct values of a group are then sorted, so no task has to hold all of a group's rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``n_before`` and ``n_total`` to a histogram of counts ``n`` per key and ``value_col``.

    This suits low-cardinality values, such as seconds of delay. For high-cardinality values,
    ``with_running_totals`` produces the same columns and splits large keys across tasks.
    """
    window = Window.partitionBy(*key).orderBy(value_col)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return histogram.withColumns(
        {
            "n_before": F.sum("n").over(running) - F.col("n"),
            "n_total": F.sum("n").over(full),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the value at rank ceil(n_total * percent / 100)."""
    reaches_rank = 100 * (F.col("n_before") + F.col("n")) >= percent * F.col("n_total")
    return F.min(F.when(reaches_rank, F.col(value_col)))
