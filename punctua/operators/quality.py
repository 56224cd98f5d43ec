"""The gate behind the daily job: did a day reach the serving table whole?

``days`` is a DataFrame with one row per ``service_date`` to look at.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Non-nullable serving columns, in reporting order, and the failure message templates.
NOT_NULL_COLUMNS = ("route_id", "avg_delay_sec", "n_predictions", "service_date")
EMPTY_TABLE_MESSAGE = "loaded table has 0 rows for this date"
COUNT_MISMATCH_MESSAGE = "row count mismatch: loaded %d, gold has %d"
NULL_VALUES_MESSAGE = "%d null values in %s"
MESSAGE_SEPARATOR = "; "


def profile_nulls(df: DataFrame, days: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``null_<column>`` per day in one scan. Empty days get zeros."""
    counts = df.groupBy("service_date").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(F.isnull(name)).alias(f"null_{name}") for name in columns),
    )
    return days.join(counts, "service_date", "left").fillna(0)


def check_load_quality(
    loaded: DataFrame,
    gold: DataFrame,
    days: DataFrame,
    required: Sequence[str] = NOT_NULL_COLUMNS,
) -> DataFrame:
    """Return ``gold_rows``, ``loaded_rows``, a ``problems`` message and a ``passed`` flag per day.

    An empty day fails even if gold is empty too: a day without service data is never expected.
    """
    gold_counts = gold.groupBy("service_date").agg(F.count("*").alias("gold_rows"))
    gold_rows = F.zeroifnull("gold_rows")
    loaded_rows = F.col("row_count")
    row_count_problem = F.when(loaded_rows == 0, EMPTY_TABLE_MESSAGE).when(
        loaded_rows != gold_rows,
        F.format_string(COUNT_MISMATCH_MESSAGE, loaded_rows, gold_rows),
    )
    null_counts = {name: F.col(f"null_{name}") for name in required}
    null_problems = [
        F.when(count > 0, F.format_string(NULL_VALUES_MESSAGE, count, F.lit(name)))
        for name, count in null_counts.items()
    ]
    problems = F.concat_ws(MESSAGE_SEPARATOR, row_count_problem, *null_problems)
    return (
        profile_nulls(loaded, days, required)
        .join(gold_counts, "service_date", "left")
        .select(
            "service_date",
            gold_rows.alias("gold_rows"),
            loaded_rows.alias("loaded_rows"),
            problems.alias("problems"),
            (problems == "").alias("passed"),
        )
    )
