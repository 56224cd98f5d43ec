"""Day rollover detection: a day is complete once feed header timestamps reach a later date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctua.operators.snapshots import POLL_ORDER


def find_closing_polls(polls: DataFrame) -> DataFrame:
    """Return ``service_date`` and ``closed_by`` (``fetched_at``, ``poll_id``) per complete day.

    The current date is the running maximum, and a poll that advances it closes the previous date.
    The first poll of any later date therefore closes a day, provided that day was already seen.
    Only each day's first poll is needed, so the window processes one row per calendar day.
    """
    first_poll = F.min(F.struct(*POLL_ORDER)).alias("first")
    first_polls = polls.groupBy("service_date").agg(first_poll)
    later_days = Window.orderBy(F.desc("service_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        first_polls.withColumn("closed_by", F.min("first").over(later_days))
        .filter(F.col("first") < F.col("closed_by"))
        .select("service_date", "closed_by")
    )


def compute_day_completion(polls: DataFrame) -> DataFrame:
    """Return each day's poll count, completion status, close time and late-arriving poll count."""
    is_late = (F.struct(*POLL_ORDER) > F.col("closed_by")).cast("long")
    closed_at = F.max("closed_by.fetched_at")
    return (
        polls.join(find_closing_polls(polls), "service_date", "left")
        .groupBy("service_date")
        .agg(
            F.count("*").alias("n_polls"),
            closed_at.isNotNull().alias("is_complete"),
            closed_at.alias("closed_at"),
            F.sum(is_late).alias("n_polls_after_close"),
        )
    )
