"""Date helpers for selecting folders and partitions."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark dates can fall outside Python's years 1 to 9999, e.g. when a header timestamp is in
# milliseconds. Out-of-range dates are kept in Spark's string representation.
Day = date | str


def parse_day(text: str | None) -> Day | None:
    """Parse a Spark date string, returning it unchanged if it is not a valid Python date."""
    try:
        return date.fromisoformat(text)
    except (TypeError, ValueError):
        return text


def day_order(day: Day) -> tuple[int, str]:
    """Return a chronological sort key that works for any year."""
    return int(str(day)[:-6]), str(day)[-5:]


def is_in_days(column: str, days: Iterable[Day]) -> Column:
    """Check whether a date column's value is in ``days``."""
    return F.col(column).isin([F.lit(str(day)).cast("date") for day in days])
