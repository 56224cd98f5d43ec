"""Select service dates from arguments or the run request log, and filter rows by them."""

from collections.abc import Sequence
from datetime import date, datetime, time
from functools import reduce
from operator import or_
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctua.dates import Day, parse_day, day_order
from punctua.defaults import SERVICE_ZONE
from punctua.functions import ColumnOrName, as_column
from punctua.functions.clock import service_date
from punctua.sources.partitioned_table import DayTable


def covered_days(df: DataFrame, day: ColumnOrName) -> list[Day | None]:
    """Collect the distinct values of ``day``, including null.

    Dates have bounded cardinality, so they are safe to collect to the driver.
    """
    days = df.select(as_column(day).alias("day")).distinct()
    return [
        parse_day(text)
        for (text,) in days.select(F.col("day").cast("string")).collect()
    ]


def distinct_days(df: DataFrame, column: str = "service_date") -> list[Day]:
    """Return the distinct non-null dates in ``column``, oldest first."""
    return sorted(filter(None, covered_days(df, column)), key=day_order)


def days_to_replace(
    table: DayTable,
    days: Sequence[date] | None,
    landed: DataFrame,
    day: ColumnOrName | None = None,
) -> Sequence[Day | None] | None:
    """Return the date partitions to overwrite: ``days`` if given, else all dates in ``landed``.

    Using the landed input ensures that a partition is cleared even if all its rows are filtered
    out. ``day`` gives an input row's date and defaults to its service date. A new table has nothing
    to clear, so its dates are not computed in advance.
    """
    if days is not None or table.is_new():
        return days
    return covered_days(landed, service_date() if day is None else day)


def day_start(day: date, zone: str = SERVICE_ZONE) -> int:
    """Return the first second of a service date, in epoch seconds."""
    return int(datetime.combine(day, time.min, ZoneInfo(zone)).timestamp())


def day_end(day: date, zone: str = SERVICE_ZONE) -> int:
    """Return the last second of a service date, in epoch seconds."""
    return int(
        datetime.combine(day, time(23, 59, 59, fold=1), ZoneInfo(zone)).timestamp()
    )


def filter_by_service_dates(df: DataFrame, days: Sequence[date] | None) -> DataFrame:
    """Keep the rows whose ``feed_timestamp`` falls on one of ``days``, or all rows for ``None``.

    Consecutive days are merged into a simple range predicate on the column, so that Parquet
    predicate pushdown can skip the row groups of all other days.
    """
    if days is None:
        return df
    ordinals = {day.toordinal() for day in days}
    starts = sorted(
        day_start(date.fromordinal(n)) for n in ordinals if n - 1 not in ordinals
    )
    ends = sorted(
        day_end(date.fromordinal(n)) for n in ordinals if n + 1 not in ordinals
    )
    ranges = (
        F.col("feed_timestamp").between(*bounds)
        for bounds in zip(starts, ends, strict=True)
    )
    return df.filter(reduce(or_, ranges, F.lit(False)))


def split_at_date(
    df: DataFrame, day: date, time_col: str = "feed_timestamp"
) -> list[DataFrame]:
    """Split rows into those before a service date and those on or after it."""
    is_before = F.col(time_col) < day_start(day)
    return [df.filter(is_before), df.filter(~is_before)]


def requested_days(requests: DataFrame) -> DataFrame:
    """Return the distinct requested dates as ``service_date``."""
    return requests.select(F.col("run_date").alias("service_date")).distinct()


def number_requests(requests: DataFrame) -> DataFrame:
    """Number requests per ``service_date`` in time order (1-based ``turn``) and add ``is_last``."""
    date_window = Window.partitionBy("run_date").orderBy("requested_at", "request_id")
    return requests.select(
        F.col("run_date").alias("service_date"),
        "request_id",
        "requested_at",
        F.row_number().over(date_window).alias("turn"),
        F.lead("request_id").over(date_window).isNull().alias("is_last"),
    )


def filter_landed_as_of_runs(trip_updates: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the rows for each run's ``service_date`` that had landed by its ``requested_at``."""
    trip_updates = filter_by_service_dates(trip_updates, distinct_days(runs))
    same_day = service_date(trip_updates["feed_timestamp"]) == runs["service_date"]
    already_landed = trip_updates["landed_at"] <= runs["requested_at"]
    return trip_updates.join(runs, same_day & already_landed, "left_semi")
