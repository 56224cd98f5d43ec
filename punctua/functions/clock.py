"""Timestamps, local dates and windows from epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctua.defaults import SERVICE_ZONE, WINDOW_SEC
from punctua.functions import ColumnOrName, as_column

HOUR_SEC = 3_600
DAY_SEC = 86_400

# Largest absolute epoch offset of a Spark timestamp, minus a margin for time zones and windows.
MAX_SECONDS = (2**63 - 1) // 1_000_000 - 30 * DAY_SEC


def event_time(epoch_sec: ColumnOrName = "feed_timestamp") -> Column:
    """Convert epoch seconds to a timestamp, returning null instead of failing on overflow."""
    epoch_sec = as_column(epoch_sec)
    return F.timestamp_seconds(
        F.when(epoch_sec.between(-MAX_SECONDS, MAX_SECONDS), epoch_sec)
    )


def _wall_clock_seconds(epoch_sec: ColumnOrName, zone: str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(event_time(epoch_sec), zone))


def service_date(
    epoch_sec: ColumnOrName = "feed_timestamp", zone: str = SERVICE_ZONE
) -> Column:
    """Convert epoch seconds to a calendar date in ``zone``."""
    return F.date_from_unix_date(
        F.floor(_wall_clock_seconds(epoch_sec, zone) / DAY_SEC).cast("int")
    )


def local_date(timestamp: ColumnOrName, zone: str = SERVICE_ZONE) -> Column:
    """Convert a timestamp to a calendar date in ``zone``."""
    return service_date(F.unix_seconds(timestamp), zone)


def local_hour(
    epoch_sec: ColumnOrName = "feed_timestamp", zone: str = SERVICE_ZONE
) -> Column:
    """Convert epoch seconds to the hour of day (0 to 23) in ``zone``."""
    return F.floor(
        F.pmod(_wall_clock_seconds(epoch_sec, zone), DAY_SEC) / HOUR_SEC
    ).cast("int")


def window_floor(
    epoch_sec: ColumnOrName = "feed_timestamp", size_sec: int = WINDOW_SEC
) -> Column:
    """Round epoch seconds down to the start of their epoch-aligned tumbling window."""
    return as_column(epoch_sec) - F.pmod(epoch_sec, size_sec)


def count_snapshots(epoch_sec: ColumnOrName = "feed_timestamp") -> Column:
    """Count distinct ``epoch_sec`` values in a group that spans at most one day.

    The one-day limit bounds the set size regardless of row count. Unlike ``count_distinct``, this
    needs no extra shuffle and preserves map-side partial aggregation for the other aggregates.
    """
    return F.size(F.collect_set(epoch_sec)).cast("long")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether ``day`` is a Saturday or Sunday."""
    return F.weekday(day) >= 5
