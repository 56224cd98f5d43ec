"""Naming conventions for landing files, staging folders and serving partitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctua.defaults import FEEDS
from punctua.functions import ColumnOrName, as_column


def landing_file_name(feed_type: ColumnOrName, feed_timestamp: ColumnOrName) -> Column:
    """Return ``<feed>_<header timestamp>.json``. One name per snapshot makes writes idempotent."""
    return F.format_string("%s_%d.json", feed_type, feed_timestamp)


def is_feed_file(feed_type: str, file_name: ColumnOrName = "file_name") -> Column:
    """Check whether the name matches ``<feed_type>_*.json``, which excludes temporary files."""
    name = as_column(file_name)
    return name.startswith(f"{feed_type}_") & name.endswith(".json")


def parse_feed_type(file_name: ColumnOrName = "file_name") -> Column:
    """Extract the feed type from a landing file name, or return null for any other file."""
    return F.coalesce(*(F.when(is_feed_file(feed, file_name), feed) for feed in FEEDS))


def parse_header_time(file_name: ColumnOrName = "file_name") -> Column:
    """Extract the header timestamp from a landing file name, or return null if there is none."""
    return F.regexp_extract(file_name, r"_(-?\d+)\.json$", 1).try_cast("long")


def stage_prefix(table: str, day: ColumnOrName) -> Column:
    """Return a partition's path within the staging folder: ``gold/<table>/date=YYYY-MM-DD``."""
    return F.concat(F.lit(f"gold/{table}/date="), as_column(day).cast("string"))


def partition_label(table: str, day: ColumnOrName) -> Column:
    """Return the warehouse partition decorator for ``day``: ``<table>$YYYYMMDD``."""
    return F.concat(
        F.lit(f"{table}$"), F.translate(as_column(day).cast("string"), "-", "")
    )
