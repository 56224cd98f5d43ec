"""Parse landing files (``folder_date``, ``file_name``, ``content``) into lines and records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctua import schemas
from punctua.defaults import TRIP_UPDATES_FEED
from punctua.functions.json_lines import is_blank, parse_json_record, split_lines
from punctua.functions.labels import is_feed_file


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode ``content`` into a 1-based ``line_no`` and ``line``. Empty files yield one line."""
    other_cols = [name for name in files.columns if name != "content"]
    lines = F.posexplode(split_lines(F.col("content"))).alias("index", "line")
    line_no = (F.col("index").cast("long") + 1).alias("line_no")
    return files.select(*other_cols, lines).select(*other_cols, line_no, "line")


def feed_lines(files: DataFrame, feed: str = TRIP_UPDATES_FEED) -> DataFrame:
    """Return the numbered, non-blank lines of one feed's files."""
    return explode_lines(files.filter(is_feed_file(feed))).filter(
        ~is_blank(F.col("line"))
    )


def parse_lines(lines: DataFrame, feed: str = TRIP_UPDATES_FEED) -> DataFrame:
    """Add a ``readable`` flag and the parsed JSON fields, which are null for malformed lines."""
    # The optimizer cannot push filters through a generator, so downstream filters on individual
    # fields reuse this result instead of each parsing the JSON again.
    record = F.explode(
        F.array(parse_json_record(F.col("line"), schemas.SCHEMA_BY_FEED[feed]))
    )
    parsed = lines.withColumn("record", record)
    return parsed.select(
        *lines.columns, F.isnotnull("record").alias("readable"), "record.*"
    )
