"""Compact the thousands of small files of a complete landing day into a few large ones.

The archive keeps every non-blank line, so a day can be rebuilt after its landing files expire.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua.defaults import FEEDS, TRIP_UPDATES_FEED
from punctua.functions.labels import parse_feed_type, is_feed_file
from punctua.operators.days import distinct_days
from punctua.operators.landing_lines import explode_lines
from punctua.plans.gold import build_gold
from punctua.plans.landing import raw_line_table
from punctua.plans.layers import Layers
from punctua.plans.silver import build_silver_from_lines
from punctua.sources.partitioned_table import DayTable
from punctua.sources.recording import Recording
from punctua.sources.workspace import checkpoint_df, new_scratch_path

_GROUP_KEY = ["folder_date", "feed_type"]
_TOTAL_COLUMNS = ["n_lines", "n_bytes", "checksum"]


class ArchiveMismatch(RuntimeError):
    """Raised when the archived lines do not exactly match the source files."""


def archive_table(spark: SparkSession, archive_root: str, feed: str) -> DayTable:
    """Return a feed's table of archived lines, stored at ``<archive_root>/<feed>/date=<day>``."""
    return raw_line_table(spark, f"{archive_root}/{feed}")


def archive_feed(
    files: DataFrame, feed: str, archive_root: str, days: Sequence[date]
) -> DayTable:
    """Overwrite the ``days`` partitions of a feed's archive and return its table.

    Lines are stored unchanged, including invalid and duplicate ones; only blank lines are dropped.
    """
    table = archive_table(files.sparkSession, archive_root, feed)
    table.replace(
        explode_lines(files.filter(is_feed_file(feed))).filter(_is_non_blank()), days
    )
    return table


def compact_landing(
    files: DataFrame, folders: DataFrame, archive_root: str
) -> DataFrame:
    """Archive both feeds for days marked complete, verify the archive, and return its totals.

    Days without a marker may still receive files and are skipped. Source files are not modified.
    """
    days = _get_completed_days(folders)
    tables = {feed: archive_feed(files, feed, archive_root, days) for feed in FEEDS}
    archived = [
        tables[feed].read(days).withColumn("feed_type", F.lit(feed)) for feed in FEEDS
    ]
    source_files = files.filter(F.col("folder_date").isin(days))
    return verify_archive(DataFrame.unionByName(*archived), source_files)


def backfill_from_archive(
    archive: DayTable, silver: DayTable, gold: DayTable, days: Sequence[date]
) -> None:
    """Rebuild the ``days`` partitions of silver and gold from archived trip-update lines.

    Raises ``FileNotFoundError`` before overwriting anything if any day was never archived.
    """
    archive.require(days)
    build_silver_from_lines(archive.read(days), silver, days)
    build_gold(silver, gold, days)


def verify_archive(archived: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile the archive with its source files and return its totals per day and feed.

    Raises ``ArchiveMismatch`` if they differ. The fingerprint covers each line's file name,
    line number and text, so it also detects moved lines.
    """
    fingerprint = F.xxhash64("file_name", "line_no", "line")
    expected = (
        explode_lines(
            files.withColumn("feed_type", parse_feed_type()).dropna(subset="feed_type")
        )
        .groupBy(*_GROUP_KEY)
        .agg(
            F.count_if(F.col("line_no") == 1).alias("n_source_files"),
            F.count_if(_is_non_blank()).alias("source_lines"),
            F.bit_xor(F.when(_is_non_blank(), fingerprint)).alias("source_fingerprint"),
        )
    )
    actual = archived.groupBy(*_GROUP_KEY).agg(
        F.count("*").alias("n_lines"),
        F.sum(F.octet_length("line")).alias("n_bytes"),
        F.try_sum(F.crc32(F.col("line").cast("binary"))).alias("checksum"),
        F.bit_xor(fingerprint).alias("fingerprint"),
    )
    totals = checkpoint_df(expected.join(actual, _GROUP_KEY, "full").fillna(0))
    mismatch = totals.filter(
        "source_lines != n_lines OR source_fingerprint != fingerprint"
    ).first()
    if mismatch is not None:
        raise ArchiveMismatch(
            f"{mismatch.feed_type} of {mismatch.folder_date} differs from its source"
        )
    return totals.select(*_GROUP_KEY, "n_source_files", *_TOTAL_COLUMNS)


def _get_completed_days(folders: DataFrame) -> list[date]:
    return distinct_days(folders.filter(F.isnotnull("marked_at")), "folder_date")


def _is_non_blank() -> Column:
    return F.col("line").startswith("{") | F.col("line").rlike(r"[^ \t]")


def run_landing_compaction(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Compact the files of complete landing days into a verified archive of all non-blank lines."""
    recording = Recording(spark, recording_dir)
    archive_root = new_scratch_path(spark, "archive")
    return compact_landing(
        recording.landing_files(), recording.landing_folders(), archive_root
    )


def run_archive_backfill(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Archive the complete landing days, then rebuild silver and gold from the archive alone."""
    recording = Recording(spark, recording_dir)
    layers = Layers.in_scratch(spark)
    days = _get_completed_days(recording.landing_folders())
    root = new_scratch_path(spark, "archive")
    archive = archive_feed(recording.landing_files(), TRIP_UPDATES_FEED, root, days)
    backfill_from_archive(archive, layers.silver, layers.gold, days)
    return layers.gold.read()
