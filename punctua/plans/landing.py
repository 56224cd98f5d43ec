"""Landing folder jobs: validate requested days and read records with their lineage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua import schemas
from punctua.dates import is_in_days
from punctua.defaults import FEEDS, TRIP_UPDATES_FEED, VEHICLE_POSITIONS_FEED
from punctua.functions.json_lines import is_record
from punctua.operators.days import distinct_days
from punctua.operators.landing_lines import feed_lines, parse_lines
from punctua.operators.validation import assess_requests, inspect_files, list_problems
from punctua.sources.partitioned_table import DayTable
from punctua.sources.recording import TABLE_SCHEMAS, Recording
from punctua.sources.workspace import checkpoint_df, new_scratch_path

RAW_LINE_SCHEMA = schemas.build_schema(
    folder_date=schemas.DATE,
    file_name=schemas.STRING,
    line_no=schemas.LONG,
    line=schemas.STRING,
)


def raw_line_table(spark: SparkSession, root: str) -> DayTable:
    """Return the table of raw landing lines with their source file and line number."""
    return DayTable(spark, root, RAW_LINE_SCHEMA, "folder_date")


def validate_requests(
    requests: DataFrame, folders: DataFrame, files: DataFrame
) -> DataFrame:
    """Return all validation problems in the requested landing days. Valid requests have no rows."""
    requested_files = files.filter(
        is_in_days("folder_date", distinct_days(requests, "run_date"))
    )
    inspected_files = checkpoint_df(inspect_files(requested_files))
    return list_problems(
        assess_requests(requests, folders, inspected_files), inspected_files
    )


def scan_landing(
    files: DataFrame,
    feed: str,
    quarantine: DayTable,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Parse a feed's records with source file and line number, and quarantine malformed lines."""
    lines = feed_lines(files, feed).select(*RAW_LINE_SCHEMA.names)
    quarantine.replace(
        lines.filter(~is_record(F.col("line"), schemas.SCHEMA_BY_FEED[feed])), days
    )
    return parse_lines(lines, feed).drop("line")


def export_records(
    files: DataFrame, recording: Recording, days: Sequence[date]
) -> None:
    """Overwrite ``days`` in the recording's two feed tables, which the reports read."""
    for feed in FEEDS:
        records = parse_lines(feed_lines(files, feed), feed).filter("readable")
        table = DayTable(
            recording.spark,
            recording.path(feed),
            TABLE_SCHEMAS[feed],
            F.col("folder_date"),
        )
        table.replace(records.withColumnRenamed("modified_at", "landed_at"), days)


def run_landing_validation_report(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Validate the landing folder of each requested day and list every problem."""
    recording = Recording(spark, recording_dir)
    return validate_requests(
        recording.run_requests(), recording.landing_folders(), recording.landing_files()
    )


def run_landing_day_scan(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Parse landed trip-update lines with the fixed schema, keeping source file and line number."""
    quarantine = raw_line_table(spark, new_scratch_path(spark, "unreadable-lines"))
    files = Recording(spark, recording_dir).landing_files()
    return scan_landing(files, TRIP_UPDATES_FEED, quarantine)


def run_landing_positions_scan(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Parse landed vehicle-position lines with their lineage, and quarantine truncated lines."""
    quarantine = raw_line_table(spark, new_scratch_path(spark, "unreadable-lines"))
    files = Recording(spark, recording_dir).landing_files()
    return scan_landing(files, VEHICLE_POSITIONS_FEED, quarantine)
