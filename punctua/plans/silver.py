"""Bronze to silver: cleaned, deduplicated tables of predictions and vehicle positions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua import schemas
from punctua.functions.clock import event_time
from punctua.operators.cleaning import as_silver, clean_fixes, clean_landed_records
from punctua.operators.days import days_to_replace, filter_by_service_dates
from punctua.operators.landing_lines import feed_lines, parse_lines
from punctua.plans.layers import Layers
from punctua.sources.partitioned_table import DayTable
from punctua.sources.recording import Recording
from punctua.sources.workspace import new_scratch_path

POSITIONS_SCHEMA = schemas.build_schema(
    service_date=schemas.DATE,
    event_time=schemas.TIMESTAMP,
    vehicle_id=schemas.STRING,
    trip_id=schemas.STRING,
    route_id=schemas.STRING,
    latitude=schemas.DOUBLE,
    longitude=schemas.DOUBLE,
    current_status=schemas.INT,
    stop_id=schemas.STRING,
)


def build_silver(
    files: DataFrame, silver: DayTable, days: Sequence[date] | None = None
) -> None:
    """Overwrite silver for ``days`` from landing files (default: all days with files)."""
    days = days_to_replace(silver, days, files, "folder_date")
    build_silver_from_lines(feed_lines(files), silver, days)


def build_silver_from_lines(
    lines: DataFrame, silver: DayTable, days: Sequence[date] | None
) -> None:
    """Overwrite silver for ``days`` from raw trip updates with ``folder_date`` and ``line``."""
    build_silver_from_records(parse_lines(lines), silver, days)


def build_silver_from_records(
    records: DataFrame, silver: DayTable, days: Sequence[date] | None
) -> None:
    """Overwrite silver for ``days`` from parsed records with a ``folder_date`` column."""
    silver.replace(as_silver(clean_landed_records(records)), days, even=True)


def positions_table(spark: SparkSession, root: str) -> DayTable:
    """Return the table of cleaned vehicle positions at ``<root>/vehicle_positions/date=<day>``."""
    return DayTable(spark, f"{root}/vehicle_positions", POSITIONS_SCHEMA)


def build_positions(
    vehicle_positions: DataFrame, table: DayTable, days: Sequence[date] | None = None
) -> None:
    """Overwrite the positions partitions for ``days`` (default: all days with position reports)."""
    cleaned = clean_fixes(filter_by_service_dates(vehicle_positions, days))
    days = days_to_replace(table, days, vehicle_positions)
    table.replace(cleaned.withColumn("event_time", event_time()), days, even=True)


def run_bronze_to_silver(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Build the silver predictions table from all landed JSON Lines files."""
    silver = Layers.in_scratch(spark).silver
    build_silver(Recording(spark, recording_dir).landing_files(), silver)
    return silver.read()


def run_vehicle_positions_silver(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Clean and deduplicate the landed vehicle positions into a table partitioned by day."""
    table = positions_table(spark, new_scratch_path(spark, "silver"))
    build_positions(Recording(spark, recording_dir).vehicle_positions(), table)
    return table.read()
