"""Table definitions and storage layout for the daily pipeline."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from punctua import schemas
from punctua.sources.partitioned_table import SLOT_SEC, DayTable
from punctua.sources.workspace import new_scratch_path

SILVER_TABLE_NAME = "trip_updates"
GOLD_TABLE_NAME = "route_daily_metrics"

MANIFEST_SCHEMA = schemas.build_schema(
    service_date=schemas.DATE,
    file_no=schemas.INT,
    file_path=schemas.STRING,
    n_rows=schemas.LONG,
    n_predictions=schemas.LONG,
)


def silver_table(spark: SparkSession, root: str, slot_sec: int = SLOT_SEC) -> DayTable:
    """Return the table of cleaned predictions at ``<root>/trip_updates/date=<day>``."""
    table_path = f"{root}/{SILVER_TABLE_NAME}"
    event_seconds = F.unix_seconds("event_time")
    return DayTable(
        spark, table_path, schemas.SILVER, seconds=event_seconds, slot_sec=slot_sec
    )


def gold_table(spark: SparkSession, root: str) -> DayTable:
    """Daily route measures, in ``<root>/route_daily_metrics/date=<day>``."""
    return DayTable(spark, f"{root}/{GOLD_TABLE_NAME}", schemas.GOLD)


@dataclass(frozen=True)
class StagingArea:
    """Staging area for warehouse loads: copies of gold partitions and a manifest of their files."""

    gold: DayTable
    manifest: DayTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "StagingArea":
        manifest = DayTable(
            spark,
            f"{root}/manifest/{GOLD_TABLE_NAME}",
            MANIFEST_SCHEMA,
            order=["file_no"],
        )
        return cls(gold_table(spark, f"{root}/gold"), manifest)


@dataclass(frozen=True)
class Layers:
    """The file tables between the landing folder and the serving table."""

    silver: DayTable
    gold: DayTable
    staging: StagingArea

    @classmethod
    def at(
        cls, spark: SparkSession, silver_root: str, gold_root: str, staging_root: str
    ) -> "Layers":
        return cls(
            silver_table(spark, silver_root),
            gold_table(spark, gold_root),
            StagingArea.at(spark, staging_root),
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Layers":
        root = new_scratch_path(spark, "layers")
        return cls.at(spark, f"{root}/silver", f"{root}/gold", f"{root}/staging")
