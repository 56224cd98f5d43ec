"""Prediction change history (SCD Type 2), which is far smaller than one row per snapshot."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctua import schemas
from punctua.operators.calls import get_call_predictions
from punctua.operators.cleaning import CALL_BY_DAY
from punctua.operators.days import days_to_replace, filter_by_service_dates
from punctua.sources.partitioned_table import DayTable
from punctua.sources.recording import Recording
from punctua.sources.workspace import new_scratch_path

HISTORY_SCHEMA = schemas.build_schema(
    service_date=schemas.DATE,
    trip_id=schemas.STRING,
    stop_id=schemas.STRING,
    version_no=schemas.LONG,
    delay_sec=schemas.INT,
    valid_from=schemas.LONG,
    valid_to=schemas.LONG,
    n_predictions=schemas.LONG,
)


def history_table(spark: SparkSession, root: str) -> DayTable:
    """Return the table of prediction versions per stop call, partitioned by day."""
    return DayTable(spark, root, HISTORY_SCHEMA)


def build_prediction_versions(trip_updates: DataFrame) -> DataFrame:
    """Collapse a stop call's consecutive predictions with the same delay into one version.

    Cleaning leaves each call's rows co-located and sorted in partitions of bounded size, so neither
    the windows nor a write partitioned by day need another shuffle or sort. A call has at most one
    row per second.
    """
    call_window = Window.partitionBy(*CALL_BY_DAY).orderBy("feed_timestamp")
    full_call_window = call_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = (
        get_call_predictions(trip_updates, through="delay_sec", by_call=True)
        .withColumns(
            {
                "previous_delay": F.lag("delay_sec").over(call_window),
                "position": F.row_number().over(call_window),
                "n_rows": F.count("*").over(full_call_window),
            }
        )
        .filter(~F.col("delay_sec").eqNullSafe(F.col("previous_delay")))
    )
    next_position = F.coalesce(
        F.lead("position").over(call_window), F.col("n_rows") + 1
    )
    return changes.withColumns(
        {
            "version_no": F.row_number().over(call_window).cast("long"),
            "valid_from": F.col("feed_timestamp"),
            "valid_to": F.lead("feed_timestamp").over(call_window),
            "n_predictions": next_position - F.col("position"),
        }
    ).select(*HISTORY_SCHEMA.names)


def build_history(
    trip_updates: DataFrame, history: DayTable, days: Sequence[date] | None = None
) -> None:
    """Overwrite the history partitions for ``days`` (default: all days with landed rows)."""
    versions = build_prediction_versions(filter_by_service_dates(trip_updates, days))
    history.replace(versions, days_to_replace(history, days, trip_updates), even=True)


def run_prediction_revision_history(
    spark: SparkSession, recording_dir: str
) -> DataFrame:
    """Write each stop's predictions as versions with validity intervals."""
    history = history_table(spark, new_scratch_path(spark, "revisions"))
    build_history(Recording(spark, recording_dir).trip_updates(), history)
    return history.read()
