"""Audit of the landed predictions that are rejected before silver."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua import schemas
from punctua.functions.clock import service_date
from punctua.functions.delays import predicted_delay
from punctua.operators.cleaning import (
    PREDICTION_KEY,
    PREDICTION_ORDER,
    filter_complete_predictions,
)
from punctua.operators.days import filter_by_service_dates
from punctua.operators.ordered import first_per_key
from punctua.operators.repeats import RepeatedKeys
from punctua.sources.partitioned_table import DayTable
from punctua.sources.recording import Recording
from punctua.sources.workspace import checkpoint_df, materialized, new_scratch_path

# Identical rejected rows are stored once, with their count in ``n_copies``.
REJECTS_SCHEMA = schemas.build_schema(
    schemas.TRIP_UPDATE,
    landed_at=schemas.TIMESTAMP,
    service_date=schemas.DATE,
    outcome=schemas.STRING,
    n_copies=schemas.LONG,
)

_LANDED_COLUMNS = [*schemas.TRIP_UPDATE.names, "landed_at"]


def rejects_table(spark: SparkSession, root: str) -> DayTable:
    """Return the table of predictions rejected during cleaning, partitioned by day."""
    return DayTable(spark, root, REJECTS_SCHEMA)


def find_rejected_predictions(trip_updates: DataFrame) -> DataFrame:
    """Return the rows dropped during cleaning, with the rejection reason in ``outcome``."""
    rejects = _find_incomplete_rows(trip_updates).unionByName(
        _find_dropped_duplicates(trip_updates)
    )
    return rejects.withColumn("service_date", service_date())


def build_rejects(
    trip_updates: DataFrame, rejects: DayTable, days: Sequence[date]
) -> None:
    """Overwrite the rejects partitions for ``days``, clearing those with no rejected rows."""
    rejects.replace(
        find_rejected_predictions(filter_by_service_dates(trip_updates, days)), days
    )


def audit_rejects(
    trip_updates: DataFrame, rejects: DayTable, days: Sequence[date] | None = None
) -> DataFrame:
    """Write the rejected rows for ``days`` (default: all) and count each day's rows by outcome."""
    trip_updates = filter_by_service_dates(trip_updates, days)
    landed_counts = checkpoint_df(
        trip_updates.groupBy(service_date().alias("service_date")).count()
    )
    days = days or [row.service_date for row in landed_counts.collect()]
    rejects.replace(find_rejected_predictions(trip_updates), days)

    # Derive the kept count by subtracting the rejected rows from the landed total.
    reject_counts = rejects.read(days).select("service_date", "outcome", "n_copies")
    kept_outcome = F.lit("kept")
    signed_counts = reject_counts.union(
        reject_counts.select("service_date", kept_outcome, -F.col("n_copies"))
    ).union(landed_counts.select("service_date", kept_outcome, "count"))
    return (
        signed_counts.groupBy("service_date", "outcome")
        .agg(F.sum("n_copies").alias("n_rows"))
        .filter(F.col("n_rows") > 0)
        .join(landed_counts, "service_date")
        .withColumn("share", F.col("n_rows") / F.col("count"))
        .drop("count")
    )


def _find_incomplete_rows(trip_updates: DataFrame) -> DataFrame:
    outcome = (
        F.when(F.isnull("trip_id"), "null_trip")
        .when(F.isnull("route_id"), "null_route")
        .when(F.isnull("stop_id"), "null_stop")
        .when(predicted_delay().isNull(), "null_delay")
    )
    incomplete_rows = trip_updates.withColumn("outcome", outcome).dropna(
        subset="outcome"
    )
    return incomplete_rows.groupBy(*_LANDED_COLUMNS, "outcome").agg(
        F.count("*").alias("n_copies")
    )


def _find_duplicate_key_rows(trip_updates: DataFrame) -> DataFrame:
    """Return complete rows with duplicate keys, grouping and counting identical rows.

    Duplicate keys are rare, and detecting them by hash shuffles eight bytes per row. A hash
    collision only adds a false positive with a unique key, which is filtered out downstream.
    """
    complete_rows = filter_complete_predictions(trip_updates)
    duplicate_candidates = RepeatedKeys.of(complete_rows, PREDICTION_KEY).among(
        complete_rows
    )
    return materialized(
        duplicate_candidates.groupBy(*_LANDED_COLUMNS, "delay_sec").count()
    )


def _find_dropped_duplicates(trip_updates: DataFrame) -> DataFrame:
    """Return the complete rows dropped by deduplication.

    The retained row for each key is joined back rather than selected with a window, to avoid
    sorting a heavily skewed key in a single task.
    """
    # Break ties on all columns so the retained row is deterministic. One copy of it is kept.
    sort_columns = [*PREDICTION_ORDER, "arrival_delay", "departure_delay", "landed_at"]
    duplicate_candidates = _find_duplicate_key_rows(trip_updates)
    retained_rows = first_per_key(
        duplicate_candidates, PREDICTION_KEY, sort_columns
    ).select(*PREDICTION_KEY, F.struct(*sort_columns).alias("kept"))

    def matches_retained_row(columns: Sequence[str]) -> Column:
        return F.struct(*columns) == F.struct(
            *(F.col(f"kept.{name}") for name in columns)
        )

    outcome = (
        F.when(matches_retained_row(PREDICTION_ORDER), "duplicate")
        .when(F.col("stop_sequence") != F.col("kept.stop_sequence"), "other_visit")
        .otherwise("conflict")
    )
    n_copies = F.col("count") - matches_retained_row(sort_columns).cast("int")
    return (
        duplicate_candidates.join(materialized(retained_rows), list(PREDICTION_KEY))
        .select(*_LANDED_COLUMNS, outcome.alias("outcome"), n_copies.alias("n_copies"))
        .filter(F.col("n_copies") > 0)
    )


def run_silver_reject_audit(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Count each day's landed predictions by cleaning outcome and write the rejected rows."""
    rejects = rejects_table(spark, new_scratch_path(spark, "rejects"))
    return audit_rejects(Recording(spark, recording_dir).trip_updates(), rejects)
