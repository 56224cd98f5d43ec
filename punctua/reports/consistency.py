"""Reports on how late-arriving, duplicate and invalid rows affect the published tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua.defaults import WINDOW_SEC
from punctua.functions.clock import service_date, window_floor
from punctua.functions.delays import delay_measures
from punctua.operators.cleaning import clean_predictions, filter_usable_predictions
from punctua.operators.ordered import with_running_totals
from punctua.sources.recording import Recording
from punctua.sources.workspace import checkpoint_df

CANDIDATE_WATERMARKS_SEC = (0, 120, 600, 3600, 86_400)

# Candidate thresholds on absolute delay, above which a prediction is considered implausible.
CANDIDATE_LIMITS_SEC = (900, 1800, 3600, 7200)


def find_stale_days(trip_updates: DataFrame, run_requests: DataFrame) -> DataFrame:
    """Flag days that need a backfill because they never ran or rows landed after the last run."""
    last_runs = run_requests.groupBy(F.col("run_date").alias("service_date")).agg(
        F.max("requested_at").alias("last_run_at")
    )
    is_unprocessed = F.isnull("last_run_at") | (
        F.col("landed_at") > F.col("last_run_at")
    )
    status = (
        F.when(F.col("n_rows") == 0, "no_data")
        .when(F.isnull("last_run_at"), "never_run")
        .when(F.col("n_rows_unseen") > 0, "stale")
        .otherwise("current")
    )
    return (
        trip_updates.select(service_date().alias("service_date"), "landed_at")
        .join(last_runs, "service_date", "left")
        .groupBy("service_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_unprocessed).alias("n_rows_unseen"),
        )
        .join(last_runs, "service_date", "full")
        .fillna(0)
        .select(
            "service_date",
            "last_run_at",
            "n_rows",
            "n_rows_unseen",
            status.alias("status"),
        )
    )


def reconcile_live_with_daily(trip_updates: DataFrame) -> DataFrame:
    """Compare live and daily prediction counts and mean delays per day and route.

    They differ because only the daily path deduplicates and drops rows without a trip or stop.
    """

    def aggregate_delays(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(service_date().alias("service_date"), "route_id").agg(
            F.count("*").alias(f"{prefix}_predictions"),
            F.avg("delay_sec").alias(f"{prefix}_avg_delay_sec"),
        )

    daily_metrics = aggregate_delays(
        clean_predictions(trip_updates, through="route_id"), "daily"
    )
    return (
        aggregate_delays(filter_usable_predictions(trip_updates), "live")
        .join(daily_metrics, ["service_date", "route_id"], "left")
        .fillna(0, "daily_predictions")
        .withColumn(
            "extra_predictions", F.col("live_predictions") - F.col("daily_predictions")
        )
    )


def audit_watermark_loss(
    trip_updates: DataFrame, watermarks_sec: Sequence[int] = CANDIDATE_WATERMARKS_SEC
) -> DataFrame:
    """Count rows that would land after their window closed, per day and candidate watermark.

    Rows with the same snapshot and landing time are all kept or all dropped, so they are
    pre-aggregated. The latest header timestamp seen before each landing time is then a running
    maximum ordered by landing time.
    """
    predictions = filter_usable_predictions(trip_updates)
    batch_counts = checkpoint_df(
        predictions.groupBy("landed_at", "feed_timestamp").count()
    )
    landings = batch_counts.groupBy("landed_at").agg(
        F.max("feed_timestamp").alias("newest")
    )
    max_times = with_running_totals(
        landings, [], ["landed_at"], maxima={"newest": F.col("newest")}
    )
    is_dropped = window_floor() + WINDOW_SEC <= F.col("newest_before") - F.col(
        "watermark_sec"
    )
    return (
        batch_counts.join(max_times, "landed_at")
        .withColumn("watermark_sec", F.explode(F.lit(list(watermarks_sec))))
        .groupBy(service_date().alias("service_date"), "watermark_sec")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_dropped, F.col("count")).otherwise(0)).alias("n_lost"),
        )
        .withColumn("lost_share", F.col("n_lost") / F.col("n_rows"))
    )


def audit_implausible_delays(
    trip_updates: DataFrame, limits_sec: Sequence[int] = CANDIDATE_LIMITS_SEC
) -> DataFrame:
    """Compare the gold mean and maximum delay with and without outliers, per day, route and limit.

    Only groups with an outlier are returned. Cleaning does not remove outliers, and a single one
    can become a route's published maximum.
    """
    delay = F.col("delay_sec")
    limit = F.col("limit_sec")
    plausible_delay = F.when(delay.between(-limit, limit), delay)
    return (
        clean_predictions(trip_updates, through="route_id")
        .withColumn("limit_sec", F.explode(F.lit(list(limits_sec))))
        .groupBy("service_date", "route_id", "limit_sec")
        .agg(
            *delay_measures("n_predictions", "avg_delay_sec", "max_delay_sec"),
            F.count_if(plausible_delay.isNull()).alias("n_implausible"),
            F.avg(plausible_delay).alias("plausible_avg_delay_sec"),
            F.max(plausible_delay).alias("plausible_max_delay_sec"),
        )
        .filter(F.col("n_implausible") > 0)
    )


def run_stale_day_detection(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report which days need a backfill because they never ran or have late-arriving rows."""
    recording = Recording(spark, recording_dir)
    return find_stale_days(recording.trip_updates(), recording.run_requests())


def run_live_daily_reconcile(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report discrepancies between the live view and the daily table."""
    return reconcile_live_with_daily(Recording(spark, recording_dir).trip_updates())


def run_watermark_loss_audit(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report how many predictions land after their window closes, per candidate watermark."""
    return audit_watermark_loss(Recording(spark, recording_dir).trip_updates())


def run_implausible_delay_audit(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report how much implausible delays distort each route's daily mean and maximum."""
    return audit_implausible_delays(Recording(spark, recording_dir).trip_updates())
