"""End-to-end pipeline over one landing folder: ingestion, then the live view and the daily job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua import schemas
from punctua.defaults import TRIP_UPDATES_FEED
from punctua.functions.clock import local_date
from punctua.operators.validation import DEFAULT_MIN_FILES, DEFAULT_MIN_ROWS
from punctua.plans.daily import DailyRunResult, process_requests
from punctua.plans.layers import Layers
from punctua.session import session_settings
from punctua.sources.landing_folder import LandingFolder
from punctua.sources.partitioned_table import FULL_PARALLELISM_SETTINGS, DayTable
from punctua.sources.recording import Recording
from punctua.sources.serving_table import ServingTable, temporary_serving_table
from punctua.sources.workspace import new_scratch_path
from punctua.streaming.ingest import FeedIngest
from punctua.streaming.live_delay import live_table, start_live_delay
from punctua.streaming.runner import (
    Schedule,
    stream_landed_records,
    tuned_for_small_files,
)


@dataclass(frozen=True)
class Deployment:
    """The ingest, live view and daily jobs, with their tables and checkpoints under ``root``."""

    spark: SparkSession
    root: str
    serving: ServingTable

    @property
    def landing(self) -> LandingFolder:
        return LandingFolder(self.spark, f"{self.root}/landing")

    @property
    def live(self) -> DayTable:
        return live_table(self.spark, f"{self.root}/live")

    def catch_up(self, polls: DataFrame) -> DailyRunResult:
        """Ingest new polls from a stream, update the live table, and publish every complete day.

        The live view and the daily job depend only on the landing folder. They run concurrently, so
        one can use the cores while the other lists files. Streams resume from their checkpoints and
        daily partitions are fully overwritten, so this is safe to interrupt and rerun at any time.
        """
        spark, root = self.spark, self.root
        # Opening a file stream lists its directory, so open it before ingestion adds files.
        records = stream_landed_records(self.landing, TRIP_UPDATES_FEED)
        ingest = FeedIngest(self.landing, f"{root}/state/ingest")
        ingest.start(polls, interval_sec=None).awaitTermination()
        # Both jobs override these settings while writing, and a race could restore the wrong values.
        original_settings = {
            name: spark.conf.get(name) for name in FULL_PARALLELISM_SETTINGS
        }
        with session_settings(spark, original_settings), tuned_for_small_files(spark):
            live_query = start_live_delay(
                records, self.live, Schedule.once(f"{root}/state/live")
            )
            try:
                return self._publish_complete_days()
            finally:
                live_query.awaitTermination()

    def _publish_complete_days(self) -> DailyRunResult:
        landing, root = self.landing, self.root
        complete_days = list(filter(landing.is_complete, landing.days()))
        folders = landing.folders(complete_days)
        requests = folders.select(
            F.unix_date("folder_date").cast("long").alias("request_id"),
            F.col("folder_date").alias("run_date"),
            F.col("marked_at").alias("requested_at"),
            F.lit(DEFAULT_MIN_FILES).alias("min_files"),
            F.lit(DEFAULT_MIN_ROWS).alias("min_rows"),
        )
        layers = Layers.at(
            self.spark, f"{root}/silver", f"{root}/gold", f"{root}/staging"
        )
        files = landing.files(complete_days, [TRIP_UPDATES_FEED])
        return process_requests(requests, folders, files, layers, self.serving)


def compare_live_with_published(live: DataFrame, published: DataFrame) -> DataFrame:
    """Aggregate the live table by day and route, then left join the published metrics."""
    n_predictions = F.col("n_predictions")
    total_delay = F.sum(F.round(F.col("avg_delay_sec") * n_predictions))
    daily_df = live.groupBy(
        local_date("window_start").alias("service_date"), "route_id"
    ).agg(
        F.count("*").alias("n_windows"),
        F.sum(n_predictions).alias("live_predictions"),
        (total_delay / F.sum(n_predictions)).alias("live_avg_delay_sec"),
    )
    join_keys = schemas.GOLD.names[:2]
    metric_cols = schemas.GOLD.names[2:]
    joined_df = daily_df.join(published, join_keys, "left")
    return joined_df.select(
        *daily_df.columns, n_predictions.isNotNull().alias("published"), *metric_cols
    )


def run_feed_to_serving_run(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Replay recorded polls through the full pipeline and compare live and published metrics."""
    root = new_scratch_path(spark, "deployment")
    with temporary_serving_table(spark, f"{root}/serving") as serving:
        deployment = Deployment(spark, root, serving)
        deployment.catch_up(Recording(spark, recording_dir).stream("feed_snapshots"))
    published = spark.read.schema(schemas.GOLD).parquet(serving.location)
    return compare_live_with_published(deployment.live.read(), published)
