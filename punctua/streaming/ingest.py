"""Ingest a stream of feed polls into the landing folder as JSON Lines, partitioned by day.

Job state is stored in a small ledger table with one row per valid poll. The ledger identifies the
latest poll of each snapshot and when each date was first seen, which makes ingestion idempotent
across restarts and micro-batch replays.
"""

import logging
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctua import schemas
from punctua.defaults import FEEDS, TRIGGER_SEC
from punctua.functions.json_lines import split_lines
from punctua.functions.labels import parse_feed_type, parse_header_time
from punctua.operators.days import distinct_days
from punctua.operators.rollover import find_closing_polls
from punctua.operators.snapshots import to_landing_files, get_latest_polls
from punctua.plans.feeds import (
    with_service_date,
    quarantine_table,
    quarantine_invalid_polls,
)
from punctua.session import get_shuffle_partitions
from punctua.sources.feed_messages import decode_polls
from punctua.sources.landing_folder import LandingFolder
from punctua.sources.partitioned_table import DayTable
from punctua.sources.recording import Recording
from punctua.sources.workspace import cached, new_scratch_path
from punctua.streaming.runner import Schedule, start_foreach_batch

log = logging.getLogger(__name__)

LEDGER_SCHEMA = schemas.build_schema(
    service_date=schemas.DATE,
    feed_type=schemas.STRING,
    feed_timestamp=schemas.LONG,
    fetched_at=schemas.TIMESTAMP,
    poll_id=schemas.LONG,
)


class FeedIngest:
    """Writes polls to ``landing``, with checkpoint, ledger and quarantine under ``state_root``."""

    def __init__(self, landing: LandingFolder, state_root: str):
        self.landing = landing
        self.checkpoint = f"{state_root}/checkpoint"
        self.ledger = DayTable(landing.spark, f"{state_root}/ledger", LEDGER_SCHEMA)
        self.quarantine = quarantine_table(landing.spark, f"{state_root}/quarantine")

    def start(
        self, polls: DataFrame, interval_sec: int | None = TRIGGER_SEC
    ) -> StreamingQuery:
        """Ingest polls every ``interval_sec``; if ``None``, process available data and stop."""
        return start_foreach_batch(
            polls, self.land, Schedule(self.checkpoint, interval_sec)
        )

    def land(self, polls: DataFrame) -> None:
        """Write a batch of polls and mark the days it completes. Unsupported feeds are ignored."""
        polls = polls.filter(F.col("feed_type").isin(*FEEDS))
        # Payloads are shuffled only once: the ledger join below uses the same key.
        repartitioned = polls.repartition(
            get_shuffle_partitions(polls.sparkSession), "poll_id"
        )
        with cached(with_service_date(repartitioned)) as dated_polls:
            valid_polls = quarantine_invalid_polls(dated_polls, self.quarantine)
            days = self.ledger.upsert(
                valid_polls.select(*LEDGER_SCHEMA.names), ["poll_id"]
            )
            if not days:
                return
            latest_polls = valid_polls.join(
                get_latest_polls(self.ledger.read(days)), "poll_id", "left_semi"
            )
            files = to_landing_files(
                decode_polls(latest_polls.select("feed_type", "payload"))
            )
            n_landed = self.landing.write(files)
        log.info("landed %d snapshots in %s", n_landed, self.landing.root.path)
        self._mark_closed_days()

    def _mark_closed_days(self) -> None:
        """Mark closed days complete. Dates only advance, so check just those after the last marker."""
        days_desc = reversed(self.landing.days())
        open_days = list(
            takewhile(lambda day: not self.landing.is_complete(day), days_desc)
        )
        if len(open_days) > 1:
            self.landing.mark_complete(
                distinct_days(find_closing_polls(self.ledger.read(open_days)))
            )


def summarize_landing(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Return snapshot and record counts, latest header time and completeness per day and feed."""
    n_records = F.size(F.array_remove(split_lines(F.col("content")), ""))
    return (
        files.groupBy("folder_date", parse_feed_type().alias("feed_type"))
        .agg(
            F.count("*").alias("n_snapshots"),
            F.sum(n_records).alias("n_records"),
            F.max(parse_header_time()).alias("last_feed_timestamp"),
        )
        .dropna(subset="feed_type")
        .join(folders, "folder_date")
        .withColumn("is_complete", F.isnotnull("marked_at"))
        .withColumnRenamed("folder_date", "service_date")
        .drop("marked_at")
    )


def run_feed_ingest_stream(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Ingest both feeds as a stream and summarize the resulting landing folder."""
    root = new_scratch_path(spark, "ingest")
    landing = LandingFolder(spark, f"{root}/landing")
    polls = Recording(spark, recording_dir).stream("feed_snapshots")
    FeedIngest(landing, f"{root}/state").start(
        polls, interval_sec=None
    ).awaitTermination()
    return summarize_landing(landing.files(), landing.folders())
