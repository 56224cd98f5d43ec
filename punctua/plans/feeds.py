"""Batch jobs over archived polls: decode, flatten, mark days complete and rebuild gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua import schemas
from punctua.defaults import TRIP_UPDATES_FEED, VEHICLE_POSITIONS_FEED
from punctua.functions.clock import local_date, service_date
from punctua.operators import snapshots
from punctua.operators.days import distinct_days
from punctua.operators.metrics import gold_from_landed
from punctua.operators.rollover import compute_day_completion
from punctua.plans.layers import gold_table
from punctua.sources.feed_messages import decode_polls, with_feed_timestamp
from punctua.sources.landing_folder import LandingFolder
from punctua.sources.partitioned_table import DayTable
from punctua.sources.recording import Recording
from punctua.sources.workspace import (
    cached,
    checkpoint_df,
    materialized,
    new_scratch_path,
)


def quarantine_table(spark: SparkSession, root: str) -> DayTable:
    """Return the table of invalid polls and their payloads, partitioned by fetch date."""
    return DayTable(spark, root, schemas.POLL, local_date("fetched_at"))


def with_service_date(polls: DataFrame) -> DataFrame:
    """Add each poll's ``feed_timestamp`` and ``service_date``.

    The date is null if the payload is corrupt or the header timestamp is out of range.
    """
    return with_feed_timestamp(polls).withColumn("service_date", service_date())


def index_polls(polls: DataFrame) -> DataFrame:
    """Apply ``with_service_date``, keeping payloads only for undated polls (to be quarantined)."""
    payload = F.when(F.isnull("service_date"), F.col("payload"))
    return with_service_date(polls).withColumn("payload", payload)


def quarantine_invalid_polls(poll_index: DataFrame, quarantine: DayTable) -> DataFrame:
    """Upsert indexed polls with a null service date into ``quarantine`` and return the rest."""
    quarantine.upsert(poll_index.filter(F.isnull("service_date")), ["poll_id"])
    return poll_index.filter(F.isnotnull("service_date"))


def close_days(polls: DataFrame, landing: LandingFolder) -> DataFrame:
    """Write a completion marker for every completed day and return each day's status."""
    dated_polls = index_polls(polls).filter(F.isnotnull("service_date"))
    with cached(
        dated_polls.select("service_date", *snapshots.POLL_ORDER)
    ) as dated_polls:
        status = checkpoint_df(compute_day_completion(dated_polls))
    landing.mark_complete(distinct_days(status.filter("is_complete")))
    return status


def replay_snapshots(polls: DataFrame, gold: DayTable, quarantine: DayTable) -> None:
    """Rebuild the gold partitions covered by archived trip-update polls, bypassing landing."""
    polls = _filter_by_feed(polls, TRIP_UPDATES_FEED)
    with cached(index_polls(polls)) as poll_index:
        valid_polls = quarantine_invalid_polls(poll_index, quarantine)
        latest_polls = polls.join(
            snapshots.get_latest_polls(valid_polls), "poll_id", "left_semi"
        )
        records = materialized(
            snapshots.flatten_trip_updates(decode_polls(latest_polls))
        )
        gold.replace(gold_from_landed(records), distinct_days(valid_polls))


def _filter_by_feed(polls: DataFrame, feed: str) -> DataFrame:
    return polls.filter(F.col("feed_type") == feed)


def run_feed_decode(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Decode every poll into its entities, leaving unset fields null and flagging corrupt polls."""
    polls = Recording(spark, recording_dir).feed_snapshots()
    return snapshots.flatten_feed_entities(
        decode_polls(polls, without=("arrival", "departure"))
    )


def run_trip_updates_flatten(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Flatten trip-update polls into one prediction record per trip and stop."""
    polls = _filter_by_feed(
        Recording(spark, recording_dir).feed_snapshots(), TRIP_UPDATES_FEED
    )
    return snapshots.flatten_trip_updates(decode_polls(polls))


def run_vehicle_positions_flatten(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Flatten vehicle polls into one position record per vehicle."""
    polls = _filter_by_feed(
        Recording(spark, recording_dir).feed_snapshots(), VEHICLE_POSITIONS_FEED
    )
    return snapshots.flatten_vehicle_positions(decode_polls(polls))


def run_day_completion(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report each day's completion time, based on feed rollover, and its count of late polls."""
    landing = LandingFolder(spark, new_scratch_path(spark, "landing"))
    return close_days(Recording(spark, recording_dir).feed_snapshots(), landing)


def run_snapshot_archive_replay(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Rebuild the daily route metrics directly from the archived binary polls."""
    root = new_scratch_path(spark, "replay")
    gold = gold_table(spark, root)
    quarantine = quarantine_table(spark, f"{root}/quarantine")
    replay_snapshots(Recording(spark, recording_dir).feed_snapshots(), gold, quarantine)
    return gold.read()
