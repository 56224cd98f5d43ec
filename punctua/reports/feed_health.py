"""Reports on feed availability, freshness and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua.defaults import (
    FEEDS,
    TRIP_UPDATES_FEED,
    VEHICLE_POSITIONS_FEED,
    WINDOW_SEC,
)
from punctua.functions.clock import DAY_SEC, local_date, service_date, window_floor
from punctua.functions.labels import parse_feed_type, parse_header_time
from punctua.operators.ordered import with_running_totals
from punctua.operators.snapshots import POLL_ORDER, get_latest_polls, stop_updates
from punctua.sources.feed_messages import decode_polls, with_feed_timestamp
from punctua.sources.recording import Recording
from punctua.sources.workspace import checkpoint_df


def feed_outages(
    trip_updates: DataFrame, vehicle_positions: DataFrame, max_gap_sec: int = WINDOW_SEC
) -> DataFrame:
    """Find feed gaps longer than ``max_gap_sec`` and count the other feed's snapshots in each.

    If the other feed kept reporting, the outage was specific to this feed rather than to the
    service or the connection. For each feed, the timestamps of both feeds are grouped by that
    feed's latest preceding snapshot. Within a group, the feed's own timestamp ends the gap.
    """
    feeds = {TRIP_UPDATES_FEED: trip_updates, VEHICLE_POSITIONS_FEED: vehicle_positions}
    feed_ts = F.col("feed_timestamp")
    is_own_snapshot = F.col("own")
    tagged_dfs = [
        df.select(feed_ts, F.lit(feed).alias("feed_type")) for feed, df in feeds.items()
    ]
    feed_presence = checkpoint_df(
        DataFrame.unionByName(*tagged_dfs)
        .groupBy(feed_ts)
        .agg(*(F.max(F.col("feed_type") == feed).alias(feed) for feed in feeds))
    )
    snapshot_times = {feed: F.when(F.col(feed), feed_ts) for feed in feeds}
    day = window_floor(feed_ts, DAY_SEC)
    feed_structs = [
        F.struct(
            F.lit(feed).alias("feed_type"),
            F.col(f"{feed}_before").alias("gap_start"),
            F.col(feed).alias("own"),
        )
        for feed in feeds
    ]
    gap_end = F.max(F.when(is_own_snapshot, feed_ts))
    return (
        with_running_totals(
            feed_presence, [], [feed_ts], maxima=snapshot_times, block=day
        )
        .select(feed_ts, F.inline(F.array(*feed_structs)))
        .groupBy("feed_type", "gap_start")
        .agg(
            gap_end.alias("gap_end"),
            (gap_end - F.col("gap_start")).alias("gap_sec"),
            F.count_if(~is_own_snapshot).alias("n_other_snapshots"),
        )
        .filter(F.col("gap_sec") > max_gap_sec)
    )


def feed_freshness(polls: DataFrame) -> DataFrame:
    """Compute snapshot age and count corrupt, untimed and stale polls per feed and fetch date."""
    header_time = F.nullifzero("feed_timestamp")
    age_sec = F.unix_seconds("fetched_at") - header_time
    headers = checkpoint_df(with_feed_timestamp(polls).drop("payload"))
    return (
        with_running_totals(
            headers, ["feed_type"], POLL_ORDER, maxima={"newest": header_time}
        )
        .groupBy("feed_type", local_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("n_polls"),
            F.count_if(F.isnull("feed_timestamp")).alias("n_corrupt"),
            F.count_if(F.col("feed_timestamp") == 0).alias("n_untimed"),
            F.count_if(header_time <= F.col("newest_before")).alias("n_not_newer"),
            F.avg(age_sec).alias("avg_age_sec"),
            F.max(age_sec).alias("max_age_sec"),
        )
    )


def audit_unset_delays(polls: DataFrame) -> DataFrame:
    """Compare each route's mean delay using feed defaults with the mean of explicit delays only.

    An unset arrival delay defaults to 0, which counts as on time and masks the departure delay.
    """
    trip_polls = with_feed_timestamp(
        polls.filter(F.col("feed_type") == TRIP_UPDATES_FEED)
    )
    latest_polls = get_latest_polls(trip_polls.filter(F.isnotnull("feed_timestamp")))
    stop_event = F.coalesce("stop.arrival", "stop.departure")
    explicit_delay = F.coalesce("stop.arrival.delay", "stop.departure.delay")
    return (
        stop_updates(decode_polls(latest_polls))
        .filter(stop_event.isNotNull())
        .groupBy(F.coalesce("trip.route_id", F.lit("")).alias("route_id"))
        .agg(
            F.count("*").alias("n_predictions"),
            F.count_if(stop_event["delay"].isNull()).alias("n_defaulted"),
            F.avg(F.zeroifnull(stop_event["delay"])).alias("avg_default_delay_sec"),
            F.avg(explicit_delay).alias("avg_stated_delay_sec"),
        )
    )


def landing_inventory(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Count files per date folder and feed, and those the daily job would miss or misattribute.

    A file written after the completion marker may have missed the day's run. A misfiled file has a
    header timestamp from another date in its name, but its records count towards the folder's date.
    """
    is_feed_file = F.isnotnull("feed_type")
    is_misfiled = service_date(parse_header_time()) != F.col("folder_date")
    file_metadata = files.select(
        "folder_date",
        "file_name",
        "modified_at",
        parse_feed_type().alias("feed_type"),
        F.octet_length("content").alias("n_bytes"),
    )
    file_counts = (
        file_metadata.join(folders, "folder_date")
        .groupBy("folder_date")
        .agg(
            *(
                F.count_if(F.col("feed_type") == feed).alias(f"n_{feed}_files")
                for feed in FEEDS
            ),
            F.count_if(~is_feed_file).alias("n_other_files"),
            F.count_if(is_feed_file & (F.col("n_bytes") == 0)).alias("n_empty"),
            F.count_if(is_feed_file & is_misfiled).alias("n_misfiled"),
            F.count_if(is_feed_file & F.expr("modified_at > marked_at")).alias(
                "n_after_marker"
            ),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )
    folder_status = folders.select(
        "folder_date", F.isnotnull("marked_at").alias("is_complete")
    )
    return folder_status.join(file_counts, "folder_date", "left").fillna(0)


def run_feed_outages(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report the gaps in each feed and whether the other feed stayed available."""
    recording = Recording(spark, recording_dir)
    return feed_outages(recording.trip_updates(), recording.vehicle_positions())


def run_feed_freshness(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report each feed's daily health: corrupt polls, stale polls and snapshot age."""
    return feed_freshness(Recording(spark, recording_dir).feed_snapshots())


def run_unset_delay_audit(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report how much unset arrival delays distort each route's mean delay."""
    return audit_unset_delays(Recording(spark, recording_dir).feed_snapshots())


def run_landing_inventory(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Report file counts per landing day, including empty, misfiled and late-arriving files."""
    recording = Recording(spark, recording_dir)
    return landing_inventory(recording.landing_files(), recording.landing_folders())
