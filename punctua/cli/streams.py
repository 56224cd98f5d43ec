"""Commands that run a stream until it is stopped, or with ``--once`` until it has caught up."""

from argparse import Namespace

from pyspark.sql import SparkSession

from punctua import schemas
from punctua.cli.options import add_command
from punctua.defaults import FEEDS, TRIP_UPDATES_FEED, VEHICLE_POSITIONS_FEED
from punctua.plans.layers import gold_table, silver_table
from punctua.sources.feed_messages import stream_inbox
from punctua.sources.landing_folder import LandingFolder
from punctua.streaming import alerts, incremental, live_delay, sessions, vehicles
from punctua.streaming.ingest import FeedIngest
from punctua.streaming.runner import (
    Schedule,
    stream_landed_records,
    tuned_for_small_files,
)

_TRIPS = [TRIP_UPDATES_FEED]
_VEHICLES = [VEHICLE_POSITIONS_FEED]

# view -> (query start function, input feeds, target table factory)
VIEWS = {
    "route-delay": (live_delay.start_live_delay, _TRIPS, live_delay.live_table),
    "sliding-delay": (live_delay.start_sliding_delay, _TRIPS, live_delay.sliding_table),
    "alerts": (alerts.start_late_trip_alerts, _TRIPS, alerts.alerts_table),
    "silver": (incremental.start_silver_append, _TRIPS, silver_table),
    "vehicles": (vehicles.start_latest_positions, _VEHICLES, vehicles.latest_table),
    "sessions": (sessions.start_vehicle_sessions, _VEHICLES, sessions.sessions_table),
    "late-vehicles": (vehicles.start_late_sightings, FEEDS, vehicles.sightings_table),
}


def register(subparsers) -> None:
    trigger_opts = ("interval", "once")
    parser = add_command(subparsers, "ingest", ingest, "landing", *trigger_opts)
    parser.add_argument(
        "--state", required=True, help="for checkpoint, ledger and quarantine"
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--inbox", help="a folder of raw answers, saved as <feed type>/<any name>"
    )
    source_group.add_argument("--polls", help="a folder of Parquet files of polls")

    parser = add_command(
        subparsers, "live", live, "landing", "output", "checkpoint", *trigger_opts
    )
    parser.add_argument("--view", choices=VIEWS, default="route-delay")
    parser.add_argument(
        "--max-files", type=int, help="most files per micro-batch when catching up"
    )

    layer_opts = ("landing", "silver", "gold")
    add_command(
        subparsers, "live-gold", live_gold, *layer_opts, "checkpoint", *trigger_opts
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Decode polls of both feeds, land them as JSON Lines and write daily completion markers."""
    if args.inbox:
        polls = stream_inbox(spark, args.inbox)
    else:
        polls = spark.readStream.schema(schemas.POLL).parquet(args.polls)
    job = FeedIngest(LandingFolder(spark, args.landing), args.state)
    with tuned_for_small_files(spark):
        job.start(polls, _get_trigger_sec(args)).awaitTermination()


def live(spark: SparkSession, args: Namespace) -> None:
    """Maintain a live table from the stream of landing files."""
    start_query, feeds, table_factory = VIEWS[args.view]
    landing = LandingFolder(spark, args.landing)
    input_streams = [
        stream_landed_records(landing, feed, args.max_files) for feed in feeds
    ]
    with tuned_for_small_files(spark):
        start_query(
            *input_streams, table_factory(spark, args.output), _build_schedule(args)
        ).awaitTermination()


def live_gold(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update silver and gold from landing files, including late arrivals."""
    trip_updates = stream_landed_records(
        LandingFolder(spark, args.landing), TRIP_UPDATES_FEED
    )
    tables = silver_table(spark, args.silver), gold_table(spark, args.gold)
    with tuned_for_small_files(spark):
        incremental.start_daily_metrics(
            trip_updates, *tables, _build_schedule(args)
        ).awaitTermination()


def _get_trigger_sec(args: Namespace) -> int | None:
    return None if args.once else args.interval


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(args.checkpoint, _get_trigger_sec(args))
