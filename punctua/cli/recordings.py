"""Commands that write or read a recording: a folder of Parquet tables of landed rows and polls."""

import inspect
from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from punctua.catalog import recording_jobs
from punctua.cli.options import add_command
from punctua.operators.days import filter_by_service_dates
from punctua.plans import rejects, revisions, silver, summaries
from punctua.plans.feeds import quarantine_table, replay_snapshots
from punctua.plans.landing import export_records
from punctua.plans.layers import gold_table
from punctua.sources.landing_folder import LandingFolder
from punctua.sources.recording import Recording
from punctua.streaming.live_delay import live_table, repair_live_table

_TRIPS = Recording.trip_updates
_VEHICLES = Recording.vehicle_positions

# kind -> (partition builder, source table reader, target table factory)
DAILY_TABLES = {
    "positions": (silver.build_positions, _VEHICLES, silver.positions_table),
    "rejects": (rejects.build_rejects, _TRIPS, rejects.rejects_table),
    "history": (revisions.build_history, _TRIPS, revisions.history_table),
    "delay-sketches": (
        summaries.build_delay_sketches,
        _TRIPS,
        summaries.delay_sketch_table,
    ),
    "id-sketches": (summaries.build_id_sketches, _TRIPS, summaries.id_sketch_table),
}


def register(subparsers) -> None:
    add_command(subparsers, "export", export, "date", "landing", "recording")
    add_command(subparsers, "build", build, "date", "recording", "output").add_argument(
        "kind", choices=DAILY_TABLES
    )
    add_command(subparsers, "repair", repair, "date", "recording", "output")
    add_command(subparsers, "replay", replay, "recording", "gold").add_argument(
        "--quarantine", required=True, help="the folder for corrupt polls"
    )
    add_command(subparsers, "jobs", jobs).set_defaults(needs_session=False)
    parser = add_command(subparsers, "run", run, "recording")
    parser.add_argument(
        "job", choices=recording_jobs(), metavar="job", help="see the jobs command"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )
    parser.add_argument(
        "--holdout-from",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="for a predictive model: learn from the days before this and score the others",
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export landing records for the given dates to a recording, for reports and models."""
    landing = LandingFolder(spark, args.landing)
    landing.require(args.days)
    export_records(
        landing.files(args.days), Recording(spark, args.recording), args.days
    )


def build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild auxiliary table partitions: positions, rejects, prediction history or sketches."""
    build_partitions, read_source, table_factory = DAILY_TABLES[args.kind]
    build_partitions(
        read_source(Recording(spark, args.recording)),
        table_factory(spark, args.output),
        args.days,
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Correct live table windows that missed late-arriving rows."""
    trip_updates = filter_by_service_dates(
        Recording(spark, args.recording).trip_updates(), args.days
    )
    repaired_df = repair_live_table(trip_updates, live_table(spark, args.output))
    print(f"corrected {repaired_df.count()} rows")


def replay(spark: SparkSession, args: Namespace) -> None:
    """Rebuild gold directly from archived binary polls."""
    polls = Recording(spark, args.recording).feed_snapshots()
    replay_snapshots(
        polls, gold_table(spark, args.gold), quarantine_table(spark, args.quarantine)
    )


def jobs(spark: SparkSession | None, args: Namespace) -> None:
    """List the jobs, reports and models available to the run command."""
    for name, job in recording_jobs().items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a job, report or model over a whole recording."""
    job = recording_jobs()[args.job]
    job_kwargs = {"holdout_from": args.holdout_from} if args.holdout_from else {}
    if job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} holds nothing out, so it takes no --holdout-from")
    result = job(spark, args.recording, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.orderBy(*result.columns[:2]).show(truncate=False)
