"""Commands for the daily job, its individual steps, and landing folder maintenance."""

import sys
import time
from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from punctua import schemas
from punctua.cli.options import add_command
from punctua.defaults import TRIP_UPDATES_FEED
from punctua.plans.compaction import (
    archive_table,
    backfill_from_archive,
    compact_landing,
)
from punctua.plans.daily import MARKER_WAIT_SEC, process_requests
from punctua.plans.gold import build_gold
from punctua.plans.landing import validate_requests
from punctua.plans.layers import Layers, StagingArea, gold_table, silver_table
from punctua.plans.silver import build_silver
from punctua.plans.warehouse import check_serving_days, load_days
from punctua.sources.landing_folder import LandingFolder
from punctua.sources.literals import create_literal_df
from punctua.sources.serving_table import ServingTable

MARKER_POLL_SEC = 300


def register(subparsers) -> None:
    validation_opts = ("min-files", "min-rows")
    serving_opts = ("table", "location")
    add_command(subparsers, "validate", validate, "date", "landing", *validation_opts)
    add_command(subparsers, "silver", silver, "date", "landing", "silver")
    add_command(subparsers, "gold", gold, "date", "silver", "gold")
    add_command(subparsers, "load", load, "date", "gold", "staging", *serving_opts)
    add_command(subparsers, "check", check, "date", "gold", *serving_opts)
    add_command(
        subparsers,
        "daily",
        daily,
        "date",
        "landing",
        "silver",
        "gold",
        "staging",
        *serving_opts,
        *validation_opts,
    ).add_argument(
        "--wait", type=int, default=MARKER_WAIT_SEC, help="seconds to wait for markers"
    )
    add_command(
        subparsers, "backfill", backfill, "date", "landing", "silver", "gold"
    ).add_argument("--archive", help="read this archive instead of the landing folder")
    add_command(subparsers, "compact", compact, "date", "landing").add_argument(
        "--archive", required=True, help="the folder of the archive"
    )


def validate(spark: SparkSession, args: Namespace) -> int:
    """Validate the landing data for the given dates and list every problem."""
    problems = validate_requests(
        _build_run_requests(spark, args),
        _list_landing_folders(spark, args),
        _files(spark, args),
    )
    invalid_days = set()
    for problem in (
        problems.orderBy("run_date", "problem_no").drop("request_id").toLocalIterator()
    ):
        invalid_days.add(problem.run_date)
        print(_format_row(problem), file=sys.stderr)
    for day in sorted(set(args.days) - invalid_days):
        print(f"run_date={day} n_problems=0")
    return int(bool(invalid_days))


def silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the silver partitions for the given dates from landing files."""
    LandingFolder(spark, args.landing).require(args.days)
    build_silver(_files(spark, args), silver_table(spark, args.silver), args.days)


def gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the gold partitions for the given dates from silver."""
    source = silver_table(spark, args.silver)
    source.require(args.days)
    build_gold(source, gold_table(spark, args.gold), args.days)


def load(spark: SparkSession, args: Namespace) -> None:
    """Stage gold days and replace them in the serving table."""
    staging = StagingArea.at(spark, args.staging)
    load_days(
        gold_table(spark, args.gold),
        staging,
        _get_serving_table(spark, args),
        args.days,
    )


def check(spark: SparkSession, args: Namespace) -> int:
    """Check loaded days of the serving table against gold."""
    results = check_serving_days(
        gold_table(spark, args.gold), _get_serving_table(spark, args), args.days
    )
    return int(not all(result.passed for result in _print_report(results)))


def daily(spark: SparkSession, args: Namespace) -> int:
    """Wait for completion markers, then validate, clean, aggregate, load and check each date."""
    requests = _build_run_requests(spark, args)
    _wait_for_markers(spark, args)
    folders = _list_landing_folders(spark, args)
    files = _files(spark, args)
    layers = Layers.at(spark, args.silver, args.gold, args.staging)
    run = process_requests(
        requests, folders, files, layers, _get_serving_table(spark, args), args.wait
    )
    if all(
        outcome.status == "ok"
        for outcome in _print_report(run.outcomes().drop("request_id"))
    ):
        return 0
    for failure in run.failures().orderBy("run_date", "problem_no").toLocalIterator():
        print(
            f"{failure.run_date} {failure.failed_step}: {failure.message}",
            file=sys.stderr,
        )
    return 1


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver and gold partitions to include late-arriving rows."""
    if args.archive:
        archive = archive_table(spark, args.archive, TRIP_UPDATES_FEED)
        tables = silver_table(spark, args.silver), gold_table(spark, args.gold)
        backfill_from_archive(archive, *tables, args.days)
    else:
        silver(spark, args)
        gold(spark, args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact completed landing partitions into a verified archive."""
    files = LandingFolder(spark, args.landing).files(args.days)
    _print_report(
        compact_landing(files, _list_landing_folders(spark, args), args.archive)
    )


def _wait_for_markers(spark: SparkSession, args: Namespace) -> None:
    landing = LandingFolder(spark, args.landing)
    deadline = time.monotonic() + args.wait
    while not all(map(landing.is_complete, args.days)):
        seconds_left = deadline - time.monotonic()
        if seconds_left <= 0:
            return
        time.sleep(min(MARKER_POLL_SEC, seconds_left))


def _build_run_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    now = datetime.now(UTC)
    days = sorted(set(args.days))
    rows = [
        (request_id, day, now, args.min_files, args.min_rows)
        for request_id, day in enumerate(days)
    ]
    return create_literal_df(spark, schemas.RUN_REQUEST, rows)


def _list_landing_folders(spark: SparkSession, args: Namespace) -> DataFrame:
    return LandingFolder(spark, args.landing).folders(args.days)


def _files(spark: SparkSession, args: Namespace) -> DataFrame:
    return LandingFolder(spark, args.landing).files(args.days, [TRIP_UPDATES_FEED])


def _get_serving_table(spark: SparkSession, args: Namespace) -> ServingTable:
    return ServingTable(spark, args.table, args.location)


def _print_report(report_df: DataFrame) -> list[Row]:
    """Collect, print and return a small report (one or two rows per requested date)."""
    rows = report_df.orderBy(*report_df.columns[:2]).collect()
    for row in rows:
        print(_format_row(row))
    return rows


def _format_row(row: Row) -> str:
    return " ".join(
        f"{name}={value}" for name, value in row.asDict().items() if value is not None
    )
