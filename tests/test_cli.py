"""End-to-end CLI tests against real directories. Malformed lines and payloads are synthetic."""

import uuid

import pytest

from punctua.cli import main
from punctua.cli.recordings import DAILY_TABLES
from punctua.cli.streams import VIEWS
from punctua.plans.layers import gold_table
from tests.support import wire
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import (
    DAY,
    MIDNIGHT,
    NEXT_DAY,
    T0,
    json_line,
    land,
    position,
    prediction,
)


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to ``--name <tmp_path>/name``."""
    table_name = f"serving_{uuid.uuid4().hex}"

    def expand_arg(arg):
        if arg == "@table":
            return ["--table", table_name, "--location", str(tmp_path / "serving")]
        return (
            [f"--{arg[1:]}", str(tmp_path / arg[1:])] if arg.startswith("@") else [arg]
        )

    return lambda line: main(
        [part for arg in line.split() for part in expand_arg(arg)], spark
    )


@pytest.fixture
def landing(tmp_path):
    root = tmp_path / "landing"
    rows = prediction(T0, 400), prediction(T0 + 30, 500)
    land(root, DAY, f"trip_updates_{T0}.json", *map(json_line, rows))
    land(root, DAY, f"vehicle_positions_{T0}.json", json_line(position(T0)))
    return root


DAILY_COMMAND = "daily @landing @silver @gold @staging @table --wait 1 --date"


def read_serving_rows(spark, tmp_path):
    return collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "serving")), "service_date", "avg_delay_sec"
    )


def test_ingest_and_daily_load_raw_payloads_into_serving_table(
    spark, command, tmp_path
):
    inbox = tmp_path / "inbox" / "trip_updates"
    inbox.mkdir(parents=True)
    (inbox / "a.pb").write_bytes(
        wire.feed(T0, wire.trip_update(wire.stop(arrival=120)))
    )
    (inbox / "b.pb").write_bytes(b"<html>busy</html>")
    assert command("ingest @inbox @landing @state --once") == 0
    assert command(f"{DAILY_COMMAND} {DAY}") == 1
    assert not list(tmp_path.glob("silver/*/*=*"))

    (inbox / "c.pb").write_bytes(wire.feed(MIDNIGHT))
    assert command("ingest @inbox @landing @state --once") == 0
    assert command(f"{DAILY_COMMAND} {DAY}") == 0
    assert read_serving_rows(spark, tmp_path) == [(DAY, 120.0)]


def test_daily_run_prints_failed_step_and_all_errors(command, tmp_path, capsys):
    # Synthetic bad data: a truncated line, a line missing most keys, and a null delay the next day.
    land(
        tmp_path / "landing",
        DAY,
        "trip_updates_1.json",
        "{",
        '{"trip_id": 1, "feed_timestamp": 1}',
    )
    land(
        tmp_path / "landing",
        NEXT_DAY,
        "trip_updates_2.json",
        json_line(prediction(delay=None)),
    )
    assert command(f"{DAILY_COMMAND} {DAY} {NEXT_DAY} 2026-01-17") == 1
    stderr_lines = capsys.readouterr().err.splitlines()
    assert [line for line in stderr_lines if line.startswith("2026-01-1")] == [
        f"{DAY} validate_landing_data: trip_updates_1.json:1 is not valid JSON",
        f"{DAY} validate_landing_data: trip_updates_1.json:2 missing keys ['route_id', 'stop_id']",
        f"{NEXT_DAY} post_load_quality_check: loaded table has 0 rows for this date",
        "2026-01-17 wait_for_day_complete: missing _SUCCESS marker",
    ]


def test_daily_run_after_manual_steps_does_not_duplicate_rows(
    spark, command, landing, tmp_path
):
    assert command(f"check @gold @table --date {DAY}") == 1
    for step in ("validate @landing", "silver @landing @silver", "gold @silver @gold"):
        assert command(f"{step} --date {DAY}") == 0
    assert command(f"load @gold @staging @table --date {DAY}") == 0
    assert command(f"{DAILY_COMMAND} {DAY}") == 0
    assert read_serving_rows(spark, tmp_path) == [(DAY, 450.0)]
    new_table_options = (
        f"--table other_{uuid.uuid4().hex} --location {tmp_path / 'serving'}"
    )
    assert command(f"check @gold {new_table_options} --date {DAY}") == 0


def test_validation_lists_every_problem_in_order(command, tmp_path, capsys):
    root = tmp_path / "landing"
    lines = "oops", "", '{"trip_id": null, "stop_id": "s"}'
    land(root, DAY, "trip_updates_1.json", *lines, marked=False)
    land(root, DAY, "trip_updates_2.json", marked=False)
    assert (
        command(f"validate @landing --min-files 3 --min-rows 5 --date {DAY} {NEXT_DAY}")
        == 1
    )
    assert [line.split(" ", 2)[2] for line in capsys.readouterr().err.splitlines()] == [
        "rule=no_marker",
        "rule=too_few_files n_found=2",
        "rule=invalid_json file_name=trip_updates_1.json line_no=1",
        "rule=missing_keys file_name=trip_updates_1.json line_no=3 "
        "missing_keys=feed_timestamp,route_id",
        "rule=too_few_rows n_found=1",
        "rule=no_folder",
    ]


def test_invalid_day_writes_nothing_and_other_days_still_load(
    spark, command, landing, tmp_path
):
    land(
        landing,
        NEXT_DAY,
        "trip_updates_1.json",
        json_line(prediction(MIDNIGHT)),
        "oops",
    )
    assert command(f"{DAILY_COMMAND} {DAY} {NEXT_DAY}") == 1
    assert not list(tmp_path.glob(f"**/*={NEXT_DAY}"))
    assert read_serving_rows(spark, tmp_path) == [(DAY, 450.0)]


@pytest.mark.parametrize(
    "step",
    ["silver @landing @silver", "gold @silver @gold", "load @gold @staging @table"],
)
def test_step_fails_when_input_is_missing(command, step, capsys):
    assert command(f"{step} --date {DAY}") == 1
    assert str(DAY) in capsys.readouterr().err


def test_backfill_includes_late_arriving_file(spark, command, landing, tmp_path):
    backfill_command = f"backfill @landing @silver @gold --date {DAY}"
    assert command(backfill_command) == 0
    land(landing, DAY, "trip_updates_2.json", json_line(prediction(T0 + 60, 0)))
    assert command(backfill_command) == 0
    assert collect_sorted_tuples(
        gold_table(spark, str(tmp_path / "gold")).read(), "avg_delay_sec"
    ) == [(300.0,)]


@pytest.mark.parametrize("view", VIEWS)
def test_live_view_runs_from_landing_folder(spark, command, landing, tmp_path, view):
    assert command(f"live @landing @output @checkpoint --once --view {view}") == 0
    assert not VIEWS[view][2](spark, str(tmp_path / "output")).read().isEmpty()


def test_live_gold_runs_from_landing_folder(spark, command, landing, tmp_path):
    assert command("live-gold @landing @silver @gold @checkpoint --once") == 0
    assert collect_sorted_tuples(
        gold_table(spark, str(tmp_path / "gold")).read(), "avg_delay_sec"
    ) == [(450.0,)]


def test_reports_and_repairs_run_on_exported_recording(
    spark, command, landing, tmp_path, capsys
):
    for _ in range(2):
        assert command(f"export @landing @recording --date {DAY}") == 0
    assert command("run prediction_position_match @recording @output") == 0
    report_df = spark.read.parquet(str(tmp_path / "output"))
    assert collect_sorted_tuples(report_df, "delay_sec", "position_age_sec") == [
        (400, 0),
        (500, 30),
    ]
    assert command(f"repair @recording --output {tmp_path / 'live'} --date {DAY}") == 0
    assert capsys.readouterr().out == "corrected 1 rows\n"


def test_compact_reports_both_feeds(command, landing, capsys):
    assert command(f"compact @landing @archive --date {DAY}") == 0
    stdout_lines = capsys.readouterr().out.splitlines()
    assert [line.split()[3] for line in stdout_lines] == ["n_lines=2", "n_lines=1"]


def test_backfill_from_archive_requires_archived_day(spark, command, landing, tmp_path):
    backfill_command = (
        f"backfill @archive --landing {tmp_path / 'expired'} @silver @gold --date {DAY}"
    )
    assert command(backfill_command) == 1
    assert command(f"compact @landing @archive --date {DAY}") == 0
    assert command(backfill_command) == 0
    assert collect_sorted_tuples(
        gold_table(spark, str(tmp_path / "gold")).read(), "avg_delay_sec"
    ) == [(450.0,)]


@pytest.mark.parametrize("kind", DAILY_TABLES)
def test_build_writes_only_requested_dates(
    spark, command, small_recording, tmp_path, kind
):
    assert (
        command(f"build {kind} --recording {small_recording} @output --date 2026-10-21")
        == 0
    )
    table = DAILY_TABLES[kind][2](spark, str(tmp_path / "output"))
    assert {
        str(day) for (day,) in collect_sorted_tuples(table.read(), "service_date")
    } == {"2026-10-21"}


def test_model_holdout_starts_at_requested_date(
    spark, command, small_recording, tmp_path
):
    options = f"--recording {small_recording} @output --holdout-from 2026-11-05"
    assert command(f"run late_trip_classifier {options}") == 0
    dates = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "output")), "service_date"
    )
    assert str(dates[0][0]) == "2026-11-05"
    with pytest.raises(SystemExit, match="holds nothing out"):
        command(f"run feed_outages {options}")


def test_replay_writes_gold(spark, command, small_recording, tmp_path):
    assert command(f"replay --recording {small_recording} @gold @quarantine") == 0
    assert not gold_table(spark, str(tmp_path / "gold")).read().isEmpty()


def test_daily_requires_date_argument(command):
    with pytest.raises(SystemExit):
        command("daily @table")


def test_jobs_are_listed_with_descriptions(command, capsys):
    assert command("jobs") == 0
    assert "five routes with the highest late share" in capsys.readouterr().out
