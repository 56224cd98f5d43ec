"""What the batch jobs store, and what they do when run again. Bad lines here are made up."""

import os
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from punctua.definitions import load_sql_definition
from punctua.plans import compaction, landing, rejects, revisions, silver, warehouse
from punctua.plans.gold import rebuild_days
from punctua.plans.layers import Layers, silver_table
from punctua.session import session_settings
from punctua.sources.partitioned_table import DayTable
from punctua.sources.recording import Recording
from punctua.sources.serving_table import ServingTable, temporary_serving_table
from tests.support.compare import (
    assert_same_rows,
    query,
    records,
    collect_sorted_tuples,
)
from tests.support.rows import (
    DAY,
    MIDNIGHT,
    NEXT_DAY,
    T0,
    make_df,
    to_utc_datetime,
    json_line,
    position,
    positions,
    prediction,
    make_predictions_df,
    read_rows,
    write_recording,
)

BOTH_DAYS = [DAY, NEXT_DAY]


@pytest.fixture
def layers(spark):
    layers = Layers.in_scratch(spark)
    rows = make_predictions_df(spark, prediction(T0), prediction(MIDNIGHT))
    rebuild_days(rows, layers.silver, layers.gold)
    return layers


@pytest.fixture
def serving(spark, tmp_path):
    with temporary_serving_table(spark, str(tmp_path / "serving")) as table:
        yield table


def make_landing_file(content, name="trip_updates_1.json"):
    return {
        "folder_date": DAY,
        "file_name": name,
        "modified_at": to_utc_datetime(T0),
        "content": content,
    }


def test_backfill_replaces_its_days_and_keeps_the_others(spark, layers):
    rows = prediction(T0, 120), prediction(T0 + 30, 240), prediction(MIDNIGHT, 9)
    later = make_predictions_df(spark, *rows)
    for _ in range(2):
        rebuild_days(later, layers.silver, layers.gold, [DAY])
    assert collect_sorted_tuples(layers.silver.read(), "delay_sec") == [
        (60,),
        (120,),
        (240,),
    ]
    gold = collect_sorted_tuples(layers.gold.read(), "service_date", "avg_delay_sec")
    assert gold == [(DAY, 180.0), (NEXT_DAY, 60.0)]


def test_a_day_that_lost_its_rows_is_cleared_all_the_way(spark, layers, serving):
    warehouse.load_days(layers.gold, layers.staging, serving, BOTH_DAYS)
    rebuild_days(
        make_predictions_df(spark, prediction(T0, None)),
        layers.silver,
        layers.gold,
        [DAY],
    )
    warehouse.load_days(layers.gold, layers.staging, serving, [DAY])
    for table in (layers.silver, layers.gold, layers.staging.gold, serving):
        assert collect_sorted_tuples(table.read(BOTH_DAYS), "service_date") == [
            (NEXT_DAY,)
        ]
    assert collect_sorted_tuples(
        warehouse.check_serving_days(layers.gold, serving, BOTH_DAYS)
    ) == [
        (DAY, 0, 0, "loaded table has 0 rows for this date", False),
        (NEXT_DAY, 1, 1, "", True),
    ]


def test_a_rerun_without_dates_empties_a_day_that_has_no_survivors(
    spark, layers, tmp_path
):
    usable, unusable = (
        make_predictions_df(spark, prediction(T0, delay)) for delay in (60, None)
    )
    rebuild_days(unusable, layers.silver, layers.gold)
    for table in (layers.silver, layers.gold):
        assert collect_sorted_tuples(table.read(), "service_date") == [(NEXT_DAY,)]

    def files(row):
        return make_df(spark, "landing_files", [make_landing_file(json_line(row))])

    reruns = [
        (
            silver.build_silver,
            silver_table,
            files(prediction()),
            files(prediction(T0, None)),
        ),
        (revisions.build_history, revisions.history_table, usable, unusable),
        (
            silver.build_positions,
            silver.positions_table,
            positions(spark, position()),
            positions(spark, position(latitude=None)),
        ),
    ]
    for build, make_table, first, second in reruns:
        table = make_table(spark, str(tmp_path / build.__name__))
        build(first, table)
        assert table.read().count() == 1
        build(second, table)
        assert table.read().isEmpty()


def test_every_request_is_loaded_in_its_turn(spark, tmp_path, monkeypatch):
    requests = [
        {
            "request_id": 3 - n,
            "run_date": DAY,
            "requested_at": to_utc_datetime(T0 + 100 * n + 5),
        }
        for n in range(3)
    ]
    rows = [prediction(T0 + 100 * n) for n in range(4)]
    recording = write_recording(tmp_path, trip_updates=rows, run_requests=requests)
    served, replace = [], ServingTable.replace

    def replace_and_look(serving, *args):
        replace(serving, *args)
        served.append(collect_sorted_tuples(serving.read([DAY]), "n_predictions"))

    monkeypatch.setattr(ServingTable, "replace", replace_and_look)
    loaded = warehouse.run_warehouse_partition_load(spark, recording)
    assert served == [[(1,)], [(2,)], [(3,)]]
    assert collect_sorted_tuples(loaded, "request_id", "n_predictions") == [(1, 3)]


def test_a_day_without_gold_files_fails_before_anything_is_loaded(layers, serving):
    with pytest.raises(FileNotFoundError, match="2026-01-20"):
        warehouse.load_days(
            layers.gold, layers.staging, serving, [DAY, DAY.replace(day=20)]
        )
    assert layers.staging.gold.read().isEmpty()
    assert serving.read(BOTH_DAYS).isEmpty()


def test_reloading_an_existing_catalog_table_keeps_other_days(spark, layers):
    layers.gold.read().write.partitionBy("service_date").saveAsTable("made_elsewhere")
    serving = ServingTable(spark, "made_elsewhere")
    warehouse.load_days(layers.gold, layers.staging, serving, [DAY])
    assert collect_sorted_tuples(serving.read(BOTH_DAYS), "service_date") == [
        (DAY,),
        (NEXT_DAY,),
    ]


def test_a_new_catalog_entry_finds_the_days_at_a_relative_location(
    spark, layers, tmp_path
):
    location = os.path.relpath(tmp_path / "the serving table")
    with temporary_serving_table(spark, location) as first:
        warehouse.load_days(layers.gold, layers.staging, first, [DAY])
    assert (tmp_path / "the serving table" / f"service_date={DAY}").is_dir()
    with temporary_serving_table(spark, location) as second:
        assert collect_sorted_tuples(second.read(BOTH_DAYS), "service_date") == [(DAY,)]


def test_the_check_lists_all_problems_and_rolls_nothing_back(layers, serving):
    gold = layers.gold.read([DAY])
    holes = gold.withColumns({"route_id": F.lit(None), "n_predictions": F.lit(None)})
    serving.replace(gold.union(holes).union(holes), [DAY])
    (verdict,) = records(warehouse.check_serving_days(layers.gold, serving, [DAY]))
    assert verdict["problems"].split("; ") == [
        "row count mismatch: loaded 3, gold has 1",
        "2 null values in route_id",
        "2 null values in n_predictions",
    ]
    assert serving.read([DAY]).count() == 3


def test_stage_export_accounts_for_every_gold_row(spark, recording):
    expected = [
        day | {"n_files": 1}
        for day in query(recording, load_sql_definition("staged_days"))
    ]
    assert_same_rows(warehouse.run_gold_stage_export(spark, recording), expected)


def test_the_manifest_lists_the_staged_files_in_name_order(spark, layers):
    rows = (prediction(trip_id=name, route_id=name) for name in "ABCDE")
    landed = make_predictions_df(spark, *rows)
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        for _ in range(2):
            rebuild_days(landed, layers.silver, layers.gold, [DAY])
            warehouse.stage_days(layers.gold, layers.staging, [DAY])
    manifest = pq.read_table(layers.staging.manifest.data_files(DAY))
    listed = [
        path.removeprefix("file://") for path in manifest["file_path"].to_pylist()
    ]
    assert len(listed) == 3
    assert listed == layers.staging.gold.data_files(DAY)
    assert all(f"/gold/route_daily_metrics/date={DAY}/" in path for path in listed)
    copies = listed
    originals = layers.gold.data_files(DAY)
    assert {Path(p).read_bytes() for p in copies} == {
        Path(p).read_bytes() for p in originals
    }


def test_unreadable_lines_are_quarantined_with_their_text(spark, tmp_path):
    content = f"{json_line(prediction())}\r\n\n[1]\n{{'a': 1}}"
    quarantine = landing.raw_line_table(spark, str(tmp_path))
    files = make_df(spark, "landing_files", [make_landing_file(content)])
    scanned = landing.scan_landing(files, "trip_updates", quarantine)
    assert collect_sorted_tuples(scanned, "line_no", "readable") == [
        (1, True),
        (3, False),
        (4, False),
    ]
    assert collect_sorted_tuples(quarantine.read(), "line_no", "line") == [
        (3, "[1]"),
        (4, "{'a': 1}"),
    ]


def test_the_archive_holds_every_line_of_the_marked_days(spark, recording, tmp_path):
    marked = {
        f["folder_date"]
        for f in read_rows(recording, "landing_folders")
        if f["marked_at"]
    }
    n_files, lines = Counter(), defaultdict(list)
    for file in read_rows(recording, "landing_files"):
        named = re.fullmatch(
            r"(trip_updates|vehicle_positions)_.*\.json", file["file_name"]
        )
        if named and file["folder_date"] in marked:
            group = file["folder_date"], named[1]
            n_files[group] += 1
            numbered = enumerate(re.split("\r?\n", file["content"]), 1)
            lines[group] += [
                (group[0], named[0], n, x) for n, x in numbered if x.strip(" \t")
            ]
    expected = [
        {
            "folder_date": day,
            "feed_type": feed,
            "n_source_files": count,
            "n_lines": len(lines[day, feed]),
            "n_bytes": sum(len(line[-1].encode()) for line in lines[day, feed]),
            "checksum": sum(zlib.crc32(line[-1].encode()) for line in lines[day, feed]),
        }
        for (day, feed), count in n_files.items()
    ]
    source = Recording(spark, recording)
    for _ in range(2):
        summary = compaction.compact_landing(
            source.landing_files(), source.landing_folders(), str(tmp_path)
        )
    assert_same_rows(summary, expected)
    archived = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert collect_sorted_tuples(archived) == sorted(
        line for group in lines.values() for line in group
    )


@pytest.mark.parametrize(
    "kept", [[(1, "a")], [(1, "b"), (2, "a")], [(1, "a"), (2, "B")]]
)
def test_verification_notices_lost_moved_and_changed_lines(spark, kept):
    rows = [(DAY, "trip_updates_1.json", *line, "trip_updates") for line in kept]
    archived = spark.createDataFrame(
        rows, [*landing.RAW_LINE_SCHEMA.names, "feed_type"]
    )
    with pytest.raises(compaction.ArchiveMismatch):
        compaction.verify_archive(
            archived, make_df(spark, "landing_files", [make_landing_file("a\nb")])
        )


def test_rejects_are_stored_with_their_outcome(spark, tmp_path):
    rows = [prediction()] * 3 + [prediction(delay=61), prediction(stop_sequence=7)]
    rows += [prediction(trip_id=None, route_id=None), prediction(MIDNIGHT, None)]
    table = DayTable(spark, str(tmp_path), rejects.REJECTS_SCHEMA)
    rejects.audit_rejects(make_predictions_df(spark, *rows), table)
    assert collect_sorted_tuples(
        table.read(), "service_date", "outcome", "arrival_delay", "n_copies"
    ) == [
        (DAY, "conflict", 61, 1),
        (DAY, "duplicate", 60, 2),
        (DAY, "null_trip", 60, 1),
        (DAY, "other_visit", 60, 1),
        (NEXT_DAY, "null_delay", None, 1),
    ]
    rejects.audit_rejects(make_predictions_df(spark, prediction()), table)
    assert collect_sorted_tuples(table.read(), "outcome") == [("null_delay",)]


def test_a_rerun_replaces_its_day_of_the_revision_history(spark, tmp_path):
    history = DayTable(spark, str(tmp_path), revisions.HISTORY_SCHEMA)
    revisions.build_history(
        make_predictions_df(spark, prediction(T0), prediction(MIDNIGHT)), history
    )
    rows = (prediction(T0 + n, delay) for n, delay in enumerate([5, 5, 9, 5]))
    revisions.build_history(make_predictions_df(spark, *rows), history, [DAY])
    assert collect_sorted_tuples(
        history.read(), "valid_from", "valid_to", "version_no", "n_predictions"
    ) == [
        (T0, T0 + 2, 1, 2),
        (T0 + 2, T0 + 3, 2, 1),
        (T0 + 3, None, 3, 1),
        (MIDNIGHT, None, 1, 1),
    ]


def test_a_rerun_replaces_its_day_of_positions(spark, tmp_path):
    table = silver.positions_table(spark, str(tmp_path))
    silver.build_positions(positions(spark, position(T0), position(MIDNIGHT)), table)
    silver.build_positions(
        positions(spark, position(T0 + 1), position(MIDNIGHT + 1)), table, [DAY]
    )
    assert collect_sorted_tuples(table.read(), "event_time") == [
        (to_utc_datetime(T0 + 1),),
        (to_utc_datetime(MIDNIGHT),),
    ]
