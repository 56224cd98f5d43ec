"""Test binary feed jobs against a reference decoder. Corrupt payloads are synthetic."""

from collections import defaultdict
from statistics import fmean

import pytest

from punctua.definitions import load_sql_definition
from punctua.operators import snapshots
from punctua.plans import feeds as jobs
from punctua.plans.layers import gold_table
from punctua.reports import feed_health
from punctua.sources.feed_messages import decode_polls
from punctua.sources.landing_folder import LandingFolder
from tests.support import feeds, wire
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
    write_recording,
)
from tests.support.wire import get


def polls(spark, *payloads, feed_type="trip_updates"):
    rows = [
        {
            "poll_id": n,
            "feed_type": feed_type,
            "fetched_at": to_utc_datetime(T0 + n),
            "payload": payload,
        }
        for n, payload in enumerate(payloads)
    ]
    return make_df(spark, "feed_snapshots", rows)


def make_entity_row(poll, entity_no, entity):
    kind = "trip_update" if 3 in entity else "vehicle" if 4 in entity else "other"
    if entity_no == 0:
        kind = "corrupt" if poll["feed"] is None else "empty"
    body = entity.get(3, entity.get(4, {}))
    vehicle = body if kind == "vehicle" else {}
    return {
        "poll_id": poll["poll_id"],
        "entity_no": entity_no,
        "kind": kind,
        "feed_timestamp": get(poll["feed"] or {}, 1, 3),
        "entity_id": entity.get(1),
        "trip_id": get(body, 1, 1),
        "route_id": get(body, 1, 5),
        "direction_id": get(body, 1, 6),
        "vehicle_id": get(body, 3 if kind == "trip_update" else 8, 1),
        "n_stop_updates": len(body.get(2, [])) if kind == "trip_update" else None,
        "latitude": get(vehicle, 2, 1),
        "longitude": get(vehicle, 2, 2),
        "current_status": vehicle.get(4),
        "stop_id": vehicle.get(7),
    }


def test_decode_preserves_unset_fields_as_null(spark, recording):
    expected = [
        make_entity_row(poll, entity_no, entity)
        for poll in feeds.read_decoded_polls(recording)
        for entity_no, entity in list(enumerate((poll["feed"] or {}).get(2, []), 1))
        or [(0, {})]
    ]
    assert_same_rows(jobs.run_feed_decode(spark, recording), expected)


@pytest.mark.parametrize(
    ("feed", "job"),
    [
        ("trip_updates", jobs.run_trip_updates_flatten),
        ("vehicle_positions", jobs.run_vehicle_positions_flatten),
    ],
)
def test_flatten_applies_feed_defaults(spark, recording, feed, job):
    expected = [
        {"poll_id": poll["poll_id"]} | record
        for poll in feeds.read_valid_polls(recording, feed)
        for record in feeds.flat_records(poll)
    ]
    assert_same_rows(job(spark, recording), expected)


def test_unset_arrival_delay_defaults_to_zero(spark):
    stops = wire.stop("a", 3, arrival=120), wire.stop(
        "b", None, arrival={}, departure=90
    )
    payload = wire.feed(
        T0, wire.trip_update(*stops, route_id=None, vehicle_id=""), wire.vehicle()
    )
    flattened_df = snapshots.flatten_trip_updates(decode_polls(polls(spark, payload)))
    assert collect_sorted_tuples(flattened_df.drop("poll_id")) == [
        (T0, "t1", "", 1, None, "a", 3, 120, None),
        (T0, "t1", "", 1, None, "b", 0, 0, 90),
    ]


def test_large_payloads_map_to_correct_poll_ids(spark):
    payloads = [wire.feed(T0 + n, {1: str(n) * 400_000}) for n in range(7)]
    entities_df = snapshots.flatten_feed_entities(
        decode_polls(polls(spark, *payloads).coalesce(1))
    )
    actual = [
        (e["poll_id"], e["feed_timestamp"], e["entity_id"][0])
        for e in records(entities_df)
    ]
    assert sorted(actual) == [(n, T0 + n, str(n)) for n in range(7)]


def test_invalid_utf8_marks_payload_as_corrupt(spark):
    payload = wire.feed(T0, {1: "??"}).replace(b"??", b"\xff\xfe")
    entities_df = snapshots.flatten_feed_entities(decode_polls(polls(spark, payload)))
    assert collect_sorted_tuples(entities_df, "kind") == [("corrupt",)]


def test_day_completion_matches_simulated_rollover(spark, recording):
    expected = [
        {
            "service_date": day,
            "n_polls": status["n_polls"],
            "is_complete": status["closed_at"] is not None,
            "closed_at": status["closed_at"],
            "n_polls_after_close": status["n_after"],
        }
        for day, status in feeds.simulate_rollover(
            feeds.read_valid_polls(recording)
        ).items()
    ]
    assert_same_rows(jobs.run_day_completion(spark, recording), expected)


def test_success_marker_is_written_only_for_previously_current_days(spark, tmp_path):
    timestamps = [T0, T0 + 2 * 86_400, T0 + 86_400, T0]
    jobs.close_days(
        polls(spark, *map(wire.feed, timestamps)), LandingFolder(spark, str(tmp_path))
    )
    assert [path.parent.name for path in tmp_path.glob("*/_SUCCESS")] == [str(DAY)]


def test_replay_matches_gold_from_latest_snapshots(spark, recording, tmp_path):
    latest_polls = feeds.newest(feeds.read_valid_polls(recording, "trip_updates"))
    landed_rows = [
        record for poll in latest_polls for record in feeds.flat_records(poll)
    ]
    flattened_recording = write_recording(tmp_path, trip_updates=landed_rows)
    expected = query(flattened_recording, load_sql_definition("route_daily_metrics"))
    assert_same_rows(jobs.run_snapshot_archive_replay(spark, recording), expected)


def test_replay_quarantines_corrupt_polls_and_overwrites_only_replayed_days(
    spark, tmp_path
):
    gold = gold_table(spark, str(tmp_path))
    quarantine = jobs.quarantine_table(spark, str(tmp_path / "quarantine"))
    update = wire.trip_update(wire.stop(arrival=60))
    initial_df = polls(
        spark, b"<html>", wire.feed(T0, update), wire.feed(MIDNIGHT, update)
    )
    jobs.replay_snapshots(initial_df, gold, quarantine)
    jobs.replay_snapshots(polls(spark, b"<html>", wire.feed(T0)), gold, quarantine)
    assert collect_sorted_tuples(gold.read(), "service_date") == [(NEXT_DAY,)]
    assert collect_sorted_tuples(quarantine.read(), "poll_id", "payload") == [
        (0, b"<html>")
    ]


def test_freshness_matches_reference_scan_in_fetch_order(spark, recording):
    daily_polls = defaultdict(list)
    max_timestamps = defaultdict(int)
    for poll in feeds.read_decoded_polls(recording):
        fetched_at = int(poll["fetched_at"].timestamp())
        poll.update(
            age=fetched_at - poll["at"],
            stale=poll["at"] <= max_timestamps[poll["feed_type"]],
        )
        max_timestamps[poll["feed_type"]] = max(
            max_timestamps[poll["feed_type"]], poll["at"]
        )
        daily_polls[poll["feed_type"], feeds.to_local_date(fetched_at)].append(poll)
    expected = []
    for (feed_type, day), group in daily_polls.items():
        ages = [poll["age"] for poll in group if poll["at"]]
        n_corrupt = sum(poll["feed"] is None for poll in group)
        expected.append(
            {
                "feed_type": feed_type,
                "fetch_date": day,
                "n_polls": len(group),
                "n_corrupt": n_corrupt,
                "n_untimed": len(group) - n_corrupt - len(ages),
                "n_not_newer": sum(poll["stale"] for poll in group if poll["at"]),
                "avg_age_sec": fmean(ages) if ages else None,
                "max_age_sec": max(ages, default=None),
            }
        )
    assert_same_rows(feed_health.run_feed_freshness(spark, recording), expected)


def test_unset_delay_audit_matches_reference(spark, recording):
    stops_by_route = defaultdict(list)
    for poll in feeds.newest(feeds.read_valid_polls(recording, "trip_updates")):
        for update, stop in feeds.stop_updates(poll):
            if 2 in stop or 3 in stop:
                stops_by_route[get(update, 1, 5, default="")].append(stop)
    expected = []
    for route_id, stops in stops_by_route.items():
        events = [stop.get(2, stop.get(3)) for stop in stops]
        explicit_delays = [get(stop, 2, 1, default=get(stop, 3, 1)) for stop in stops]
        explicit_delays = [delay for delay in explicit_delays if delay is not None]
        expected.append(
            {
                "route_id": route_id,
                "n_predictions": len(stops),
                "n_defaulted": sum(1 not in event for event in events),
                "avg_default_delay_sec": fmean(event.get(1, 0) for event in events),
                "avg_stated_delay_sec": (
                    fmean(explicit_delays) if explicit_delays else None
                ),
            }
        )
    assert_same_rows(feed_health.run_unset_delay_audit(spark, recording), expected)
