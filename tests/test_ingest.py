"""Test streaming feed ingestion. Corrupt payloads are synthetic."""

import json
from collections import defaultdict

from punctua.defaults import FEEDS
from punctua.sources.landing_folder import LandingFolder
from punctua.streaming.ingest import FeedIngest, run_feed_ingest_stream
from tests.support import feeds, wire
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.rows import DAY, T0, FileStreamSource, make_df, to_utc_datetime


def make_ingest_job(spark, tmp_path):
    return FeedIngest(
        LandingFolder(spark, str(tmp_path / "landing")), str(tmp_path / "state")
    )


def landed(tmp_path):
    return {
        (path.parent.name, path.name): list(
            map(json.loads, path.read_bytes().splitlines())
        )
        for path in tmp_path.glob("landing/*/*")
        if path.name != "_SUCCESS" and path.suffix != ".crc"
    }


def make_poll(poll_id, payload):
    fetched_at = to_utc_datetime(T0 + poll_id)
    return {
        "poll_id": poll_id,
        "feed_type": FEEDS[0],
        "fetched_at": fetched_at,
        "payload": payload,
    }


def test_summary_aggregates_latest_snapshots(spark, recording):
    polls = feeds.read_valid_polls(recording, *FEEDS)
    status_by_day = feeds.simulate_rollover(polls)
    groups = defaultdict(list)
    for snapshot in feeds.newest(polls):
        groups[feeds.to_local_date(snapshot["at"]), snapshot["feed_type"]].append(
            snapshot
        )
    expected = [
        {
            "service_date": day,
            "feed_type": feed_type,
            "n_snapshots": len(group),
            "n_records": sum(len(feeds.flat_records(snapshot)) for snapshot in group),
            "last_feed_timestamp": max(snapshot["at"] for snapshot in group),
            "is_complete": status_by_day[day]["closed_at"] is not None,
        }
        for (day, feed_type), group in groups.items()
    ]
    assert_same_rows(run_feed_ingest_stream(spark, recording), expected)


def test_stream_restarts_do_not_affect_output(spark, awkward_recording, tmp_path):
    source = FileStreamSource(spark, tmp_path, "feed_snapshots")
    all_polls = feeds.read_decoded_polls(awkward_recording)
    for start in range(0, len(all_polls), 40):
        source.add(*all_polls[start : start + 40])
        job = make_ingest_job(spark, tmp_path)
        job.start(source.stream(), interval_sec=None).awaitTermination()

    valid_polls = feeds.read_valid_polls(awkward_recording, *FEEDS)
    assert landed(tmp_path) == {
        (
            str(feeds.to_local_date(p["at"])),
            f"{p['feed_type']}_{p['at']}.json",
        ): feeds.flat_records(p)
        for p in valid_polls
    }
    status_by_day = feeds.simulate_rollover(valid_polls)
    closed_days = {
        str(day) for day, status in status_by_day.items() if status["closed_at"]
    }
    assert {
        path.parent.name for path in tmp_path.glob("landing/*/_SUCCESS")
    } == closed_days
    corrupt_ids = [
        (p["poll_id"],)
        for p in all_polls
        if p["feed"] is None and p["feed_type"] in FEEDS
    ]
    assert collect_sorted_tuples(job.quarantine.read(), "poll_id") == sorted(
        corrupt_ids
    )


def test_older_or_replayed_poll_does_not_overwrite_latest(spark, tmp_path):
    job = make_ingest_job(spark, tmp_path)
    for poll_id in (1, 3, 3, 2):
        payload = wire.feed(T0, wire.trip_update(wire.stop(arrival=poll_id)))
        job.land(make_df(spark, "feed_snapshots", [make_poll(poll_id, payload)]))
    ((path_parts, (record,)),) = landed(tmp_path).items()
    assert path_parts == (str(DAY), f"trip_updates_{T0}.json")
    assert (record["arrival_delay"], record["departure_delay"]) == (3, None)


def test_out_of_range_header_timestamp_is_quarantined(spark, tmp_path):
    job = make_ingest_job(spark, tmp_path)
    job.land(make_df(spark, "feed_snapshots", [make_poll(1, wire.feed(2**62))]))
    assert collect_sorted_tuples(job.quarantine.read(), "poll_id") == [(1,)]
    assert landed(tmp_path) == {}
