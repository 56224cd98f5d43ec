"""Reference implementations that compute expected feed job results one poll at a time."""

from datetime import datetime
from zoneinfo import ZoneInfo

from tests.support.rows import read_rows
from tests.support.wire import decode, get


def to_local_date(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, ZoneInfo("America/New_York")).date()


def read_decoded_polls(recording):
    """Return all polls in fetch order.

    Each poll includes the decoded ``feed`` (``None`` if corrupt) and the header timestamp ``at``.
    """
    polls = read_rows(recording, "feed_snapshots")
    for poll in polls:
        poll["feed"] = decode(poll["payload"])
        poll["at"] = get(poll["feed"] or {}, 1, 3, default=0)
    return sorted(polls, key=lambda poll: (poll["fetched_at"], poll["poll_id"]))


def read_valid_polls(recording, *feed_types):
    polls = [poll for poll in read_decoded_polls(recording) if poll["feed"] is not None]
    return [poll for poll in polls if not feed_types or poll["feed_type"] in feed_types]


def newest(polls):
    return list({(poll["feed_type"], poll["at"]): poll for poll in polls}.values())


def stop_updates(poll):
    for entity in poll["feed"].get(2, []):
        for stop in get(entity, 3, 2, default=[]):
            yield entity[3], stop


def flat_records(poll):
    if poll["feed_type"] == "trip_updates":
        return [
            {
                "feed_timestamp": poll["at"],
                "trip_id": get(update, 1, 1, default=""),
                "route_id": get(update, 1, 5, default=""),
                "direction_id": get(update, 1, 6, default=0),
                "vehicle_id": get(update, 3, 1) or None,
                "stop_id": stop.get(4, ""),
                "stop_sequence": stop.get(1, 0),
                "arrival_delay": stop[2].get(1, 0) if 2 in stop else None,
                "departure_delay": stop[3].get(1, 0) if 3 in stop else None,
            }
            for update, stop in stop_updates(poll)
        ]
    return [
        {
            "feed_timestamp": poll["at"],
            "vehicle_id": get(entity, 4, 8, 1, default=""),
            "trip_id": get(entity, 4, 1, 1, default=""),
            "route_id": get(entity, 4, 1, 5, default=""),
            "latitude": get(entity, 4, 2, 1, default=0.0),
            "longitude": get(entity, 4, 2, 2, default=0.0),
            "current_status": get(entity, 4, 4, default=2),
            "stop_id": get(entity, 4, 7) or None,
        }
        for entity in poll["feed"].get(2, [])
        if 4 in entity
    ]


def simulate_rollover(polls):
    """Return each day's poll count, closing time and count of polls received after closing.

    The closing time is the fetch time of the poll that triggered the rollover.
    """
    status_by_day, current_day = {}, None
    for poll in polls:
        day = to_local_date(poll["at"])
        status = status_by_day.setdefault(
            day, {"n_polls": 0, "closed_at": None, "n_after": None}
        )
        status["n_polls"] += 1
        if status["closed_at"]:
            status["n_after"] += 1
        if current_day and day > current_day:
            status_by_day[current_day].update(closed_at=poll["fetched_at"], n_after=0)
        current_day = max(day, current_day or day)
    return status_by_day
