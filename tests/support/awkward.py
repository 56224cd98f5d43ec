"""Generate a synthetic recording that exercises edge cases.

Values are sampled from small pools of boundary values, so ties, conflicting duplicates, nulls and
empty IDs are common. Timestamps cluster around local midnight and the repeated hour at the end of
daylight saving time (DST). Corrupt payloads and malformed lines are intentional.
"""

import json
import math
import random
from datetime import date, timedelta

from tests.support import wire
from tests.support.rows import to_utc_datetime, json_line

# Local midnight before DST ends, both occurrences of the repeated hour, the next midnight, and one
# morning each in the previous and following weeks.
_BASE_TIMESTAMPS = [
    1_793_505_600,
    1_793_511_000,
    1_793_514_600,
    1_793_595_600,
    1_792_930_000,
    1_794_230_000,
]
_OFFSETS = [-601, -301, -300, -121, -120, -60, -1, 0, 1, 59, 60, 299, 300, 600, 901]
_LANDING_LAGS = [5, 5, 5, 5, 120, 420, 421, 4000, 90_000, 700_000]

_TRIPS = ["t1", "t2", "T1", "t3", "t4", "x" * 300, "", None]
_ROUTES = ["1", "1", "01", "a/b=c: d", "Ö", "\U0001f68c", "Ａ", "", None]
_VEHICLES = ["v1", "v1", "v2", "V1", "", None]
_DELAYS = [-61, -1, 0, 0, 60, 300, 301, 301, 900, 43_000, None, None]
_STOP_COORDINATES = {
    "s1": (41.5, -72.5),
    "s2": (41.503, -72.5),
    "s3": (41.507, -72.5),
    "S3": (41.507, -72.5),
    "east": (-16.0, 179.999),
    "west": (-16.0, -179.999),
    "pole 1": (89.999, 10.0),
    "pole 2": (89.999, -170.0),
}
_STOPS = [*_STOP_COORDINATES, "", None]
_INVALID_COORDINATES = [
    (0.0, 0.0),
    (None, 3.0),
    (91.0, 3.0),
    (math.nan, 3.0),
    (0.0, 180.0),
    (4.0, -181.0),
]

_BAD_LINES = [
    "",
    " \t",
    "not json",
    '{"feed_timestamp": 17',
    "{'trip_id': 't1'}",
    '{"trip_id": "t1",}',
    '{"trip_id": "t1"} x',
    '{"arrival_delay": NaN}',
    '[{"trip_id": "t1"}]',
    "null",
    '{"Trip_ID": "t1", "inner": {"stop_id": "s1"}}',
]
_EDGE_CASE_JSON_FIELDS = [
    '"arrival_delay": "12"',
    '"arrival_delay": 12.5',
    '"arrival_delay": 4294967296',
    '"route_id": 7',
    '"trip_id": true',
    '"feed_timestamp": null',
    '"note": {"route_id": "other", "list": [1, {"a": "}"}]}',
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    days = [date(2026, 10, 29) + timedelta(days=n) for n in range(7)]
    return {
        "trip_updates": _add_duplicates(
            rng, [_generate_prediction(rng) for _ in range(2500)]
        ),
        "vehicle_positions": _add_duplicates(rng, _generate_positions(rng)),
        "feed_snapshots": [_generate_poll(rng, poll_id) for poll_id in range(150)],
        "landing_files": _generate_landing_files(rng, days),
        "landing_folders": _generate_landing_folders(days),
        "run_requests": _generate_requests(rng, days),
    }


def _generate_timestamp(rng):
    return rng.choice(_BASE_TIMESTAMPS) + rng.choice(_OFFSETS)


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_prediction(rng):
    timestamp = _generate_timestamp(rng)
    return {
        "feed_timestamp": timestamp,
        "trip_id": rng.choice(_TRIPS),
        "route_id": rng.choice(_ROUTES),
        "direction_id": rng.choice([0, 0, 1, None]),
        "vehicle_id": rng.choice(_VEHICLES),
        "stop_id": rng.choice(_STOPS),
        "stop_sequence": rng.choice([1, 2, 10, None]),
        "arrival_delay": rng.choice(_DELAYS),
        "departure_delay": rng.choice(_DELAYS * 4 + [2**31 - 1, -(2**31)]),
        "landed_at": to_utc_datetime(timestamp + rng.choice(_LANDING_LAGS)),
    }


def _generate_positions(rng):
    """Generate positions where vehicles usually keep their trip and stop, forming consecutive runs."""
    rows = []
    for vehicle_id in _VEHICLES[1:]:
        trip_id, stop_id = "t1", "s1"
        for timestamp in sorted(
            base + offset for base in _BASE_TIMESTAMPS for offset in _OFFSETS
        ):
            if rng.random() < 0.3:
                stop_id = rng.choice(_STOPS)
            if rng.random() < 0.15:
                trip_id = rng.choice([*_TRIPS[1:], "untold"])
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                stop_lat, stop_lon = _STOP_COORDINATES.get(stop_id, (41.6, -72.6))
                coordinates = (stop_lat + rng.choice([0, 1e-4, -2e-4]), stop_lon)
                latitude, longitude = (
                    rng.choice(_INVALID_COORDINATES)
                    if rng.random() < 0.1
                    else coordinates
                )
                rows.append(
                    {
                        "feed_timestamp": timestamp,
                        "vehicle_id": vehicle_id,
                        "trip_id": trip_id,
                        "route_id": rng.choice(_ROUTES),
                        "latitude": latitude,
                        "longitude": longitude,
                        "current_status": rng.choice([1] * 8 + [0, 2, None]),
                        "stop_id": stop_id,
                        "landed_at": to_utc_datetime(
                            timestamp + rng.choice(_LANDING_LAGS)
                        ),
                    }
                )
    return rows + [
        rows[0] | {"feed_timestamp": base + 2000} for base in _BASE_TIMESTAMPS[:3]
    ]


def _generate_entity(rng):
    events = [0, 301, -5, {}, None]
    stops = [
        wire.stop(
            rng.choice(_STOPS), rng.choice([0, 1, 2, None]), *rng.choices(events, k=2)
        )
        for _ in range(rng.randrange(5))
    ]
    update = wire.trip_update(
        *stops,
        trip_id=rng.choice(_TRIPS),
        route_id=rng.choice(_ROUTES),
        direction=rng.choice([0, 1, None]),
        vehicle_id=rng.choice(_VEHICLES),
    )
    vehicle = wire.vehicle(
        rng.choice(_VEHICLES),
        *rng.choices([41.1, 0.0, None], k=2),
        rng.choice([0, 1, None]),
        rng.choice(_STOPS),
    )
    edge_cases = [
        update | vehicle,
        {3: {2: stops}},
        {4: {}},
        {},
        {1: "alert", 5: {1: 4}},
    ]
    return rng.choice(
        [update, update, update, vehicle, vehicle, rng.choice(edge_cases)]
    )


def _generate_poll(rng, poll_id):
    timestamp = rng.choice(_BASE_TIMESTAMPS) + rng.choice([-60, -1, 0, 60])
    header_timestamp = rng.choice([timestamp] * 20 + [0, None])
    payload = wire.feed(
        header_timestamp, *(_generate_entity(rng) for _ in range(rng.randrange(5)))
    )
    return {
        "poll_id": poll_id,
        "feed_type": rng.choice(
            ["trip_updates"] * 5 + ["vehicle_positions"] * 4 + ["alerts"]
        ),
        "fetched_at": to_utc_datetime(
            timestamp + rng.choice([3, 3, 3.5, 100, 200_000])
        ),
        "payload": rng.choice(
            [payload] * 15 + [payload[:-1], b"<html>busy</html>", b""]
        ),
    }


def _generate_json_line(rng, clean):
    line = json_line(_generate_prediction(rng))
    if rng.random() < 0.2:
        return f"{line[:-1]}, {rng.choice(_EDGE_CASE_JSON_FIELDS)}}}"
    if rng.random() < 0.2:
        return json.dumps(json.loads(line), separators=(",", ":"), ensure_ascii=False)
    return (
        rng.choice(_BAD_LINES[: 2 if clean else None]) if rng.random() < 0.2 else line
    )


def _generate_landing_files(rng, days):
    """Generate a week of landing files.

    Two days have malformed lines, two are clean, one has no delays and two have no trip updates.
    """
    files = {
        (days[4], "trip_updates_1.json"): json_line(
            _generate_prediction(rng) | _NO_DELAY
        )
    }
    for day in days[:4]:
        for file_number in (9, 10, 11):
            lines = [_generate_json_line(rng, clean=day >= days[2]) for _ in range(80)]
            text = rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])
            files[day, f"trip_updates_{file_number}.json"] = text
        files[day, "trip_updates_12.json"] = ""
        files[day, ".trip_updates_13.tmp"] = json_line(_generate_prediction(rng))
    for day in days[:6]:
        files[day, "vehicle_positions_9.json"] = (
            '{"vehicle_id": "v1", "latitude": 4}\n{"vehi\r'
        )
    return [
        {
            "folder_date": day,
            "file_name": name,
            "modified_at": to_utc_datetime(_generate_timestamp(rng)),
            "content": text,
        }
        for (day, name), text in files.items()
    ]


_NO_DELAY = {"arrival_delay": None, "departure_delay": None}


def _generate_landing_folders(days):
    marked_at = to_utc_datetime(_BASE_TIMESTAMPS[3] + 6 * 3600)
    return [
        {"folder_date": d, "marked_at": None if d == days[1] else marked_at}
        for d in days
    ]


def _generate_requests(rng, days):
    return [
        {
            "request_id": request_id,
            "run_date": rng.choice([*days, date(2026, 10, 25), date(2030, 1, 1)]),
            "requested_at": to_utc_datetime(
                _BASE_TIMESTAMPS[3] + rng.choice([-90_000, -0.5, 0, 0, 5, 4000])
            ),
            "min_files": rng.choice([None, None, 0, 4, 5]),
            "min_rows": rng.choice([None, None, 0, 1000]),
        }
        for request_id in range(40)
    ]
