"""Unit tests for the core cleaning, metric and service date rules."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from punctua.functions import clock
from punctua.operators.cleaning import clean_fixes, clean_predictions
from punctua.operators.days import filter_by_service_dates
from punctua.operators.metrics import gold_from_landed, route_window_delay
from punctua.session import session_settings
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import (
    DAY,
    MIDNIGHT,
    NEXT_DAY,
    T0,
    to_utc_datetime,
    position,
    positions,
    prediction,
    make_predictions_df,
)


def test_cleaning_drops_incomplete_rows_and_duplicates(spark):
    df = make_predictions_df(
        spark,
        prediction(),
        prediction(),
        prediction(delay=None, departure_delay=90, trip_id="t2"),
        prediction(delay=None, trip_id="t3"),
        prediction(trip_id="t4", route_id=None),
        prediction(delay=0, departure_delay=90, trip_id="", route_id=""),
    )
    cleaned_df = clean_predictions(df)
    assert collect_sorted_tuples(cleaned_df, "trip_id", "delay_sec") == [
        ("", 0),
        ("t1", 60),
        ("t2", 90),
    ]


def test_deduplication_keeps_first_complete_row_in_sort_order(spark):
    df = make_predictions_df(
        spark,
        prediction(delay=None, stop_sequence=0),
        prediction(delay=1, stop_sequence=None),
        prediction(delay=2, stop_sequence=9),
        prediction(delay=4, stop_sequence=1),
        prediction(delay=3, stop_sequence=1, vehicle_id=None),
        prediction(delay=3, stop_sequence=1, vehicle_id="v9"),
    )
    assert collect_sorted_tuples(clean_predictions(df), "delay_sec", "vehicle_id") == [
        (3, "v9")
    ]


def test_deduplication_keeps_valid_position_over_invalid_ones(spark):
    coordinates = [
        (0.0, 0.0),
        (-91.0, 1.0),
        (math.nan, 1.0),
        (None, 1.0),
        (0.0, 1.0),
        (5.0, 1.0),
    ]
    df = positions(
        spark, *(position(latitude=lat, longitude=lon) for lat, lon in coordinates)
    )
    assert collect_sorted_tuples(clean_fixes(df), "latitude", "longitude") == [
        (0.0, 1.0)
    ]


def test_exactly_five_minutes_is_not_late(spark):
    df = make_predictions_df(
        spark,
        prediction(T0, 0),
        prediction(T0 + 30, 600),
        prediction(T0, 300, trip_id="t2"),
        prediction(T0, 100, trip_id="t3", route_id="B"),
    )
    assert collect_sorted_tuples(gold_from_landed(df)) == [
        (DAY, "A", 300.0, 600, 600, 1 / 3, 2, 3),
        (DAY, "B", 100.0, 100, 100, 0.0, 1, 1),
    ]


def test_p90_is_exact_for_any_group_size(spark):
    rng = random.Random(1)
    delays = {
        n: [rng.randint(-9000, 9000) for _ in range(n)]
        for n in (1, 9, 10, 11, 70, 30_001)
    }
    rows = [
        prediction(T0, delay, route_id=f"{n:05}", trip_id=f"{n} {i}")
        for n, values in delays.items()
        for i, delay in enumerate(values)
    ]
    expected = [
        (f"{n:05}", sorted(values)[-(-9 * n // 10) - 1]) for n, values in delays.items()
    ]
    gold_df = gold_from_landed(make_predictions_df(spark, *rows))
    assert collect_sorted_tuples(gold_df, "route_id", "p90_delay_sec") == expected


def test_windows_count_duplicates_and_are_end_exclusive(spark):
    df = make_predictions_df(
        spark,
        prediction(T0, 60),
        prediction(T0, 60),
        prediction(T0 + 299, 180, trip_id=None, stop_id=None),
        prediction(T0 + 40, None),
        prediction(T0 + 30, None, departure_delay=30, route_id="B"),
        prediction(T0 + 300, 600),
    )
    assert collect_sorted_tuples(route_window_delay(df)) == [
        (to_utc_datetime(T0), to_utc_datetime(T0 + 300), "A", 100.0, 3),
        (to_utc_datetime(T0), to_utc_datetime(T0 + 300), "B", 30.0, 1),
        (to_utc_datetime(T0 + 300), to_utc_datetime(T0 + 600), "A", 600.0, 1),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_service_date_and_local_hour_ignore_session_time_zone(spark, zone):
    expected = [
        (0, date(1969, 12, 31), 19),
        (MIDNIGHT - 1, DAY, 23),
        (MIDNIGHT, NEXT_DAY, 0),
        (1_793_511_000, date(2026, 11, 1), 1),
        (1_793_514_600, date(2026, 11, 1), 1),
        (2**63 - 1, None, None),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        df = make_predictions_df(
            spark, *(prediction(feed_timestamp=row[0]) for row in expected)
        )
        actual_df = df.select(
            F.col("feed_timestamp"),
            clock.service_date().alias("d"),
            clock.local_hour().alias("h"),
        )
        assert collect_sorted_tuples(actual_df) == expected


def test_service_date_filter_covers_full_25_hour_dst_day(spark):
    start, end = 1_793_505_600, 1_793_595_600
    df = make_predictions_df(spark, *map(prediction, (start - 1, start, end - 1, end)))
    assert collect_sorted_tuples(
        filter_by_service_dates(df, [date(2026, 11, 1)]), "feed_timestamp"
    ) == [(start,), (end - 1,)]
    assert filter_by_service_dates(df, []).isEmpty()


def test_service_date_filter_excludes_days_between_requested_dates(spark):
    df = make_predictions_df(spark, *(prediction(T0 + 86_400 * n, n) for n in range(5)))
    dates = [DAY.replace(day=18), DAY, NEXT_DAY, DAY, date.min, date.max]
    assert collect_sorted_tuples(
        filter_by_service_dates(df, dates), "arrival_delay"
    ) == [(0,), (1,), (3,)]
