"""Tests that compare estimates from stored sketches with exact results."""

import math

import pytest
from pyspark.sql import functions as F

from punctua.definitions import load_sql_definition
from punctua.plans import summaries
from tests.support.compare import query, records
from tests.support.rows import DAY


@pytest.fixture(params=["medium", "awkward"])
def recording(request):
    return request.getfixturevalue(f"{request.param}_recording")


def test_weekly_percentile_rank_error_is_within_two_percent(spark, recording):
    rows = query(recording, load_sql_definition("weekly_delays"))
    exact_delays = {(row["week_start"], row["route_id"]): row["delays"] for row in rows}
    weeks = records(summaries.run_weekly_delay_quantiles(spark, recording))
    assert len(weeks) == len(exact_delays)
    for week in weeks:
        delays = exact_delays[week["week_start"], week["route_id"]]
        assert week["n_predictions"] == (n := len(delays))
        for percentile in summaries.PERCENTILES:
            min_rank = max(math.floor((percentile - 2) * n / 100), 1)
            max_rank = min(math.ceil((percentile + 2) * n / 100), n)
            assert (
                delays[min_rank - 1]
                <= week[f"p{percentile}_delay_sec"]
                <= delays[max_rank - 1]
            )
        assert week["p50_delay_sec"] <= week["p90_delay_sec"] <= week["p99_delay_sec"]


def test_approx_distinct_counts_are_within_five_percent(spark, recording):
    rows = query(recording, load_sql_definition("exact_ids_by_period"))
    exact_counts = {(row["period"], row["period_start"]): row for row in rows}
    periods = records(summaries.run_distinct_trips_by_period(spark, recording))
    assert len(periods) == len(exact_counts)
    for period in periods:
        expected = exact_counts[period["period"], period["period_start"]]
        assert period["n_predictions"] == expected["n_predictions"]
        for name in summaries.DISTINCT_ID_COLUMNS:
            assert period[f"approx_{name}"] == pytest.approx(expected[name], rel=0.05)


def test_sketches_stay_small_and_accurate_for_a_million_distinct_values(spark):
    silver_df = spark.range(1_000_000).withColumns(
        {
            "service_date": F.lit(DAY),
            "route_id": F.lit("A"),
            "delay_sec": F.col("id").cast("int"),
            "trip_id": F.col("id").cast("string"),
            "vehicle_id": F.lit(None).cast("string"),
            "stop_id": F.lit(""),
        }
    )
    delay_sketches = summaries.build_daily_delay_sketches(silver_df)
    id_sketches = summaries.build_daily_id_sketches(silver_df)
    assert len(delay_sketches.first().delays) < 25_000
    assert len(id_sketches.first().trips) < 35_000
    week = summaries.estimate_weekly_delay_quantiles(delay_sketches).first()
    assert week.p90_delay_sec == pytest.approx(900_000, abs=20_000)
    period = summaries.estimate_distinct_ids_by_period(id_sketches).first()
    assert period.approx_trips == pytest.approx(1_000_000, rel=0.05)
    assert (period.approx_vehicles, period.approx_stops) == (0, 1)
