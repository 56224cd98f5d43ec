"""Tests that the network rollup counts distinct trips exactly without expanding rows per level."""

from punctua.reports.routes import network_delay_rollup
from tests.support.rows import (
    DAY,
    MIDNIGHT,
    NEXT_DAY,
    T0,
    prediction,
    make_predictions_df,
)
from tests.support.shuffles import measure_shuffle_rows


def test_rollup_levels_do_not_multiply_shuffle_rows(spark):
    predictions_df = make_predictions_df(
        spark, *(prediction(trip_id=f"t{n}") for n in range(500))
    )
    rollup_df = network_delay_rollup(predictions_df)
    assert max(n for _, n in measure_shuffle_rows(rollup_df)) == 500
    assert [row.n_trips for row in rollup_df.collect()] == [500] * 4


def test_counts_distinct_trips_per_group(spark):
    predictions_df = make_predictions_df(
        spark,
        prediction(T0),
        prediction(T0, trip_id=""),
        prediction(T0 + 1, direction_id=None),
        prediction(T0 + 2, route_id="B"),
        prediction(MIDNIGHT, route_id="B"),
        prediction(feed_timestamp=2**63 - 1, direction_id=None),
    )
    counts = {
        tuple(row[:4]): row.n_trips
        for row in network_delay_rollup(predictions_df).collect()
    }
    assert counts == {
        ("all", None, None, None): 2,
        ("day", None, None, None): 1,
        ("day", DAY, None, None): 2,
        ("day", NEXT_DAY, None, None): 1,
        ("route", None, "A", None): 1,
        ("route", DAY, "A", None): 2,
        ("route", DAY, "B", None): 1,
        ("route", NEXT_DAY, "B", None): 1,
        ("direction", None, "A", None): 1,
        ("direction", DAY, "A", None): 1,
        ("direction", DAY, "A", 0): 2,
        ("direction", DAY, "B", 0): 1,
        ("direction", NEXT_DAY, "B", 0): 1,
    }
