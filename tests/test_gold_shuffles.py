"""Test that daily metrics avoid unnecessary shuffles of prediction rows."""

from punctua.operators.metrics import gold_from_landed
from punctua.plans.warehouse import build_gold_per_request
from punctua.reports import stops
from punctua.session import session_settings
from punctua.sources.workspace import materialized
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import DAY, T0, to_utc_datetime, prediction, make_predictions_df
from tests.support.shuffles import measure_shuffle_rows


def test_per_request_deduplication_shuffles_only_duplicate_keys(spark):
    preferred_duplicate = prediction(
        delay=1, route_id="B", landed_at=to_utc_datetime(T0 + 3000)
    )
    df = make_predictions_df(
        spark, *(prediction(T0 + n) for n in range(1000)), preferred_duplicate
    )
    requests_df = spark.createDataFrame(
        [
            (DAY, to_utc_datetime(T0 + 2000 * request_no), request_no)
            for request_no in (1, 2)
        ],
        "service_date date, requested_at timestamp, turn int",
    )
    gold_df = build_gold_per_request(df, requests_df.hint("broadcast"))
    assert (
        max(n for columns, n in measure_shuffle_rows(gold_df) if "stop_id" in columns)
        <= 3
    )
    assert collect_sorted_tuples(gold_df, "turn", "route_id", "n_predictions") == [
        (1, "A", 1000),
        (2, "A", 999),
        (2, "B", 1),
    ]


def test_route_counts_are_partially_aggregated_before_shuffle(spark):
    df = make_predictions_df(spark, *(prediction(T0 + n, n % 100) for n in range(1000)))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shuffles = measure_shuffle_rows(gold_from_landed(df))
    assert max(n for columns, n in shuffles if "count" in columns) <= 101


def test_stop_histogram_uses_two_shuffles_with_small_partitions(spark, monkeypatch):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    shuffles = []

    def materialized_spy(result_df):
        assert int(spark.conf.get(conf_key)) == 16 * 2**20
        shuffles.extend(measure_shuffle_rows(result_df))
        return materialized(result_df)

    monkeypatch.setattr(stops, "materialized", materialized_spy)
    df = make_predictions_df(spark, *(prediction(T0 + n, n) for n in range(1000)))
    assert collect_sorted_tuples(
        stops.stop_daily_metrics(df), "p90_delay_sec", "n_trips"
    ) == [(899, 1)]
    assert (
        len([n for columns, n in shuffles if {"count", "n"} & {*columns} and n >= 1000])
        == 2
    )
    assert spark.conf.get(conf_key, None) is None
