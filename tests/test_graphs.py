"""Test graph operators and the reports built on them against reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest

from punctua.definitions import load_sql_definition
from punctua.operators.components import connected_components
from punctua.operators.pagerank import pagerank
from punctua.operators.paths import shortest_paths
from punctua.reports.network import run_hub_travel_times, run_stop_centrality
from punctua.session import session_settings
from tests.support.compare import assert_same_rows, query, collect_sorted_tuples


def table(spark, columns, rows):
    return spark.createDataFrame(pa.table(list(zip(*rows, strict=True)), names=columns))


def compute_shortest_paths(edges, origin):
    distances, changed = {origin: (0, 0)}, True
    while changed:
        changed = False
        for source, target, weight in edges:
            if source in distances:
                candidate = (distances[source][0] + weight, distances[source][1] + 1)
                if target not in distances or candidate < distances[target]:
                    distances[target], changed = candidate, True
    return distances


def power_iteration(weights, iterations=20):
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_connected_components_of_chain_and_star_across_arrow_batches(spark):
    chain = [f"c{n:04}" for n in range(600)]
    star = [f"s{n:03}" for n in range(300)]
    edges = [*pairwise(chain), *((leaf, star[-1]) for leaf in star), ("loop", "loop")]
    random.Random(1).shuffle(edges)
    nodes_df = table(spark, ["node"], zip([*chain, *star, "loop", "lone"]))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        actual = collect_sorted_tuples(
            connected_components(nodes_df, table(spark, ["a", "b"], edges))
        )
    expected = [
        (node, min(g), len(g)) for g in (chain, star, ["loop"], ["lone"]) for node in g
    ]
    assert actual == sorted(expected)


def random_links_with_tied_costs():
    rng = random.Random(2)
    pairs = sorted(
        {(str(rng.randrange(50)), str(rng.randrange(55))) for _ in range(150)}
    )
    return [(source, target, rng.randint(1, 4)) for source, target in pairs]


def long_chain_with_a_dear_shortcut():
    return [(str(n), str(n + 1), 1) for n in range(40)] + [
        ("1", "30", 99),
        ("1", "3", 2),
    ]


def stop_with_very_many_links():
    spokes = [(f"s{n}", 1 + n % 7) for n in range(5000)]
    return [("1", spoke, w) for spoke, w in spokes] + [
        (spoke, "end", 9 - w) for spoke, w in spokes
    ]


@pytest.mark.parametrize(
    ("graph", "steps_per_pass"),
    [
        (random_links_with_tied_costs, 1),
        (random_links_with_tied_costs, 8),
        (long_chain_with_a_dear_shortcut, 8),
        (stop_with_very_many_links, 3),
    ],
)
def test_shortest_paths_match_bellman_ford(spark, graph, steps_per_pass):
    edges_df = table(spark, ["source", "target", "weight"], graph())
    paths_df = shortest_paths(
        edges_df, table(spark, ["node"], [("1",)]), steps_per_pass
    )
    expected = sorted(
        (node, *path) for node, path in compute_shortest_paths(graph(), "1").items()
    )
    assert len(expected) > 30
    assert collect_sorted_tuples(paths_df) == expected


def test_pagerank_redistributes_dangling_node_scores(spark):
    edges = [
        ("start", "a", 3),
        ("start", "end", 1),
        ("a", "b", 2),
        ("b", "a", 1),
        ("b", "end", 5),
    ]
    weights = {(source, target): weight for source, target, weight in edges}
    edges_df = table(spark, ["source", "target", "weight"], edges)
    assert dict(
        collect_sorted_tuples(pagerank(edges_df, iterations=7))
    ) == pytest.approx(power_iteration(weights, 7))


def test_hub_travel_times_match_bellman_ford(spark, recording):
    halt_counts = Counter(
        halt["stop_id"] for halt in query(recording, load_sql_definition("trip_halts"))
    )
    hub = min(halt_counts, key=lambda stop: (-halt_counts[stop], stop.encode()))
    segments = query(recording, load_sql_definition("segment_travel_times"))
    edges = [
        (s["from_stop_id"], s["to_stop_id"], s["median_run_sec"]) for s in segments
    ]
    expected = [
        {
            "stop_id": stop,
            "origin_stop_id": hub,
            "travel_sec": seconds,
            "n_links": n_links,
        }
        for stop, (seconds, n_links) in compute_shortest_paths(edges, hub).items()
    ]
    assert_same_rows(run_hub_travel_times(spark, recording), expected)


def test_stop_centrality_matches_power_iteration(spark, recording):
    stops_by_trip = defaultdict(list)
    for row in query(recording, load_sql_definition("listed_stops")):
        stops_by_trip[row["service_date"], row["trip_id"]].append(row["stop_id"])
    weights = Counter(
        (a, b) for stops in stops_by_trip.values() for a, b in pairwise(stops) if a != b
    )
    expected = [
        {
            "stop_id": stop,
            "score": score,
            "in_weight": sum(
                weight for (_, target), weight in weights.items() if target == stop
            ),
        }
        for stop, score in power_iteration(weights).items()
    ]
    assert_same_rows(run_stop_centrality(spark, recording), expected)
