"""Find connected components by iterative graph contraction.

Each iteration merges nodes into a neighbour that ranks lower in a new pseudo-random order. This
shrinks the graph by a constant factor regardless of topology, so even a long chain needs only
O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Each task first contracts its own edges locally, which saves most iterations and reduces a
high-degree node to at most one row per batch.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctua.sources.workspace import materialized


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` (the component's smallest node) and ``component_size`` to ``nodes``.

    ``nodes`` has a unique column ``node``; ``edges`` has endpoint columns ``a`` and ``b``.
    """
    components = component_ids(edges)
    labelled = nodes.join(components, "node", "left").select(
        *nodes.columns, F.coalesce("component_id", "node").alias("component_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return labelled.join(sizes, "component_id").select(
        *labelled.columns, "component_size"
    )


def component_ids(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that appears in ``a`` or ``b`` to the smallest node in its component."""
    node_type = edges.schema["a"].dataType.simpleString()
    star_schema = f"node {node_type}, root {node_type}, root_rank bigint"
    label_maps = []
    for seed in count():
        ranked = edges.select(
            "a", "b", *(F.xxhash64(F.lit(seed), name) for name in ("a", "b"))
        )
        star_edges = materialized(
            ranked.toDF("a", "b", "rank_a", "rank_b").mapInArrow(
                _build_star_edges, star_schema
            )
        )
        label_map = star_edges.groupBy("node").agg(
            F.min(F.struct("root_rank", "root"))["root"].alias("label")
        )
        label_maps.append(label_map)
        edges = _contract_edges(star_edges, label_map)
        if edges.isEmpty():
            break

    # Later iterations have fewer nodes, so resolving labels in reverse order keeps joins small.
    # Materialize the right sides: only then can Spark split a giant component's skewed partition.
    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        final_labels = materialized(labels.toDF("label", "final"))
        labels = label_map.join(final_labels, "label", "left").select(
            "node", F.coalesce("final", "label").alias("label")
        )
    min_nodes = materialized(
        labels.groupBy("label").agg(F.min("node").alias("component_id"))
    )
    return labels.join(min_nodes, "label").drop("label")


def _contract_edges(star_edges: DataFrame, label_map: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicates."""
    return materialized(
        star_edges.join(label_map.toDF("node", "a"), "node")
        .select("a", "root")
        .distinct()
        .join(label_map.toDF("root", "b"), "root")
        .filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node it is connected to within its batch of edges."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[codes] = np.concatenate(
            [batch["rank_a"].to_numpy(), batch["rank_b"].to_numpy()]
        )
        by_rank = np.argsort(ranks, kind="stable")
        ordinals = np.argsort(by_rank)
        roots = by_rank[
            _min_component_labels(*np.split(ordinals[codes], 2), len(nodes))[ordinals]
        ]
        yield pa.RecordBatch.from_pydict(
            {"node": nodes, "root": nodes.take(roots), "root_rank": ranks[roots]}
        )


def _min_component_labels(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, given the edges ``a``-``b``."""
    parent = np.arange(n_nodes)
    while not np.array_equal(parent[a], parent[b]):
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return parent
