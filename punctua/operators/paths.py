"""Shortest paths over a weighted directed graph, using iterative frontier-to-edge joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctua.sources.workspace import materialized

# Number of hops the frontier advances before intermediate paths are materialized.
STEPS_PER_PASS = 8


def shortest_paths(
    edges: DataFrame, origins: DataFrame, steps_per_pass: int = STEPS_PER_PASS
) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``cost`` and fewest ``hops`` at that cost.

    ``edges`` has ``source``, ``target`` and a positive integer ``weight``; ``origins`` lists the
    start nodes in ``node``.

    Each pass expands only the nodes that the previous pass improved, until convergence. Paths to
    the same node are partially aggregated before the shuffle, and Spark splits the skewed join
    partitions of high-degree nodes.
    """
    edges = materialized(
        edges.selectExpr("source AS node", "target", "weight", "1 AS step")
    )
    nodes = (
        edges.select(F.col("target").alias("node"))
        .union(origins.select("node"))
        .distinct()
    )
    # Zero-cost self-loops preserve shorter paths through the later steps of a pass.
    edges_with_loops = materialized(
        edges.union(nodes.selectExpr("node", "node", "0", "0"))
    )

    best_paths = origins.selectExpr(
        "node", "0L AS cost", "0 AS hops", "true AS improved"
    )
    while not (frontier := best_paths.filter("improved")).isEmpty():
        for _ in range(steps_per_pass):
            frontier = _keep_best_path_per_node(
                frontier.join(edges_with_loops, "node").selectExpr(
                    "target AS node",
                    "cost + weight AS cost",
                    "hops + step AS hops",
                    "improved",
                )
            )
        previous_paths = best_paths.withColumn("improved", F.lit(False))
        best_paths = materialized(
            _keep_best_path_per_node(previous_paths.union(frontier))
        )
    return best_paths.drop("improved")


def _keep_best_path_per_node(paths: DataFrame) -> DataFrame:
    """Keep the best path per node. False sorts first, so ties do not count as improvements."""
    best_path = F.min(F.struct("cost", "hops", "improved")).alias("least")
    return paths.groupBy("node").agg(best_path).select("node", "least.*")
