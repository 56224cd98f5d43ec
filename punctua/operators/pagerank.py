"""Weighted PageRank using iterative joins and aggregations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctua.session import get_shuffle_partitions
from punctua.sources.workspace import cached, materialized

DAMPING = 0.85
ITERATIONS = 20
ITERATIONS_PER_PASS = 4


def pagerank(
    edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return each ``node`` of ``edges`` (``source``, ``target``, ``weight``) with its ``score``.

    A node distributes its score over its outgoing edges in proportion to their weight, or uniformly
    to all nodes if it has none. Scores start equal and always sum to 1.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    normalized_edges = edges.join(out_weights, "source").select(
        F.col("source").alias("node"),
        "target",
        (F.col("weight") / F.col("total")).alias("share"),
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    # Zero-weight self-loops keep nodes without incoming edges in every iteration.
    transitions = normalized_edges.union(
        nodes.select("node", F.col("node"), F.lit(0.0))
    )
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.withColumn("score", F.lit(0.0))

    # Mass lost to damping or dangling nodes is redistributed uniformly, so the result is a weighted
    # sum of the uniform vector propagated over 0, 1, 2... hops. These terms need no intermediate
    # global sum, so several are computed per pass and the weights are applied at the end.
    batches = [
        materialized(nodes.withColumns({"score": F.lit(1 / n_nodes), "age": F.lit(0)}))
    ]
    with cached(
        transitions.repartition(get_shuffle_partitions(edges.sparkSession), "node")
    ) as transitions:
        for start in range(0, iterations, ITERATIONS_PER_PASS):
            terms = [batches[-1].filter(F.col("age") == start)]
            for hop in range(start, min(start + ITERATIONS_PER_PASS, iterations)):
                propagated = _propagate_scores(terms[-1], transitions, damping)
                terms.append(propagated.withColumn("age", F.lit(hop + 1)))
            batches.append(materialized(reduce(DataFrame.union, terms[1:])))
    all_terms = reduce(DataFrame.union, batches)
    mass_by_hop = dict(all_terms.groupBy("age").sum("score").collect())
    weights = [1.0]
    for _ in range(iterations):
        propagated_mass = sum(
            weight * mass_by_hop[hop] for hop, weight in enumerate(weights, 1)
        )
        weights = [1 - propagated_mass, *weights]
    weighted_score = F.lit(weights)[F.col("age")] * F.col("score")
    return all_terms.groupBy("node").agg(F.sum(weighted_score).alias("score"))


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    incoming_score = damping * F.sum(F.col("share") * F.col("score"))
    by_target = transitions.join(scores, "node").groupBy(F.col("target").alias("node"))
    return by_target.agg(incoming_score.alias("score"))
