"""Weighted PageRank, computed with iterative joins until convergence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newstide.operators.grouping import sum_by
from newstide.scratch import Scratch, materialize

NODE_KEY = ["graph", "node"]

# Number of iterations to run in one query plan before truncating lineage and checking convergence.
CONVERGENCE_CHECK_INTERVAL = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return ``graph, node, score`` for the directed ``edges`` (``graph, source, target, weight``).

    Nodes distribute their score in proportion to edge weight, and dangling nodes distribute it to all nodes. Each
    graph's scores sum to 1. Iteration stops when the L1 change between convergence checks is below ``tolerance``.

    Score that is not propagated along an edge is distributed uniformly. This teleport term (``rest``) only scales the
    solution, so it is recomputed only at convergence checks, leaving one join and one aggregation per iteration.
    """
    with Scratch(edges.sparkSession, "pagerank") as scratch:
        edges = scratch.table(
            edges.selectExpr("graph", "source AS node", "target", "weight")
        )
        endpoints = edges.selectExpr(
            "graph", "stack(2, node, weight, target, 0 * weight) AS (node, outgoing)"
        )
        nodes = scratch.table(sum_by(endpoints, NODE_KEY, "outgoing"))
        transitions = edges.join(nodes, NODE_KEY).withColumn(
            "share", damping * F.col("weight") / F.col("outgoing")
        )
        transitions = scratch.table(transitions.select(*NODE_KEY, "target", "share"))

        scores = scratch.table(
            _normalize_scores(
                nodes.selectExpr("*", "1D AS score", "0D AS previous"), damping
            )
        )
        while _compute_l1_delta(scores) >= tolerance:
            current, teleport_scores = scores, scores.selectExpr(
                *NODE_KEY, "rest AS score"
            )
            for _ in range(CONVERGENCE_CHECK_INTERVAL):
                contributions = transitions.join(current, NODE_KEY).selectExpr(
                    "graph", "target", "share * score"
                )
                current = sum_by(
                    teleport_scores.union(contributions), NODE_KEY, "score"
                )
            current = scratch.table(
                current.join(
                    scores.selectExpr(*NODE_KEY, "outgoing", "score AS previous"),
                    NODE_KEY,
                )
            )
            scores = scratch.table(_normalize_scores(current, damping))
        return materialize(scores.select(*NODE_KEY, "score"), "scores")


def _normalize_scores(scores: DataFrame, damping: float) -> DataFrame:
    """Normalize each graph's scores to sum to 1 and add the per-node teleport term as the column ``rest``."""
    propagated_share = (
        damping * F.sum(F.col("score") * F.signum("outgoing")) / F.sum("score")
    )
    teleport_score = (1 - propagated_share) / F.count("*")
    totals = scores.groupBy("graph").agg(
        F.sum("score").alias("total"), teleport_score.alias("rest")
    )
    return scores.join(totals, "graph").withColumn(
        "score", F.col("score") / F.col("total")
    )


def _compute_l1_delta(scores: DataFrame) -> float:
    return scores.agg(F.expr("sum(abs(score - previous))")).first()[0] or 0.0
