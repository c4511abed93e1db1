"""Community detection on a weighted graph by greedy modularity maximization.

Merging two groups increases modularity in proportion to their *gain*, ``weight - strength * strength / total``: the
edge weight between them minus the weight expected from their strengths (Clauset, Newman and Moore, "Finding community
structure in very large networks", 2004). Only adjacent groups are merged, so every community is connected.

Each iteration applies the merges that meet ``MERGE_CONDITION`` as a batch. If none qualifies, merge order matters,
so only the highest-gain merge is applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newstide.operators.grouping import sum_by
from newstide.operators.ranking import top_k
from newstide.scratch import Scratch, materialize

# Batch a merge if its gain is at least half the weight between the groups and a fifth of the weaker group's strength.
MERGE_CONDITION = "2 * gain >= weight AND 5 * gain >= strength AND (strength < other OR strength = other AND a < b)"


def detect_communities(edges: DataFrame) -> DataFrame:
    """Detect communities in the undirected ``edges`` (``a, b, weight``). The result is deterministic.

    Returns ``node``, its ``strength`` (weighted degree), its ``community``, identified by the smallest
    member node, and the community's ``size``.
    """
    with Scratch(edges.sparkSession, "communities") as scratch:
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", "weight")
        adjacency = scratch.table(sum_by(symmetric_edges, ["a", "b"], "weight"))
        members = _compute_node_strengths(adjacency).selectExpr(
            "a AS node", "strength", "a AS group"
        )
        total_weight = adjacency.agg(F.sum("weight")).first()[0]
        while True:
            candidates = scratch.table(
                _find_best_merge_candidates(
                    adjacency,
                    scratch.table(_compute_node_strengths(adjacency)),
                    total_weight,
                )
            )
            num_candidates, num_eligible = candidates.agg(
                F.count("*"), F.count_if(F.expr(MERGE_CONDITION))
            ).first()
            if not num_candidates:
                break
            merges = (
                _select_merges(candidates)
                if num_eligible
                else top_k(candidates, [F.desc("gain"), "a"], 1).select("a", "b")
            )
            members = scratch.table(_apply_merges(merges, members, "group"))
            adjacency = scratch.table(
                sum_by(
                    _apply_merges(merges, _apply_merges(merges, adjacency, "a"), "b"),
                    ["a", "b"],
                    "weight",
                )
            )
        members = materialize(members, "members")
    summary = members.groupBy("group").agg(
        F.min("node").alias("community"), F.count("*").alias("size")
    )
    return members.join(materialize(summary, "sizes"), "group").select(
        "node", "strength", "community", "size"
    )


def _compute_node_strengths(adjacency: DataFrame) -> DataFrame:
    return adjacency.groupBy("a").agg(F.sum("weight").alias("strength"))


def _find_best_merge_candidates(
    adjacency: DataFrame, strengths: DataFrame, total_weight: float
) -> DataFrame:
    """Return the neighbour ``b`` with the highest positive ``gain``, if any, for each group ``a``."""
    expected_weight = (
        F.col("strength").cast("double") * F.col("other") / F.lit(total_weight)
    )
    return (
        adjacency.filter("a != b")
        .join(strengths, "a")
        .join(strengths.toDF("b", "other"), "b")
        .withColumn("gain", F.col("weight") - expected_weight)
        .filter("gain > 0")
        .groupBy("a", "strength")
        .agg(
            F.min(F.struct(-F.col("gain"), "b", "gain", "weight", "other")).alias(
                "best"
            )
        )
        .select("a", "strength", "best.b", "best.gain", "best.weight", "best.other")
    )


def _select_merges(candidates: DataFrame) -> DataFrame:
    """Select eligible merges of ``a`` into ``b``, skipping those where ``b`` has an eligible merge of its own."""
    eligible = candidates.filter(MERGE_CONDITION)
    return eligible.join(eligible.selectExpr("a AS b"), "b", "left_anti").select(
        "a", "b"
    )


def _apply_merges(merges: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """Replace each group ID in ``column`` with its merge target, if it has one."""
    joined = df.join(merges.toDF(column, "joins"), column, "left")
    return joined.withColumn(column, F.coalesce("joins", column)).drop("joins")
