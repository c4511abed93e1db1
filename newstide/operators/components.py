"""Connected components by iterative graph contraction.

Each iteration sorts the edges into blocks and contracts every block to one root (``leader``) per local
component. A node that appears in several blocks links their roots, and those links form the much smaller graph
for the next iteration. Roots are chosen by a hash that is reseeded on each iteration, so the expected number of
iterations is logarithmic even on a long path (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020).
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newstide.operators.joins import join_summary
from newstide.scratch import Scratch, materialize

# Pickle the block helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of edges a task buffers in memory at a time.
BLOCK_EDGES = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected ``edges`` (bigint ``a, b``), ignoring self-loops.

    Returns ``node``, its ``component``, identified by the smallest member node, and the component's ``size``.
    """
    with Scratch(edges.sparkSession, "components") as scratch:
        labels = materialize(compute_component_roots(edges, scratch), "labels")
    summary = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_summary(labels, materialize(summary, "sizes"), "leader", "size").drop(
        "leader"
    )


def compute_component_roots(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return a table in ``scratch`` that maps each ``node`` to its component's root (``leader``)."""
    root_mappings = []
    while True:
        edges = scratch.table(edges.select("a", "b").filter("a != b"))
        num_blocks = edges.count() // BLOCK_EDGES + 1
        labels = scratch.table(
            _compute_block_roots(edges, num_blocks, seed=len(root_mappings))
        )
        if num_blocks == 1:
            break
        root_mappings.append(
            scratch.table(labels.groupBy("node").agg(F.min("leader").alias("leader")))
        )
        edges = labels.toDF("node", "a").join(
            root_mappings[-1].toDF("node", "b"), "node"
        )
    for mapping in reversed(root_mappings):
        # Both sides are materialized so that adaptive query execution can broadcast one or split a skewed partition.
        joined = mapping.join(labels.toDF("leader", "final"), "leader", "left")
        labels = scratch.table(
            joined.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    return labels


def find_min_reachable_nodes(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each of ``range(num_nodes)``; ``endpoints`` has one column per edge."""
    parent = np.arange(num_nodes)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return parent


def _compute_block_roots(edges: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    """Return one ``node, leader`` row for each block in which a node appears."""
    # For a fixed seed, xxhash64 is collision-free on bigints, so ranks are unique.
    a, b = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    child = F.greatest(a, b)["node"]
    parent = F.least(a, b)["node"]
    return (
        edges.select(child.alias("a"), parent.alias("b"))
        .distinct()
        .orderBy("a", "b")
        .coalesce(num_blocks)
        .select(
            "a",
            "b",
            *(
                F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_rank")
                for endpoint in "ab"
            ),
        )
        .mapInArrow(_contract_blocks, "node bigint, leader bigint")
    )


def _contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, num_edges = [], 0
    for batch in batches:
        block.append(batch)
        num_edges += batch.num_rows
        if num_edges >= BLOCK_EDGES:
            yield _contract(pa.Table.from_batches(block))
            block, num_edges = [], 0
    if block:
        yield _contract(pa.Table.from_batches(block))


def _contract(block: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node reachable within the block."""
    a, b, a_rank, b_rank = (column.to_numpy() for column in block.columns)
    _, first_indices, endpoints = np.unique(
        np.concatenate([a_rank, b_rank]), return_index=True, return_inverse=True
    )
    nodes = np.concatenate([a, b])[first_indices]
    return pa.record_batch(
        {
            "node": nodes,
            "leader": nodes[
                find_min_reachable_nodes(endpoints.reshape(2, -1), len(nodes))
            ],
        }
    )
