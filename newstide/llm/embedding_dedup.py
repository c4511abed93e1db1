"""Detect near-duplicate embeddings by computing exact similarity between vectors that share a spherical-cap filter.

Identical vectors are deduplicated into one *node*. A filter's nodes are compared in *tiles* of bounded size, which
spreads a skewed filter across many tasks. Each pair is counted only in the first filter it shares. A tile emits one
row per node with its link count and a reachable node, so the full list of pairs is never materialized.

Large clusters of near duplicates would still take quadratic time. To avoid this, nodes within half the maximum
angle of a skewed filter's centroid form a *ball*. Every pair in a ball meets the threshold, so its links are counted
without pairwise comparison.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstide.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    rebatch_by_key,
)
from newstide.llm.cap_filters import ProductCodes
from newstide.llm.corpus import DOC_KEY, min_per_component, key_columns, stored_steps
from newstide.llm.spans import let
from newstide.operators.components import (
    compute_component_roots,
    find_min_reachable_nodes,
)
from newstide.operators.joins import join_summary
from newstide.scratch import Scratch, materialize

# Number of nodes a task decodes, and number of tile rows it holds in memory, at a time.
NODES_PER_TASK = 4096

# Upper bound on the floating-point error of a cosine similarity.
ROUNDING_TOLERANCE = 1e-9


def near_duplicate_vectors(
    rows: DataFrame,
    min_cosine: float = 0.93,
    miss_rate: float = 1e-5,
    strip_nodes: int = 256,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Link vectors with the same label and dimension whose cosine similarity is at least ``min_cosine``.

    Similarity is computed in double precision. The false negative rate is about ``miss_rate`` at the threshold and
    lower for more similar pairs; pairs below the threshold are never linked. Each tile compares two strips of about
    ``strip_nodes`` nodes. If ``label_col`` is None, vectors are compared regardless of label.

    Returns one row per input row with only these columns: ``vec_id``, ``n_links`` (links to other rows),
    ``component_id`` (the smallest id in the connected component) and ``kept`` (whether the row has that id). Rows
    are never linked if the label is null or the vector is null, empty, zero or contains a null or non-finite value.
    Duplicate rows link to each other, and null ids sort last (see ``corpus``). Empty input gives an empty result.
    """
    if not 0 < min_cosine < 1:
        raise ValueError(f"The cosine must lie between 0 and 1, not at {min_cosine}.")
    vec_id = rows[id_col].cast("bigint")
    vector = rows[vector_col].cast("array<double>")
    label = rows[label_col] if label_col else F.lit(0)
    is_valid = (
        label.isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < np.inf)
        & F.exists(vector, lambda x: x != 0)
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), label, vector).alias(half)
            for half in ("high", "low")
        )
    )
    rows = rows.select(
        F.struct(*key_columns(vec_id, label, vector), vec_id.alias("vec_id")).alias(
            "key"
        ),
        F.when(is_valid, digest).alias("digest"),
        F.xxhash64(label, F.size(vector)).alias("space"),
        vector.alias("vector"),
    )

    with stored_steps(rows.sparkSession, "embeddings") as scratch:
        nodes = scratch.table(
            rows.filter("digest IS NOT NULL")
            .groupBy("digest", "space")
            .agg(
                F.first("vector").alias("vector"),
                F.min("key").alias("first"),
                F.count("*").alias("rows"),
            )
            .withColumns(
                {
                    "node": F.monotonically_increasing_id(),
                    "vector": _l2_normalize(F.col("vector")),
                }
            )
        )
        num_nodes = nodes.count()
        codes = ProductCodes.design(num_nodes, min_cosine, miss_rate, seed)
        postings = scratch.table(
            _postings(nodes.repartition(num_nodes // NODES_PER_TASK + 1), codes)
        )
        postings = scratch.table(_keep_shared_filters(postings, scratch))
        balls = scratch.table(
            _assign_balls(
                nodes, postings.filter(F.col("size") > strip_nodes), min_cosine, scratch
            )
        )
        tile_links = _compare(
            _assign_tiles(nodes, postings, balls, strip_nodes, scratch), min_cosine
        )
        links = scratch.table(
            tile_links.union(_count_links_within_balls(balls, scratch))
        )
        roots = compute_component_roots(
            links.selectExpr("node AS a", "reaches AS b"), scratch
        )
        link_counts = nodes.drop("vector").join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        components = materialize(
            min_per_component(link_counts, roots, scratch), "classes"
        )

    valid_rows = join_summary(
        rows.select("key", "digest"), components, "digest", "rows"
    )
    invalid_rows = rows.filter("digest IS NULL").selectExpr("key", "0L", "key")
    is_first = F.struct(*(F.col("key")[name] for name in DOC_KEY)) == F.struct(
        *(F.col("first")[name] for name in DOC_KEY)
    )
    return (
        valid_rows.selectExpr(
            "key", "coalesce(links, 0) + rows - 1 AS n_links", "first"
        )
        .union(invalid_rows)
        .select(
            "key.vec_id",
            "n_links",
            F.col("first.vec_id").alias("component_id"),
            F.coalesce(F.col("key.vec_id") == F.col("first.vec_id"), is_first).alias(
                "kept"
            ),
        )
    )


def _postings(nodes: DataFrame, codes: ProductCodes) -> DataFrame:
    """Return ``node, filter`` postings, with separate filter ids for each label and vector dimension."""

    def assign_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                group = batch.filter(dims == dim)
                row_indices, filter_ids = codes.filters(
                    group["vector"].flatten().to_numpy().reshape(-1, dim)
                )
                filter_keys = filter_ids ^ group["space"].to_numpy()[row_indices]
                yield pa.record_batch(
                    {"node": group["node"].take(row_indices), "filter": filter_keys}
                )

    return nodes.select("node", "space", "vector").mapInArrow(
        assign_filters, "node bigint, filter bigint"
    )


def _keep_shared_filters(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Drop single-node filters, deduplicate filters with identical members, and add each filter's ``size``."""
    shared_filters = (
        postings.groupBy("filter")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .filter("size > 1")
        .groupBy("size", "members")
        .agg(F.min("filter").alias("filter"))
    )
    return join_summary(
        postings, scratch.table(shared_filters.drop("members")), "filter", "size"
    )


def _assign_balls(
    nodes: DataFrame, skewed_postings: DataFrame, min_cosine: float, scratch: Scratch
) -> DataFrame:
    """Return ``node, rows, ball`` for nodes near the centroid of their largest skewed filter, whose id is ``ball``."""
    largest_filters = skewed_postings.groupBy("node").agg(
        F.max(F.struct("size", "filter"))["filter"].alias("ball")
    )
    members = scratch.table(
        nodes.join(largest_filters, "node").select("node", "rows", "ball", "vector")
    )
    centroids = (
        members.select("ball", F.posexplode("vector"))
        .groupBy("ball", "pos")
        .agg(F.sum("col").alias("sum"), F.count("*").alias("size"))
        .groupBy("ball", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
        )
    )
    half_angle = math.acos(min_cosine) / 2
    centroid = F.col("centre")
    is_near = _dot(F.col("vector"), centroid) > (
        math.cos(half_angle) + ROUNDING_TOLERANCE
    ) * F.sqrt(_dot(centroid, centroid))
    return (
        join_summary(members, scratch.table(centroids), "ball", "size")
        .filter(is_near)
        .select("node", "rows", "ball")
    )


def _count_links_within_balls(balls: DataFrame, scratch: Scratch) -> DataFrame:
    totals = scratch.table(
        balls.groupBy("ball").agg(
            F.sum("rows").alias("total"), F.min("node").alias("reaches")
        )
    )
    return join_summary(balls, totals, "ball", "total").selectExpr(
        "node", "total - rows AS links", "reaches"
    )


def _assign_tiles(
    nodes: DataFrame,
    postings: DataFrame,
    balls: DataFrame,
    strip_nodes: int,
    scratch: Scratch,
) -> DataFrame:
    """Hash each filter's nodes into strips and replicate each node, with its ``earlier`` filters, to its strip's tiles.

    Nodes in a filter's largest (``main``) ball get separate strips, which are never paired with each other.
    """
    balls = balls.select("node", "ball")
    postings_with_balls = postings.join(balls, "node", "left")
    ball_sizes = postings_with_balls.groupBy("filter", "size", "ball").agg(
        F.count("ball").alias("nodes")
    )
    filters = scratch.table(
        ball_sizes.groupBy("filter", "size").agg(
            F.max(F.struct("nodes", "ball")).alias("main")
        )
    )
    node_filters = (
        join_summary(postings.drop("size"), filters, "filter", "size")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("filter", "size", "main"))).alias(
                "filters"
            )
        )
    )
    entry = F.col("entry")
    node_hash = F.xxhash64("node")
    inner_strips = F.ceil(entry.main.nodes / strip_nodes)
    outer_strips = F.ceil((entry.size - entry.main.nodes) / strip_nodes)
    in_main_ball = F.col("ball") == entry.main.ball
    return (
        nodes.join(node_filters, "node")
        .join(balls, "node", "left")
        .select(
            "node",
            "rows",
            "ball",
            "vector",
            "filters",
            F.posexplode("filters").alias("at", "entry"),
        )
        .filter(outer_strips > 0)
        .withColumn(
            "strip",
            F.when(
                in_main_ball, outer_strips + F.pmod(node_hash, inner_strips)
            ).otherwise(F.pmod(node_hash, outer_strips)),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0),
                    outer_strips + F.when(in_main_ball, 0).otherwise(inner_strips) - 1,
                )
            ),
        )
        .select(
            F.xxhash64(
                entry["filter"],
                F.least("strip", "partner"),
                F.greatest("strip", "partner"),
            ).alias("tile"),
            F.signum(F.col("strip") - F.col("partner")).cast("int").alias("side"),
            F.slice("filters.filter", 1, F.col("at")).alias("earlier"),
            F.coalesce("ball", node_hash).alias("ball"),
            "node",
            "rows",
            "vector",
        )
    )


def _compare(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Return each tile's linked nodes with their in-tile link count (``links``) and a reachable node (``reaches``)."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", NODES_PER_TASK):
            (batch,) = batch.combine_chunks().to_batches()
            node_ids, row_counts, sides, ball_ids = (
                batch[name].to_numpy() for name in ("node", "rows", "side", "ball")
            )
            vectors, earlier_filters = (
                batch[name].flatten().to_numpy() for name in ("vector", "earlier")
            )
            vector_offsets, filter_offsets = (
                lengths_to_offsets(batch[name].value_lengths())
                for name in ("vector", "earlier")
            )
            link_counts = np.zeros(len(batch), np.int64)
            roots = node_ids.copy()
            for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
                unit_vectors = vectors[
                    vector_offsets[start] : vector_offsets[end]
                ].reshape(end - start, -1)
                filters_and_counts = earlier_filters[
                    filter_offsets[start] : filter_offsets[end]
                ], np.diff(filter_offsets[start : end + 1])
                edges = _find_new_links(
                    unit_vectors, sides[start:end], *filters_and_counts, min_cosine
                )
                edges = edges[:, np.not_equal(*ball_ids[start:end][edges])]
                link_counts[start:end] = np.bincount(
                    edges.ravel(),
                    row_counts[start:end][edges[::-1]].ravel(),
                    end - start,
                )
                roots[start:end] = node_ids[start:end][
                    find_min_reachable_nodes(edges, end - start)
                ]
            yield pa.record_batch(
                {"node": node_ids, "links": link_counts, "reaches": roots}
            ).filter(link_counts > 0)

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "node")
    return sorted_tiles.mapInArrow(
        compare_tiles, "node bigint, links bigint, reaches bigint"
    )


def _find_new_links(
    unit_vectors: np.ndarray,
    sides: np.ndarray,
    earlier_filters: np.ndarray,
    filter_counts: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Return a ``(2, n)`` index array of similar pairs across a tile's two sides that share no earlier filter."""
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    filter_ids, filter_indices = np.unique(earlier_filters, return_inverse=True)
    membership = np.zeros((len(unit_vectors), len(filter_ids)), np.float32)
    membership[parent_indices(filter_counts), filter_indices] = 1
    i, j = np.nonzero(
        (unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
        & (membership[left] @ membership[right].T == 0)
    )
    edges = np.stack([left[i], right[j]])
    return edges if sides[0] else edges[:, i < j]


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length, dividing by its largest absolute value first to avoid overflow when squaring."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(divisor, lambda scale: F.transform(values, lambda x: x / scale))

    scaled = divide(vector, F.greatest(F.array_max(vector), -F.array_min(vector)))
    return let(scaled, lambda values: divide(values, F.sqrt(_dot(values, values))))
