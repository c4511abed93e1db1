"""Test spherical-cap filtering against a brute-force comparison of all pairs."""

import math
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from newstide.llm import embedding_dedup, queries
from newstide.llm.cap_filters import ProductCodes, list_decode
from newstide.llm.embedding_dedup import near_duplicate_vectors
from newstide.session import create_local_dataframe
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    to_multiset,
    find_min_reachable_ids,
    read_sample_columns,
)


def embeddings(spark, rows):
    df = create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    return df.withColumns(
        {name: F.lit(0) for name in [*CONFLICTING_COLUMNS, "vector", "key", "node"]}
    )


def brute_force(rows: list[tuple]) -> Counter:
    unit_vectors = {
        row: np.array(vector) / math.hypot(*vector)
        for row, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    }
    candidates = (
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if rows[a][2] == rows[b][2] and len(unit_vectors[a]) == len(unit_vectors[b])
    )
    edges = [(a, b) for a, b in candidates if unit_vectors[a] @ unit_vectors[b] >= 0.93]
    degrees = Counter(row for edge in edges for row in edge)
    ids = [row[0] for row in rows]
    components = enumerate(find_min_reachable_ids(ids, edges))
    return Counter(
        (ids[row], degrees[row], min_id, ids[row] == min_id)
        for row, min_id in components
    )


@pytest.mark.parametrize("strip_nodes", [256, 10])
def test_edge_cases_and_cluster_near_threshold_match_brute_force(spark, strip_nodes):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=32) + rng.uniform(0.05, 0.35, (200, 1)) * rng.normal(
        size=(200, 32)
    )
    arc = [[math.cos(step / 3), math.sin(step / 3)] for step in range(12)]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1e300, 1e299],
        [1e-300, 0.0],
        [2.0],
    ]
    vectors = [
        *cluster.tolist(),
        *cluster[:20].tolist(),
        *rng.normal(size=(100, 32)).tolist(),
        *arc,
        *edge_cases,
        *edge_cases,
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(vectors)]
    rows += [
        (900, arc[0], 2),
        (900, arc[0], 2),
        (901, arc[0], None),
        (902, arc[0], None),
        (None, arc[1], 2),
    ]
    rows += [(None, arc[0], 3), (None, None, None)]
    assert to_multiset(
        near_duplicate_vectors(embeddings(spark, rows), strip_nodes=strip_nodes)
    ) == brute_force(rows)


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    original_compare = embedding_dedup._compare
    input_counts = []
    rng = np.random.default_rng(0)
    monkeypatch.setattr(
        embedding_dedup,
        "_compare",
        lambda *args: input_counts.append(args[0].count()) or original_compare(*args),
    )
    near_duplicates = rng.normal(size=64) + 0.05 * rng.normal(size=(3000, 64))
    result = near_duplicate_vectors(
        embeddings(
            spark, [(n, vector, 1) for n, vector in enumerate(near_duplicates.tolist())]
        )
    )
    assert to_multiset(result, "n_links", "component_id") == {
        (2999, 0): 3000
    } and input_counts == [0]


def test_list_decode_finds_all_directions_above_threshold():
    scores = np.random.default_rng(0).normal(size=(20, 3, 8))
    directions = list(enumerate(product(range(8), repeat=3)))
    expected = [
        (row, n)
        for row in range(20)
        for n, codewords in directions
        if scores[row, range(3), codewords].sum() >= 3.5
    ]
    assert expected and sorted(zip(*list_decode(scores, 3.5))) == expected


@pytest.mark.parametrize("vectors", [1000, 1_000_000])
def test_miss_rate_at_threshold_is_within_tolerance(vectors):
    codes = ProductCodes.design(vectors, 0.93, miss_rate=0.01, seed=0)
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.normal(size=(1000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    similar = 0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal
    filters = [
        set(zip(*codes.filters(unit_vectors)))
        for unit_vectors in (base, similar, orthogonal)
    ]
    assert len({row for row, _ in filters[0] & filters[1]}) >= 975
    assert len(filters[0] & filters[2]) <= 3


def test_empty_table(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_sample_columns(sample_dir, "embeddings", "vec_id", "embedding", "label")
    assert to_multiset(queries.embedding_dedup(spark, sample_dir)) == brute_force(rows)
