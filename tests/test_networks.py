"""Tests for influence ranks, diplomatic blocs and story clusters against in-memory reference algorithms."""

import random
from collections import Counter, defaultdict

import numpy as np

from newstide.operators import components
from newstide.operators.communities import detect_communities
from newstide.operators.pagerank import pagerank
from newstide.plans import networks
from newstide.session import create_local_dataframe
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    settings,
    read_stored_rows,
)


def build_country_graphs(data_dir: str) -> dict[str, Counter]:
    graphs = defaultdict(Counter)
    for event in read_stored_rows(data_dir, "news_events"):
        source = event["actor1countrycode"]
        target = event["actor2countrycode"]
        score = event["goldsteinscale"]
        if None not in (source, target, score) and source != target:
            graphs["conflicto" if score < 0 else "diplomatica"][source, target] += 1
    return graphs


def solve_pagerank(edges: dict) -> dict:
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.array(
        [[edges.get((source, target), 0) for target in nodes] for source in nodes],
        float,
    )
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores.tolist()))


def find_connected_components(edges) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_sets, unvisited = [], set(neighbours)
    while unvisited:
        visited, frontier = set(), {unvisited.pop()}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - visited
        unvisited -= visited
        component_sets.append(visited)
    return component_sets


def modularity(edges: dict, labels: dict) -> float:
    total_weight = sum(edges.values())
    strengths = Counter()
    for (a, b), weight in edges.items():
        strengths[labels[a]] += weight
        strengths[labels[b]] += weight
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if labels[a] == labels[b]
    )
    return internal_weight / total_weight - sum(
        (strength / (2 * total_weight)) ** 2 for strength in strengths.values()
    )


def greedy_modularity(edges: dict) -> float:
    labels = {node: node for edge in edges for node in edge}
    while True:
        pair_weights, strengths = Counter(), Counter()
        for (a, b), weight in edges.items():
            pair_weights[min(labels[a], labels[b]), max(labels[a], labels[b])] += weight
            strengths[labels[a]] += weight
            strengths[labels[b]] += weight
        gains = [
            (n * strengths.total() - strengths[a] * strengths[b], a, b)
            for (a, b), n in pair_weights.items()
            if a != b
        ]
        gain, target_label, source_label = max(gains, default=(0, None, None))
        if gain <= 0:
            return modularity(edges, labels)
        labels = {
            node: target_label if label == source_label else label
            for node, label in labels.items()
        }


def assert_good_communities(actual: list[tuple], edges: dict) -> None:
    labels = {node: community for node, _, community, _ in actual}
    internal_edges = [(a, b) for a, b in edges if labels[a] == labels[b]]
    expected = [
        (
            node,
            sum(weight for edge, weight in edges.items() if node in edge),
            min(members),
            len(members),
        )
        for members in find_connected_components(
            [*internal_edges, *((node, node) for edge in edges for node in edge)]
        )
        for node in members
    ]
    assert_same_rows(actual, expected)
    assert (
        not edges or modularity(edges, labels) >= 0.9 * greedy_modularity(edges) - 1e-12
    )


def test_influence_rank_matches_exact_pagerank(spark, data_dir):
    graphs = build_country_graphs(data_dir)
    expected = [
        (kind, *node_score)
        for kind, edges in graphs.items()
        for node_score in solve_pagerank(edges).items()
    ]
    assert_same_rows(networks.country_influence_rank(spark, data_dir), expected)


def test_pagerank_redistributes_dangling_node_scores(spark):
    edges = {
        ("a", "b"): 3,
        ("a", "c"): 2,
        ("b", "a"): 1,
        ("b", "c"): 1,
        ("b", "d"): 1,
        ("a", "d"): 2,
    }
    rows = [("g", *edge, weight) for edge, weight in edges.items()]
    edges_df = create_local_dataframe(
        spark, rows, "graph string, source string, target string, weight bigint"
    )
    assert_same_rows(
        pagerank(edges_df).select("node", "score"), solve_pagerank(edges).items()
    )


def test_blocs_are_connected_and_meet_modularity_threshold(spark, data_dir):
    edges = build_country_graphs(data_dir)["diplomatica"]
    assert_good_communities(
        collect_sorted_rows(networks.diplomatic_blocs(spark, data_dir)), edges
    )


def test_detects_planted_communities_regardless_of_input_partitioning(spark):
    rng = random.Random(4)
    pairs = [
        (a, b)
        for a in range(48)
        for b in range(a)
        if rng.random() < (0.7 if a // 8 == b // 8 else 0.02)
    ]
    edges = {pair: rng.randint(1, 3) for pair in pairs}
    edges_df = create_local_dataframe(
        spark,
        [(*edge, weight) for edge, weight in edges.items()],
        "a int, b int, weight bigint",
    )
    actual = collect_sorted_rows(detect_communities(edges_df))
    assert_good_communities(actual, edges)
    assert collect_sorted_rows(detect_communities(edges_df.repartition(3))) == actual


def test_story_clusters_match_connected_components_of_event_article_graph(
    spark, data_dir
):
    edges = [
        (
            mention["globaleventid"],
            mention["mentionidentifier"] or mention["globaleventid"],
        )
        for mention in read_stored_rows(data_dir, "news_mentions")
        if mention["globaleventid"] is not None
    ]
    stories = [
        {node for node in component if isinstance(node, int)}
        for component in find_connected_components(edges)
    ]
    expected = [
        (event_id, min(story), len(story)) for story in stories for event_id in story
    ]
    assert_same_rows(networks.story_clusters(spark, data_dir), expected)


def test_connected_components_merge_chain_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "BLOCK_EDGES", 1)
    nodes = random.Random(6).sample(range(-(2**40), 2**40), 400)
    chain = list(zip(nodes[:200], nodes[1:200]))
    star = [(nodes[200], node) for node in nodes[201:398]]
    edges = [*chain, *star, *star, tuple(nodes[398:])]
    expected = [
        (node, min(members), len(members))
        for members in find_connected_components(edges)
        for node in members
    ]
    small_batch_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": "2048"}
    with settings(spark, small_batch_conf):
        assert_same_rows(
            components.connected_components(
                create_local_dataframe(spark, edges, "a bigint, b bigint")
            ),
            expected,
        )
