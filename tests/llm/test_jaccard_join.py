"""Test the size-aware set similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from newstide.llm import queries
from newstide.llm.jaccard_join import near_duplicate_documents
from newstide.llm.set_join import SetJoin, choose_prefix_cutoff
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    replace_random_words,
    generate_words,
    find_min_reachable_ids,
    read_sample_columns,
)

COLUMNS = ["doc_id", "n_shingles", "component_id"]


def brute_force(rows: list[tuple], shingle_size: int, threshold: Fraction) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and overlap
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return Counter(zip(ids, map(len, shingle_sets), find_min_reachable_ids(ids, edges)))


def test_edge_cases_chains_and_near_duplicate_clusters_match_brute_force(spark):
    base = generate_words(1, 200)
    long_doc = generate_words(2, 20_000)
    chain = generate_words(3, 400)
    borderline = generate_words(4, 104)
    texts = [
        *(replace_random_words(base, n % 9, n) for n in range(150)),
        long_doc,
        replace_random_words(long_doc, 50, 0),
        borderline,
        borderline[:84],
        borderline[21:],
    ]
    texts += [chain[start : start + 100] for start in range(0, 300, 8)]
    texts += [base[:60] + generate_words(n, 30) for n in range(10, 50)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\tWords",
        "É" * 7,
        "la " * 50,
        "la " * 9,
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (900, "said twice"),
        (900, "said twice"),
        (900, "else"),
        (None, "one"),
        (None, "lone"),
    ]
    assert to_multiset(
        near_duplicate_documents(make_documents_df(spark, rows)), *COLUMNS
    ) == brute_force(rows, 5, Fraction(4, 5))


@pytest.mark.parametrize(
    "join",
    [
        SetJoin(Fraction(1, 2), boundary=0, crowd=1000),
        SetJoin(Fraction(1, 2), boundary=4, crowd=25),
        SetJoin(Fraction(1, 2), boundary=1000, crowd=1000, subset=3),
    ],
    ids=["scans", "both", "subsets"],
)
def test_components_are_independent_of_prefix_cutoff(spark, join):
    rng = random.Random(1)
    rows = [
        (n, " ".join(map(str, rng.sample(range(40), rng.randint(1, 12)))))
        for n in range(300)
    ]
    expected = brute_force(rows, 1, join.similarity)
    assert 100 < len({component for *_, component in expected}) < 270
    assert (
        to_multiset(
            near_duplicate_documents(make_documents_df(spark, rows), 1, join), *COLUMNS
        )
        == expected
    )


def test_large_cluster_verifies_linear_number_of_pairs(spark, monkeypatch):
    original_verify = SetJoin._verified
    pair_counts = []
    monkeypatch.setattr(
        SetJoin,
        "_verified",
        lambda *args: pair_counts.append(args[1].count()) or original_verify(*args),
    )
    rows = [
        (n, " ".join(replace_random_words(generate_words(1, 150), n % 3 + 1, n)))
        for n in range(1500)
    ]
    assert to_multiset(
        near_duplicate_documents(make_documents_df(spark, rows)), "component_id"
    ) == {(0,): 1500}
    assert sum(pair_counts) < 4 * len(rows)


def test_prefix_cutoff_is_where_subset_enumeration_stops_being_cheaper():
    assert (
        choose_prefix_cutoff(
            [(50, 10, 900), (2, 100, 5000), (3, 10, 50), (4, 10, 400)], 2
        )
        == 4
    )
    assert choose_prefix_cutoff([(50, 10, 900)], 2) == choose_prefix_cutoff([], 2) == 0


def test_empty_table(spark):
    assert near_duplicate_documents(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, tiny_dir):
    rows = read_sample_columns(tiny_dir, "documents", "doc_id", "text")
    assert to_multiset(
        queries.jaccard_components(spark, tiny_dir), *COLUMNS
    ) == brute_force(rows, 4, Fraction(85, 100))
