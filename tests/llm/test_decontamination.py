"""Test spaced-seed contamination detection against a brute-force comparison of all windows."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from newstide.llm import decontamination, queries
from newstide.llm.decontamination import (
    OverlapTolerance,
    contamination_report,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    replace_random_words,
    generate_words,
    read_sample_columns,
)


def brute_force(rows: list[tuple], items: list[tuple]) -> Counter:
    def hash_words(text: str | None) -> np.ndarray:
        return np.array(
            [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())]
        )

    expected, benchmark = Counter(), [
        item for _, text in items if len(item := hash_words(text)) >= 6
    ]
    for doc_id, text in rows:
        doc, overlap_positions = hash_words(text), set()
        for item in benchmark:
            width, max_substitutions = (13, 2) if len(item) >= 13 else (len(item), 0)
            if len(doc) >= width:
                match_mask = sliding_window_view(doc, width)[
                    :, None
                ] == sliding_window_view(item, width)
                for doc_start, item_start in zip(
                    *np.nonzero(match_mask.sum(axis=2) >= width - max_substitutions)
                ):
                    match_positions = doc_start + np.flatnonzero(
                        match_mask[doc_start, item_start]
                    )
                    overlap_positions.update(
                        range(match_positions[0], match_positions[-1] + 1)
                    )
        expected[doc_id, bool(overlap_positions), len(overlap_positions)] += 1
    return expected


def run_contamination_report(spark, rows: list[tuple], items: list[tuple]):
    docs = make_documents_df(spark, rows)
    return contamination_report(
        docs,
        find_contamination(docs, make_documents_df(spark, items), item_id_col="doc_id"),
    )


@pytest.mark.parametrize(
    "filter_bits", [64, decontamination.MAX_FILTER_BITS], ids=["full filter", "default"]
)
def test_edge_cases_and_word_substitutions_match_brute_force(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    question = generate_words(1, 30)
    short_item = generate_words(2, 8)
    items = [
        *enumerate([" ".join(question)] * 2 + ["la " * 20, *EDGE_CASE_TEXTS]),
        (None, " ".join(short_item)),
    ]
    texts = [
        generate_words(n, n % 4)
        + replace_random_words(question, n % 12, n)
        + generate_words(-n, n % 3)
        for n in range(10, 100)
    ]
    texts += [
        short_item,
        replace_random_words(short_item, 1, 0),
        question[:12],
        question[12:24],
        generate_words(3, 20_000) + question[5:18],
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        "La, " * 300,
        "«" + " —\n".join(question).replace("é", "É"),
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *enumerate(texts[:9]), (None, " ".join(question))]
    expected = brute_force(rows, items)
    assert 30 < sum(contaminated for _, contaminated, _ in expected) < 90
    assert (
        to_multiset(
            run_contamination_report(spark, rows, items),
            "doc_id",
            "contaminated",
            "n_overlap_words",
        )
        == expected
    )


def test_report_lists_spans_and_item_ids(spark):
    item_a = generate_words(1, 20)
    item_b = generate_words(2, 14)
    rows = [
        (1, " ".join(generate_words(3, 5) + item_a + generate_words(4, 10) + item_b))
    ]
    actual = run_contamination_report(
        spark,
        rows,
        [(7, " ".join(item_a)), (8, " ".join(item_b)), (9, " ".join(item_a))],
    ).first()
    assert (actual.item_ids, list(map(tuple, actual.spans))) == (
        [7, 8],
        [(5, 25), (35, 49)],
    )


@pytest.mark.parametrize(
    "tolerance", [OverlapTolerance(), OverlapTolerance(8, 0), OverlapTolerance(16, 3)]
)
def test_at_least_one_seed_matches_for_any_allowed_substitutions(tolerance):
    words = np.random.default_rng(0).integers(
        2**63, size=tolerance.window, dtype=np.uint64
    )
    seeds = np.concatenate([*tolerance.seeds(words, tolerance.window)])
    for positions in combinations(range(tolerance.window), tolerance.substitutions):
        substituted = words + np.isin(np.arange(tolerance.window), positions)
        assert (
            np.concatenate([*tolerance.seeds(substituted, tolerance.window)]) == seeds
        ).any()


def test_empty_tables(spark):
    rows = [(1, " ".join(generate_words(1, 20)))]
    assert run_contamination_report(spark, [], rows).isEmpty()
    assert tuple(run_contamination_report(spark, rows, []).first()) == (
        1,
        False,
        0,
        [],
        [],
    )


def test_query_matches_brute_force_on_sample_data(spark, tiny_dir):
    rows = read_sample_columns(tiny_dir, "documents", "doc_id", "text")
    items = read_sample_columns(tiny_dir, "benchmark", "item_id", "text")
    actual = to_multiset(
        queries.benchmark_contamination(spark, tiny_dir),
        "doc_id",
        "contaminated",
        "n_overlap_words",
    )
    assert actual == brute_force(rows, items) and any(
        contaminated for _, contaminated, _ in actual
    )
