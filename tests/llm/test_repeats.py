"""Test suffix-array and FM-index deduplication against a brute-force scan that tracks every window seen."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from newstide.llm import queries
from newstide.llm.arrays import lengths_to_offsets
from newstide.llm.fm_index import FmIndex
from newstide.llm.repeats import TaskLimits
from newstide.llm.substring_dedup import matching_statistics, remove_repeated_words
from newstide.llm.suffix_dedup import (
    longest_previous_factors,
    remove_repeated_bytes,
    sort_suffixes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    generate_words,
    read_sample_columns,
)

TINY_SIZES = TaskLimits(chunk_bytes=3000, shard_passages=40, group_passages=5)


def brute_force(rows: list[tuple], window: int, in_words: bool) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        symbols = tuple(data.split()) if in_words else data
        spans = []
        for start in range(len(symbols) - window + 1):
            if symbols[start : start + window] in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + window,
                    )
                )
            seen.add(symbols[start : start + window])
        removed_positions = {i for start, end in spans for i in range(start, end)}
        deduplicated = [
            symbol for i, symbol in enumerate(symbols) if i not in removed_positions
        ]
        deduplicated = (
            b" ".join(deduplicated).decode() if in_words else bytes(deduplicated)
        )
        results[doc_id, text] = (
            doc_id,
            len(symbols),
            len(removed_positions),
            tuple(spans),
            deduplicated,
        )
    return Counter(results[row] for row in rows)


def run(
    spark,
    rows: list[tuple],
    window: int,
    in_words: bool,
    limits: TaskLimits | None = None,
) -> Counter:
    deduplicate = remove_repeated_words if in_words else remove_repeated_bytes
    result_rows = deduplicate(
        make_documents_df(spark, rows), window, sizes=limits
    ).collect()
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), row.kept) for row in result_rows
    )


def make_edge_case_corpus() -> list[tuple]:
    passage = " ".join(generate_words(1, 60))
    phrase = " ".join(generate_words(2, 12))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        passage.replace(" ", "\n\t"),
        passage.upper(),
    ]
    texts += [
        "a" * 99,
        "b" * 101,
        "ab " * 400,
        "\x00" * 300,
        "x " * 21,
        passage[:150],
        passage[150:],
    ]
    texts += [
        " ".join(
            [
                *generate_words(n, 15),
                passage if n % 2 else phrase,
                *generate_words(-n - 99, 15),
            ]
        )
        for n in range(10, 50)
    ]
    texts += [" ".join(generate_words(3, 30_000) + generate_words(3, 500))]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    duplicate_id_rows = [(1000, " ".join(generate_words(4, 50)))] * 20 + [
        (1000, " ".join(generate_words(5, 50)))
    ]
    return [
        *rows,
        *rows[:9],
        *duplicate_id_rows,
        (None, f"last {passage}"),
        (None, None),
    ]


@pytest.mark.parametrize("sizes", [None, TINY_SIZES], ids=["default", "tiny"])
@pytest.mark.parametrize("window, in_words", [(100, False), (20, True)])
def test_edge_cases_match_brute_force_across_shard_sizes(
    spark, window, in_words, sizes
):
    rows = make_edge_case_corpus()
    assert run(spark, rows, window, in_words, sizes) == brute_force(
        rows, window, in_words
    )


@pytest.mark.parametrize("window, in_words", [(1, False), (19, False), (9, True)])
def test_highly_repetitive_texts_match_brute_force(spark, window, in_words):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(60)]
    assert run(spark, rows, window, in_words, TINY_SIZES) == brute_force(
        rows, window, in_words
    )


@pytest.mark.parametrize("in_words", [False, True])
def test_empty_table(spark, in_words):
    assert not run(spark, [], 20, in_words)


def test_rejects_zero_length_window(spark):
    with pytest.raises(ValueError, match="window"):
        remove_repeated_bytes(make_documents_df(spark, []), 0)


def test_queries_match_brute_force_on_sample_data(spark, tiny_dir):
    rows = read_sample_columns(tiny_dir, "documents", "doc_id", "text")
    assert to_multiset(queries.suffix_array_dedup(spark, tiny_dir)) == Counter(
        (*counts, len(spans), hashlib.sha256(deduplicated).hexdigest())
        for *counts, spans, deduplicated in brute_force(rows, 100, False)
    )
    assert to_multiset(queries.substring_dedup(spark, tiny_dir)) == Counter(
        (*counts, hashlib.sha256(deduplicated.encode()).hexdigest())
        for *counts, _, deduplicated in brute_force(rows, 20, True)
    )


def test_text_column_is_scanned_once(spark, tiny_dir):
    result = queries.substring_dedup(spark, tiny_dir)
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        sum(
            "FileScan" in line and "text:string" in line
            for line in final_plan.splitlines()
        )
        == 1
    )


@given(st.lists(st.text("ab", min_size=1, max_size=12), min_size=1, max_size=5))
def test_longest_previous_factors(passages):
    suffixes = [passage[i:] for passage in passages for i in range(len(passage))]
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, previous]))
                for previous in suffixes[:i]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert (
        longest_previous_factors(*sort_suffixes(pa.array(passages), 1)).tolist()
        == expected
    )


@given(
    st.lists(
        st.lists(st.integers(1, 5), min_size=1, max_size=40), min_size=1, max_size=5
    ),
    st.integers(1, 4),
)
def test_matching_statistics_never_overestimate_or_miss_matches_at_threshold(
    sequences, threshold
):
    stream = np.concatenate(sequences).astype(np.uint32)
    offsets = lengths_to_offsets([len(seq) for seq in sequences])
    statistics = matching_statistics(
        FmIndex(stream, offsets, np.arange(len(stream))), stream, offsets, threshold
    )
    suffixes = [sequence[i:] for sequence in sequences for i in range(len(sequence))]
    for i, suffix in enumerate(suffixes):
        max_match_len = max(
            (
                len(os.path.commonprefix([suffix, previous]))
                for previous in suffixes[:i]
            ),
            default=0,
        )
        assert statistics[i] <= max_match_len
        assert (statistics[i] >= threshold) == (max_match_len >= threshold)
