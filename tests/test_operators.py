"""Tests for the generic operators against brute-force reference results."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from newstide.operators import joins
from newstide.operators.frequent import (
    ITEMS_PER_CHUNK,
    find_frequent_pairs,
    find_heavy_hitters,
)
from newstide.operators.grouping import count_by, explode_columns
from newstide.operators.joins import join_summary, apply_bloom_filter
from newstide.operators.ranking import (
    filter_min_per_group,
    compute_percentiles,
    top_k_per_group,
)
from newstide.operators.timeline import (
    find_gaps,
    compute_sliding_totals,
    with_next_tick,
)
from newstide.session import create_local_dataframe
from tests.support import assert_same_rows, collect_sorted_rows


def test_explode_columns_emits_one_row_per_non_null_value(spark):
    df = create_local_dataframe(
        spark,
        [(1, "a", "a"), (2, None, ""), (3, None, None)],
        "id int, one string, two string",
    )
    assert collect_sorted_rows(
        explode_columns(df, ["one", "two"], "code").select("id", "code")
    ) == [(1, "a"), (1, "a"), (2, "")]


def test_top_k_breaks_ties_by_next_sort_key(spark):
    df = create_local_dataframe(
        spark,
        [(group, name, 7) for group in (1, None) for name in "cab"],
        "day int, name string, n int",
    )
    ranked_df = top_k_per_group(df, ["day"], [F.desc("n"), "name"], 2).drop("n")
    assert_same_rows(
        ranked_df, [(1, "a", 1), (1, "b", 2), (None, "a", 1), (None, "b", 2)]
    )


def test_min_per_group_keeps_ties_and_sorts_nulls_first(spark):
    min_rows = [("a", -2.0), ("a", -2.0), ("b", None), (None, 3.0)]
    df = create_local_dataframe(
        spark,
        [*min_rows, ("a", 1.0), ("b", -9.0), (None, 4.0)],
        "key string, value double",
    )
    assert_same_rows(filter_min_per_group(df, "key", "value"), min_rows)


def test_percentiles_are_not_interpolated(spark):
    counts = [("a", 1, 50), ("a", 2, 45), ("a", 9, 5), ("b", -4, 1)]
    histogram_df = create_local_dataframe(
        spark, counts, "key string, value int, n bigint"
    )
    percentiles_df = compute_percentiles(
        histogram_df,
        "key",
        "value",
        "n",
        {f"p{percent}": percent for percent in (0, 50, 51, 95, 96)},
    )
    assert collect_sorted_rows(percentiles_df) == [
        ("a", 100, 1, 1, 2, 2, 9),
        ("b", 1, -4, -4, -4, -4, -4),
    ]


@pytest.mark.parametrize("hot_keys", [1, 3, 100])
def test_join_summary_matches_hot_and_regular_keys_exactly_once(spark, hot_keys):
    keys = [0] * 30 + [1, 1, 2, 2, 3, 3, 4, 5, None]
    df = create_local_dataframe(spark, zip(keys), "key int")
    summary_df = count_by(df.filter("key != 5"), ["key"], "size")
    expected = [(key, keys.count(key)) for key in keys if key not in (5, None)]
    assert_same_rows(join_summary(df, summary_df, "key", "size", hot_keys), expected)


def test_with_next_tick_returns_null_when_next_tick_is_missing(spark):
    series_df = create_local_dataframe(
        spark, [(1, 10), (2, 0), (4, 40)], "tick int, value int"
    )
    assert collect_sorted_rows(with_next_tick(series_df, "tick", "value", "next")) == [
        (1, 10, 0),
        (2, 0, None),
        (4, 40, None),
    ]


def test_find_gaps_returns_only_interior_gaps(spark):
    series_df = create_local_dataframe(
        spark,
        [("a", 1), ("a", 2), ("a", 4), ("a", 9), ("b", 20)],
        "key string, tick int",
    )
    assert collect_sorted_rows(find_gaps(series_df, ["key"], "tick")) == [
        ("a", 3, 3),
        ("a", 5, 8),
    ]


def test_sliding_totals_match_brute_force_window_sums(spark):
    rng = random.Random(1)
    counts = [
        (rng.choice("ab"), rng.randrange(-30, 60), rng.randint(1, 9)) for _ in range(50)
    ]
    expected = Counter()
    for key, tick, count in counts:
        expected.update(
            {(key, window_end): count for window_end in range(tick, tick + 4)}
        )
    totals_df = compute_sliding_totals(
        create_local_dataframe(spark, counts, "key string, tick bigint, n bigint"),
        "key",
        "tick",
        "n",
        4,
    )
    assert_same_rows(
        totals_df, [(*window, total) for window, total in expected.items()]
    )


@pytest.mark.parametrize("min_records", [1, 3])
def test_frequent_pairs_are_counted_across_chunks(spark, min_records):
    rng = random.Random(2)
    names = [f"name-{i}" for i in range(4 * ITEMS_PER_CHUNK)]
    lengths = [
        0,
        1,
        2,
        2,
        5,
        ITEMS_PER_CHUNK,
        ITEMS_PER_CHUNK + 1,
        ITEMS_PER_CHUNK + 2,
        *[3 * ITEMS_PER_CHUNK] * 3,
    ]
    item_lists = [rng.sample(names, length) for length in lengths] + [
        ["name-1", "name-2", "name-1"]
    ] * 4
    item_counts = Counter(name for items in item_lists for name in set(items))
    pair_counts = Counter(
        pair for items in item_lists for pair in combinations(sorted(set(items)), 2)
    )

    pairs_df = find_frequent_pairs(
        create_local_dataframe(spark, zip(item_lists), "items array<string>"),
        "items",
        min_records,
    )

    assert_same_rows(
        pairs_df,
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_records
        ],
    )


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    total, min_share = 300_000, 0.01
    value_expr = (
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 300 IN (1, 2, 4) THEN 'at share' "
    )
    value_expr += (
        "WHEN id % 300 = 5 THEN 'under half of it' ELSE string(id) END AS value"
    )

    heavy_hitters = collect_sorted_rows(
        find_heavy_hitters(
            spark.range(0, total, numPartitions=6).selectExpr(value_expr),
            "value",
            min_share,
        )
    )

    assert [(name, row_count) for name, _, row_count in heavy_hitters] == [
        ("at share", total),
        ("third", total),
    ]
    assert [estimate for _, estimate, _ in heavy_hitters] == pytest.approx(
        [3000, 100_000], abs=min_share * total / 4
    )


@pytest.mark.parametrize(
    "n_keys, blocks, most_others",
    [(1000, joins.MAX_BLOCKS, 400), (1000, 8, 19_000), (0, 8, 0)],
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_keys, blocks, most_others
):
    monkeypatch.setattr(joins, "MAX_BLOCKS", blocks)
    df = spark.range(20_000).union(spark.range(n_keys))
    keys_df = spark.range(n_keys).union(spark.range(n_keys))

    filtered_df = apply_bloom_filter(df, keys_df, ["id"], n_keys)

    id_counts = Counter(row.id for row in filtered_df.collect())
    assert filtered_df.columns == ["id"]
    assert [id_counts.pop(key) for key in range(n_keys)] == [2] * n_keys
    assert id_counts.total() <= most_others
