"""Exact Jaccard similarity self-join of distinct sets, reduced to connected components.

With elements sorted by ascending frequency, two similar sets share ``subset`` elements within short *prefixes*
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). That overlap is found with the
size-aware join of Deng, Tao and Li ("Overlap set similarity joins with theoretical guarantees", 2018): small sets
are joined on their subsets of that size, large sets scan the posting lists of their elements, and the cutoff
between the two minimizes the estimated cost. Every candidate pair is verified against the full sets.

Either strategy produces quadratically many pairs for a large cluster of near-duplicates, so each hot posting list
is first verified against a single leader. Sets connected by the resulting edges form a *group*, and only
cross-group pairs are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstide.llm.arrays import mix64, slices_by_size
from newstide.operators.components import compute_component_roots
from newstide.operators.joins import join_summary
from newstide.scratch import Scratch

# Approximate shuffle cost of one subset, relative to one scanned posting.
SUBSET_COST = 2

SUBSETS_PER_BATCH = 1 << 18

# A set's posting for a ``key``, which is an element or a subset ending at ``position`` in the sorted set.
POSTING_COLUMNS = ["key", "node", "group", "size", "position"]


@dataclass(frozen=True)
class SetJoin:
    """Links sets whose Jaccard similarity is at least ``similarity``; the other fields only affect performance.

    A posting list is hot if it has more than ``crowd`` sets outside its largest group. A set is small if at most
    ``boundary`` of its prefix elements remain after pruning; by default, the cutoff is chosen by estimated cost.
    """

    similarity: Fraction = Fraction(4, 5)
    subset: int = 2
    crowd: int = 16
    boundary: int | None = None

    def __post_init__(self):
        if not 0 < self.similarity <= 1:
            raise ValueError(
                f"The similarity must be above 0 and at most 1, not {self.similarity}."
            )

    def leaders(self, sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Return ``node, leader`` for each linked set, given materialized ``sets`` with ``node, size, elements``."""
        postings = self._open_lists(
            scratch.table(self._prefixes(sets, scratch)), scratch
        )
        edges = []
        for iteration in count():
            hot_postings = postings.filter(F.col("outsiders") > self.crowd)
            if not hot_postings.count():
                break
            edges.append(
                scratch.table(
                    self._verified(
                        _leader_pairs(hot_postings, iteration, scratch), sets
                    )
                )
            )
            if edges[-1].count() < self.crowd:
                break
            groups = compute_component_roots(reduce(DataFrame.union, edges), scratch)
            regrouped = postings.join(groups, "node", "left").withColumn(
                "group", F.coalesce("leader", "node")
            )
            postings = self._open_lists(regrouped.select(*POSTING_COLUMNS), scratch)
        edges.append(
            self._verified(scratch.table(self._candidates(postings, scratch)), sets)
        )
        return compute_component_roots(reduce(DataFrame.union, edges), scratch)

    def _prefixes(self, sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the postings for each set's prefix. Elements unique to one set sort first and need no posting."""
        numerator, denominator = self.similarity.as_integer_ratio()
        members = sets.select("node", "size", F.explode("elements").alias("key"))
        shared_keys = scratch.table(
            members.groupBy("key").agg(F.count("*").alias("sets")).filter("sets > 1")
        )
        prefix_length = (
            f"size * {denominator - numerator} DIV {denominator} + {self.subset}"
        )
        return (
            join_summary(members, shared_keys, "key", "sets")
            .groupBy("node", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("sets", "key")))["key"].alias(
                    "keys"
                )
            )
            .withColumn("unique", F.col("size") - F.size("keys"))
            .selectExpr(
                "*",
                f"posexplode(slice(keys, 1, int(greatest({prefix_length} - unique, 0)))) AS (at, key)",
            )
            .selectExpr(
                "key", "node", "node AS group", "size", "unique + at AS position"
            )
        )

    def _open_lists(self, postings: DataFrame, scratch: Scratch) -> DataFrame:
        """Materialize the postings that can match across groups, with their list's ``main`` group and ``outsiders``.

        Positional filter: the elements after a posting bound the overlap, and thus the size of a match (``reach``).
        """
        numerator, denominator = self.similarity.as_integer_ratio()
        overlap = f"size - position - 1 + {self.subset}"
        postings = postings.withColumn(
            "reach",
            F.expr(f"({overlap}) * {numerator + denominator} DIV {numerator} - size"),
        )
        key_stats = (
            postings.groupBy("key", "group")
            .agg(
                F.count("*").alias("sets"),
                F.min("size").alias("size"),
                F.max("reach").alias("reach"),
            )
            .groupBy("key")
            .agg(
                F.max(F.struct("sets", "group"))["group"].alias("main"),
                (F.sum("sets") - F.max("sets")).alias("outsiders"),
                F.sum("sets").alias("length"),
                F.min("size").alias("least_size"),
                F.max("reach").alias("most_reach"),
            )
            .filter("outsiders > 0 AND least_size <= most_reach")
        )
        with_stats = join_summary(postings, scratch.table(key_stats), "key", "length")
        return scratch.table(
            with_stats.filter("least_size <= reach AND size <= most_reach")
        )

    def _candidates(self, postings: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the cross-group candidate pairs ``a, b`` that pass the prefix filter."""
        scan_cost = F.when(
            F.col("group") == F.col("main"), F.col("outsiders")
        ).otherwise(F.col("length") - 1)
        sets = scratch.table(
            postings.groupBy("node", "group", "size").agg(
                F.sort_array(F.collect_list(F.struct("position", "key"))).alias(
                    "prefix"
                ),
                F.sum(scan_cost).alias("scan"),
            )
        )
        cutoff = self.boundary
        if cutoff is None:
            costs = (
                sets.groupBy(F.size("prefix"))
                .agg(F.count("*"), F.sum("scan"))
                .collect()
            )
            cutoff = choose_prefix_cutoff(costs, self.subset)
        # Sets small enough to match on fewer than ``subset`` elements must use the scan strategy.
        small_sets = sets.filter(
            (F.size("prefix") <= cutoff)
            & (F.col("size") > (self.subset - 1) // self.similarity)
        )
        subset_postings = self._open_lists(
            scratch.table(self._subsets(small_sets)), scratch
        )
        element_postings = scratch.table(
            postings.join(
                small_sets.selectExpr("node", "true AS small"), "node", "left"
            )
        )
        small_postings = element_postings.filter("small")
        large_postings = element_postings.filter("small IS NULL")
        return (
            _candidate_pairs(subset_postings, subset_postings, weight=self.subset)
            .union(_candidate_pairs(large_postings, element_postings, weight=1))
            .union(_candidate_pairs(small_postings, large_postings, weight=1))
            .groupBy("a", "b", "sizes")
            .agg(F.sum("weight").alias("shared"))
            .filter(
                (F.col("shared") >= self.subset)
                | self._is_similar(F.col("shared"), F.col("sizes"))
            )
            .select("a", "b")
        )

    def _subsets(self, small_sets: DataFrame) -> DataFrame:
        """Return a posting for each ``subset``-element combination of a small set's prefix."""
        subset_size = self.subset

        def enumerate_subsets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = batch["prefix"].value_lengths().to_numpy()
                for length in np.unique(lengths[lengths >= subset_size]):
                    bucket = batch.filter(lengths == length)
                    combos = np.array([*combinations(range(length), subset_size)])
                    for rows in slices_by_size(
                        np.full(len(bucket), len(combos)), SUBSETS_PER_BATCH
                    ):
                        fields = bucket["prefix"][rows].flatten().flatten()
                        positions, keys = (
                            field.to_numpy().reshape(-1, length) for field in fields
                        )
                        hashes = mix64(
                            mix64(keys.view(np.uint64))[:, combos].sum(axis=2)
                        ).view(np.int64)
                        sets = (
                            bucket[rows]
                            .select(POSTING_COLUMNS[1:4])
                            .take(np.repeat(np.arange(len(keys)), len(combos)))
                        )
                        ends = positions[:, combos[:, -1]]
                        yield pa.record_batch(
                            [hashes.ravel(), *sets.columns, ends.ravel()],
                            POSTING_COLUMNS,
                        )

        return small_sets.mapInArrow(
            enumerate_subsets, ", ".join(f"{name} bigint" for name in POSTING_COLUMNS)
        )

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Keep the ``pairs`` that meet the similarity threshold. AQE handles skew from sets with many candidates."""
        overlap = F.size(F.array_intersect("of_a", "of_b")).cast("bigint")
        return (
            pairs.join(sets.selectExpr("node AS b", "elements AS of_b"), "b")
            .join(sets.selectExpr("node AS a", "elements AS of_a"), "a")
            .filter(
                self._is_similar(
                    overlap, F.size("of_a").cast("bigint") + F.size("of_b")
                )
            )
            .select("a", "b")
        )

    def _is_similar(self, overlap: Column, total_size: Column) -> Column:
        numerator, denominator = self.similarity.as_integer_ratio()
        return (numerator + denominator) * overlap >= numerator * total_size


def choose_prefix_cutoff(costs: list[tuple[int, int, int]], subset_size: int) -> int:
    """Return the prefix length up to which the subset join is cheapest, given ``(length, set count, scan cost)``."""
    best_length, max_savings, savings = 0, 0, 0
    for length, n_sets, scan_cost in sorted(costs):
        savings += scan_cost - SUBSET_COST * n_sets * math.comb(length, subset_size)
        if savings > max_savings:
            best_length, max_savings = length, savings
    return best_length


def _candidate_pairs(probes: DataFrame, postings: DataFrame, weight: int) -> DataFrame:
    """Join postings on key across groups, emitting each pair once. A list's main group never needs to probe."""
    join_condition = """one.key = other.key AND (other.group = other.main OR other.group < one.group)
        AND one.size <= other.reach AND other.size <= one.reach"""
    return (
        probes.filter("group != main")
        .alias("one")
        .join(postings.alias("other"), F.expr(join_condition))
        .withColumns(
            {
                "a": F.least("one.node", "other.node"),
                "b": F.greatest("one.node", "other.node"),
            }
        )
        .selectExpr("a", "b", "one.size + other.size AS sizes", f"{weight} AS weight")
    )


def _leader_pairs(
    hot_postings: DataFrame, iteration: int, scratch: Scratch
) -> DataFrame:
    """Pair each set with the leaders of its first and last hot posting lists.

    The first iteration picks the set with the fewest rarer elements as leader, since it is likely the original.
    Later iterations pick by hash among the sets outside the main group.
    """
    rank = F.xxhash64(F.lit(iteration), "node") if iteration else F.col("position")
    eligible = hot_postings.filter("group != main") if iteration else hot_postings
    leaders = eligible.groupBy("key", "length").agg(
        F.min(F.struct(rank, "node", "group")).alias("leader")
    )
    end_keys = hot_postings.groupBy("node", "group").agg(
        F.min_by("key", "position"), F.max_by("key", "position")
    )
    probes = end_keys.select(
        "node", "group", F.explode(F.array(end_keys[2], end_keys[3])).alias("key")
    )
    pairs = join_summary(probes, scratch.table(leaders), "key", "length").filter(
        "group != leader.group"
    )
    return pairs.selectExpr("leader.node AS a", "node AS b").distinct()
