"""Detect benchmark contamination in training documents, using spaced seeds to tolerate word substitutions.

An *overlap* is a window of words that matches a window of a benchmark item up to a few substitutions. A *seed* is
the hash of the words that a fixed mask selects from a window (Ma, Tromp and Li, "PatternHunter", 2002). Documents
and benchmark items are joined on their seeds, and each candidate match is verified word by word. Words are
compared as 64-bit hashes, ignoring case and punctuation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newstide.llm.arrays import (
    list_array,
    mix64,
    hash_multipliers,
    split_batches,
    run_offsets,
)
from newstide.llm.corpus import DOC_KEY, select_keyed_text, stored_steps
from newstide.llm.spans import merged, span
from newstide.llm.words import Words
from newstide.scratch import materialize

# Sizing for the Bloom filter, which is sent to every task and capped at 32 MB.
FILTER_BITS_PER_SEED = 64
MAX_FILTER_BITS = 1 << 28
FILTER_SHIFTS = (0, 12, 24, 36)

# Bytes of text per chunk, small enough for the working arrays to fit in the CPU cache.
PIECE_BYTES = 1 << 18


@dataclass(frozen=True)
class OverlapTolerance:
    """Match criteria: an overlap is ``window`` words with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full, and are ignored if shorter than ``min_words``.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 6

    def __post_init__(self):
        if not 0 <= self.substitutions <= self.window - 2 or self.min_words < 1:
            raise ValueError(
                "A window needs two words more than its substitutions, and an item needs a word."
            )

    def seeds(self, word_hashes: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield, for each mask, the seeds of all windows of ``width`` words.

        Positions are assigned round-robin to ``substitutions + 2`` groups, and each pair of groups forms a mask.
        At least two groups always contain no substitutions, so no overlap is missed.
        """
        num_windows = max(len(word_hashes) - width + 1, 0)
        num_groups = self.substitutions + 2 if width == self.window else 2
        weighted = [
            word_hashes[i : i + num_windows] * factor
            for i, factor in enumerate(hash_multipliers(width))
        ]
        for left, right in combinations(
            [sum(weighted[group::num_groups]) for group in range(num_groups)], 2
        ):
            yield mix64(left + right + width).view(np.int64)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapTolerance = OverlapTolerance(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return the documents that overlap the benchmark: ``id, row`` (see ``corpus``), ``item_ids`` and ``spans``.

    ``spans`` are the maximal overlapping ranges as word offsets, end exclusive. If a window matches several items,
    the smallest item id is reported. Null and empty texts never match, long texts are never truncated, duplicate
    rows count once, and other columns are ignored. The result is empty if either input is empty.
    """
    with stored_steps(docs.sparkSession, "decontamination") as scratch:
        item_windows = _item_windows(
            select_keyed_text(benchmark, item_id_col, item_text_col), tolerance
        )
        item_windows = scratch.table(
            item_windows.groupBy("words", "seeds").agg(F.min("doc_id").alias("item_id"))
        )
        item_seeds = item_windows.select(
            F.explode("seeds").alias("seed"),
            F.col("words").alias("item_words"),
            "item_id",
        )
        num_seeds, widths = item_seeds.agg(
            F.count("*"), F.collect_set(F.size("item_words"))
        ).first()
        bloom = _build_bloom_filter(item_seeds, num_seeds)
        candidates = scratch.table(
            _document_windows(
                select_keyed_text(docs, id_col, text_col), tolerance, widths, bloom
            )
        )

        # Deduplicate windows so that a passage quoted by many documents is joined and verified only once.
        max_mismatches = F.when(
            F.size("words") == tolerance.window, tolerance.substitutions
        ).otherwise(0)
        overlaps = (
            candidates.select("words", "seeds")
            .distinct()
            .select("words", F.explode("seeds").alias("seed"))
            .join(item_seeds, "seed")
            .withColumn(
                "equal",
                F.zip_with(
                    "words",
                    "item_words",
                    lambda word, item_word: word.eqNullSafe(item_word),
                ),
            )
            .filter(F.size(F.array_remove("equal", True)) <= max_mismatches)
            .groupBy("words")
            .agg(
                F.min("item_id").alias("item_id"),
                F.min(F.array_position("equal", True) - 1).alias("first"),
                F.max(
                    F.size("equal") + 1 - F.array_position(F.reverse("equal"), True)
                ).alias("end"),
            )
        )
        match_span = span(
            F.col("start") + F.col("first"), F.col("start") + F.col("end")
        )
        matches = (
            candidates.join(scratch.table(overlaps), "words")
            .groupBy(*DOC_KEY)
            .agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                F.collect_set(match_span).alias("spans"),
            )
        )
        return materialize(
            matches.withColumn("spans", merged(F.sort_array("spans"))), "contamination"
        )


def contamination_report(
    docs: DataFrame, matches: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Left-join ``matches`` and return ``doc_id, contaminated, n_overlap_words, item_ids, spans`` for each row."""
    spans = F.coalesce("spans", F.array())
    return (
        select_keyed_text(docs, id_col, text_col)
        .join(matches, DOC_KEY, "left")
        .select(
            "doc_id",
            (F.size(spans) > 0).alias("contaminated"),
            F.aggregate(
                spans, F.expr("0L"), lambda acc, x: acc + x.end - x.start
            ).alias("n_overlap_words"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            spans.alias("spans"),
        )
    )


def _item_windows(items: DataFrame, tolerance: OverlapTolerance) -> DataFrame:
    """Return ``doc_id, start, words, seeds`` for every window of the benchmark."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, PIECE_BYTES):
            words = Words.plain(chunk["text"])
            lengths = np.diff(words.offsets)
            widths = np.repeat(np.minimum(lengths, tolerance.window), lengths)
            for width in np.unique(
                widths[widths >= min(tolerance.min_words, tolerance.window)]
            ).tolist():
                starts = np.flatnonzero(widths[: len(widths) - width + 1] == width)
                seeds_by_mask = [
                    (starts, seeds[starts])
                    for seeds in tolerance.seeds(words.hashes, width)
                ]
                yield _window_rows(
                    chunk.select(["doc_id"]), words, width, seeds_by_mask
                )

    return items.mapInArrow(
        extract_windows,
        "doc_id bigint, start bigint, words array<bigint>, seeds array<bigint>",
    )


def _document_windows(
    docs: DataFrame, tolerance: OverlapTolerance, widths: list[int], bloom: np.ndarray
) -> DataFrame:
    """Return ``id, row, start, words, seeds`` for windows with a seed that passes the benchmark's Bloom filter."""

    def probe_bloom_filter(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.arange(len(seeds))
        for shift in FILTER_SHIFTS:
            bit_indices = seeds >> shift & 64 * len(bloom) - 1
            hits = np.flatnonzero(
                bloom.take(bit_indices >> 6) >> (bit_indices & 63) & 1 == 1
            )
            starts, seeds = starts[hits], seeds[hits]
        return starts, seeds

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, PIECE_BYTES):
            words = Words.plain(chunk["text"])
            for width in widths:
                seeds_by_mask = list(
                    map(probe_bloom_filter, tolerance.seeds(words.hashes, width))
                )
                yield _window_rows(chunk.select(DOC_KEY), words, width, seeds_by_mask)

    return docs.mapInArrow(
        extract_windows,
        "id bigint, row bigint, start bigint, words array<bigint>, seeds array<bigint>",
    )


def _window_rows(
    keys: pa.RecordBatch, words: Words, width: int, seeds_by_mask: list[tuple]
) -> pa.RecordBatch:
    """Group per-mask ``(starts, seeds)`` into one row per window, dropping windows that cross a document boundary."""
    starts, seeds = map(np.concatenate, zip(*seeds_by_mask))
    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
    order = np.argsort(starts, kind="stable")
    order = order[(starts + width <= words.offsets[doc_indices + 1])[order]]
    seed_offsets = run_offsets(starts[order])
    first_indices = order[seed_offsets[:-1]]
    windows = words.hashes[starts[first_indices, None] + np.arange(width)].view(
        np.int64
    )
    return (
        keys.take(doc_indices[first_indices])
        .append_column(
            "start",
            pa.array(starts[first_indices] - words.offsets[doc_indices[first_indices]]),
        )
        .append_column(
            "words", list_array(windows.ravel(), width * np.arange(len(seed_offsets)))
        )
        .append_column("seeds", list_array(seeds[order], seed_offsets))
    )


def _build_bloom_filter(item_seeds: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter of the seeds as an array of 64-bit words.

    The filter only reduces shuffle volume: if it saturates, more rows reach the join but the result is unchanged.
    """
    num_bits = min(
        1 << (FILTER_BITS_PER_SEED * (count + 1)).bit_length(), MAX_FILTER_BITS
    )
    bit_indices = F.array(
        *(
            F.shiftright("seed", shift).bitwiseAND(num_bits - 1)
            for shift in FILTER_SHIFTS
        )
    )
    nonzero_words = (
        item_seeds.select(F.explode(bit_indices).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(num_bits // 64, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom
