"""Deduplicate byte substrings using suffix arrays and longest previous factors.

The *longest previous factor* (LPF) of a position is the longest substring that starts both there and at an earlier
position. Among earlier positions, the longest common prefix (LCP) is found at one of the two nearest in suffix order
(Crochemore and Ilie, "Computing longest previous factor in linear time and applications", 2008).
``repeats`` builds the shards.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from newstide.llm.arrays import binary_array, byte_view, concat_ranges
from newstide.llm.repeats import RepeatRemover, TaskLimits, remove_repeats


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    sizes: TaskLimits | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    "Earlier" means in a preceding document (see ``corpus`` for null and duplicate ids) or at a lower offset in the
    same one, so the first occurrence is kept. Substrings may overlap but never cross document boundaries. Matching
    runs against the original input.

    Returns one row per input row with only ``doc_id, n_bytes, n_removed``, the maximal removed ``spans`` (byte
    offsets into the UTF-8 text, end exclusive) and ``kept``, the remaining bytes. ``kept`` is binary because a span
    may end mid-character. Null text is treated as empty, and text of any length is searched in full.
    """
    remover = RepeatRemover(
        min_bytes,
        _ByteSymbols,
        _repeated_windows,
        sizes or TaskLimits(shard_passages=512),
    )
    return remove_repeats(docs, remover, id_col, text_col).withColumnRenamed(
        "length", "n_bytes"
    )


class _ByteSymbols:
    """Texts as byte sequences, with each byte value used as its own hash."""

    def __init__(self, texts: pa.Array):
        self.hashes, self.offsets = byte_view(texts)

    def join(self, selection: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return binary_array(self.hashes[selection], offsets)


def _repeated_windows(passages: pa.Array, min_bytes: int) -> np.ndarray:
    return longest_previous_factors(*sort_suffixes(passages, min_bytes)) >= min_bytes


def sort_suffixes(passages: pa.Array, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of at least ``min_bytes`` bytes in short ``passages``, numbered in text order.

    Returns the suffix array and the LCP array (bytes shared by each entry and its predecessor).
    """
    data, offsets = byte_view(passages)
    lengths = np.diff(offsets)
    counts = lengths - min_bytes + 1
    width = int(lengths.max()) + 1
    padded = np.zeros((len(lengths), 2 * width), np.uint8)
    padded[np.arange(2 * width) < lengths[:, None]] = data
    suffixes = sliding_window_view(padded.ravel(), width)[
        concat_ranges(2 * width * np.arange(len(lengths)), counts)
    ]
    suffix_array = np.argsort(suffixes.view(f"V{width}").ravel(), kind="stable")

    suffixes = suffixes[suffix_array]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    suffix_lengths = -concat_ranges(-lengths, counts)[suffix_array]
    lcp = np.minimum(
        mismatches.argmax(axis=1), np.minimum(suffix_lengths[1:], suffix_lengths[:-1])
    )
    return suffix_array, np.concatenate([[0], lcp])


def longest_previous_factors(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's maximum LCP with any suffix that starts earlier, in text order."""
    left_lcp = _lcp_with_previous_smaller(suffix_array, lcp)
    right_lcp = _lcp_with_previous_smaller(suffix_array[::-1], np.roll(lcp, -1)[::-1])[
        ::-1
    ]
    factors = np.empty_like(lcp)
    factors[suffix_array] = np.maximum(left_lcp, right_lcp)
    return factors


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each entry's LCP with the nearest preceding entry that has a smaller position, using pointer jumping."""
    lcp = lcp.copy()
    previous = np.arange(len(positions)) - 1
    active = np.flatnonzero(lcp)
    while len(active):
        candidates = previous[active]
        is_larger = positions[candidates] > positions[active]
        active = active[is_larger]
        candidates = candidates[is_larger]
        min_lcp = np.minimum(lcp[active], lcp[candidates])
        lcp[active], previous[active] = min_lcp, previous[candidates]
        active = active[min_lcp > 0]
    return lcp
