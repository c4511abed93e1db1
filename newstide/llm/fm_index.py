"""An FM-index over integer sequences (Ferragina and Manzini, 2000) with vectorized multi-pattern search."""

import numpy as np

from newstide.llm.arrays import lengths_to_offsets, parent_indices, run_offsets


class WaveletTree:
    """A wavelet tree stored as one bit vector per level, using the pointerless wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            padded = np.concatenate([bits, np.zeros(32 - len(bits) % 32, bool)])
            words = np.packbits(padded, bitorder="little").view("<u4")
            word_ranks = lengths_to_offsets(np.bitwise_count(words)).astype(np.uint32)
            self._levels.append((words, word_ranks, len(bits) - int(word_ranks[-1])))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, return the number of smaller symbols plus its occurrences before the given position."""
        for level, (words, word_ranks, num_zeros) in enumerate(self._levels):
            word_indices = (positions >> 5).astype(np.intp)
            low_bits_mask = (np.uint32(1) << (positions & 31)) - 1
            rank1 = word_ranks.take(word_indices) + np.bitwise_count(
                words.take(word_indices) & low_bits_mask
            )
            rank0 = positions - rank1
            positions = rank0 + (symbols >> level & 1) * (num_zeros + rank1 - rank0)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of sequences of positive symbols, stored in a wavelet tree without the text.

    ``origins`` gives each symbol's source position, and the index reports the smallest origin at which a pattern
    starts. Matches are suffix array *intervals*: a ``(2, n)`` array of start and exclusive end ranks.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, origins: np.ndarray):
        text = np.insert(symbols, offsets[1:], 0)
        suffix_array = _suffix_array(text)
        self._tree = WaveletTree(text[suffix_array - 1])
        self._least = _range_minima(np.insert(origins, offsets[1:], 0)[suffix_array])
        self.everything = np.array([[0], [len(text)]], np.uint32)

    def prepend(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Run one backward search step, prepending a symbol to each pattern."""
        return self._tree.sorted_rank(symbols, intervals)

    def earliest(self, intervals: np.ndarray) -> np.ndarray:
        """Return the smallest origin in each interval. All intervals must be non-empty."""
        start, end = intervals.astype(np.intp)
        level = np.frexp(end - start)[1] - 1
        return np.minimum(
            self._least[level, start], self._least[level, end - (1 << level)]
        )


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Each zero terminates a sequence and is treated as a distinct symbol."""
    terminator_counts = np.cumsum(text == 0)
    ranks = np.where(text == 0, terminator_counts, text + terminator_counts[-1])
    prefix_length = 1
    while True:
        keys = ranks * (ranks.max() + 1) + np.roll(ranks, -prefix_length)
        order = np.argsort(keys)
        run_lengths = np.diff(run_offsets(keys[order]))
        if len(run_lengths) == len(text):
            return order
        ranks[order] = parent_indices(run_lengths)
        prefix_length *= 2


def _range_minima(values: np.ndarray) -> np.ndarray:
    """Build a range minimum sparse table: ``table[level, i]`` is the minimum of ``values[i : i + 2**level]``."""
    table = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
