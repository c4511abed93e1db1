"""Re-Pair (Larsson and Moffat, "Off-line dictionary-based compression", 2000) for a block of token ids."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from newstide.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

# Storing a rule costs about three symbols, so it must replace more pairs than that to save space.
MIN_PAIR_FREQUENCY = 4

# Compression stops after a pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols and the rules that expand it to token ids.

    A symbol below ``terminals`` is a token id. Symbol ``terminals + n`` is a nonterminal for the pair
    ``left[n], right[n]`` and expands to ``lengths[n]`` token ids.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    @cached_property
    def _starts(self) -> np.ndarray:
        return lengths_to_offsets(self._sizes[self.sequence])

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        first = np.searchsorted(self._starts, start, "right") - 1
        end = np.searchsorted(self._starts, stop)
        symbols = self.sequence[first:end]
        positions = self._starts[first:end] - start
        ids = np.empty(stop - start, "<u4")
        while len(symbols):
            is_terminal = symbols < self.terminals
            terminal_idx = np.flatnonzero(is_terminal)
            nonterminal_idx = np.flatnonzero(~is_terminal)
            ids[positions[terminal_idx]] = symbols[terminal_idx]
            rules = symbols[nonterminal_idx] - self.terminals
            positions = positions[nonterminal_idx]
            left, right = self.left[rules], self.right[rules]
            right_starts = positions + self._sizes[left]
            symbols = np.concatenate(
                [left[right_starts > 0], right[right_starts < len(ids)]]
            )
            positions = np.concatenate(
                [positions[right_starts > 0], right_starts[right_starts < len(ids)]]
            )
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Compress token ids into a grammar by repeatedly replacing adjacent pairs with new symbols.

    Each pass replaces the frequent pairs that do not overlap a more frequent pair.
    """
    sequence = ids.astype(np.int32)
    terminals = int(sequence.max(initial=0)) + 1
    sizes = np.ones(terminals, np.int64)
    rules = np.empty((2, 0), np.int64)
    is_candidate = np.ones(len(sequence), bool)
    while len(positions := np.flatnonzero(is_candidate[:-1])):
        pair_positions, pair_ranks, pairs = _frequent_pairs(
            sequence, positions, len(sizes)
        )
        selected, ranks = _select_non_overlapping_pairs(
            pair_positions, pair_ranks, len(sequence)
        )
        is_used = np.bincount(ranks, minlength=pairs.shape[1]) >= MIN_PAIR_FREQUENCY
        selected = selected[is_used[ranks]]
        ranks = ranks[is_used[ranks]]
        pairs = pairs[:, is_used]
        sequence[selected] = (len(sizes) - 1 + np.cumsum(is_used))[ranks]
        sizes = np.concatenate([sizes, sizes[pairs].sum(axis=0)])
        rules = np.hstack([rules, pairs])

        # A pair can only be frequent in the next pass if it was already frequent or contains a new symbol.
        is_candidate = np.zeros(len(sequence), bool)
        keep = np.ones(len(sequence), bool)
        is_candidate[pair_positions], is_candidate[selected - 1], keep[selected + 1] = (
            True,
            True,
            False,
        )
        keep = np.flatnonzero(keep)
        sequence = sequence.take(keep)
        is_candidate = is_candidate.take(keep)
        if len(selected) < MIN_GAIN * len(sequence):
            break
    return Grammar(terminals, *rules, sizes[terminals:], sequence)


def _frequent_pairs(
    sequence: np.ndarray, positions: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, ...]:
    """Return the ``positions`` of frequent pairs, the pair rank at each, and the pairs by ascending frequency."""
    keys, positions = _sort_with_positions(
        sequence.take(positions) * np.int64(n_symbols) + sequence[1:].take(positions),
        positions,
    )
    runs = run_offsets(keys)
    frequent = np.flatnonzero(np.diff(runs) >= MIN_PAIR_FREQUENCY)
    starts = runs[frequent]
    counts = runs[frequent + 1] - runs[frequent]
    keys = keys[starts]
    # Break ties by hash so that pairs are selected throughout a long repeat, shrinking it by a third per pass.
    order = np.argsort(
        counts << 32 | (mix64(keys.view(np.uint64)) >> 32).view(np.int64)
    )
    starts = starts[order]
    counts = counts[order]
    keys = keys[order]
    return (
        positions.take(concat_ranges(starts, counts)),
        parent_indices(counts),
        np.stack(np.divmod(keys, n_symbols)),
    )


def _select_non_overlapping_pairs(
    positions: np.ndarray, pair_ranks: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of the pairs that do not overlap a higher-ranked pair."""
    padded_ranks = np.full(length + 1, -1, np.int32)
    ranks = padded_ranks[1:-1]
    ranks[positions] = pair_ranks
    selected = np.flatnonzero(
        (ranks >= 0) & (ranks >= padded_ranks[:-2]) & (ranks >= padded_ranks[2:])
    )
    # Selected pairs can only overlap within a run of one symbol; keep every other pair in such runs.
    overlaps = np.flatnonzero(np.diff(selected) == 1) + 1
    selected = np.delete(
        selected,
        overlaps[
            concat_ranges(0, np.diff(run_offsets(overlaps - np.arange(len(overlaps)))))
            & 1
            == 0
        ],
    )
    return selected, ranks[selected]


def _sort_with_positions(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``keys`` together with their ``positions``, which must be ascending.

    When they fit, each key and position are packed into one integer, which sorts much faster.
    """
    position_bits = int(positions[-1]).bit_length()
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], positions[order]
    keys <<= position_bits
    keys |= positions
    keys.sort()
    return keys >> position_bits, keys & (1 << position_bits) - 1
