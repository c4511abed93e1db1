"""Vectorized tokenization, word hashing and shingling for text columns."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newstide.llm.arrays import (
    binary_array,
    byte_view,
    list_array,
    mix64,
    hash_multipliers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(range(33)) + string.punctuation.encode() + b"\x7f"


class Words:
    """Texts tokenized on the bytes in ``separators``; ``offsets`` delimits the words of each text."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        data, text_offsets = byte_view(texts)
        lookup_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(data.tobytes().translate(lookup_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        self._letters = data[in_word]
        self.offsets = np.searchsorted(starts, text_offsets)

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into lowercase alphanumeric words, treating punctuation as a separator."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        return cls(normalized, NOT_ALPHANUMERIC)

    @cached_property
    def strings(self) -> pa.Array:
        """All words, as binary values."""
        return binary_array(self._letters, lengths_to_offsets(self._lengths))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over 8-byte blocks."""
        padded = np.concatenate([self._letters, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(self._letters), "<u8", padded, strides=(1,))
        block_counts = (self._lengths + 7) >> 3
        word_idx = parent_indices(block_counts)
        offset = 8 * concat_ranges(0, block_counts)
        remaining = self._lengths[word_idx] - offset
        blocks = u64_view[lengths_to_offsets(self._lengths)[word_idx] + offset] << (
            64 - 8 * np.minimum(remaining, 8)
        ).view(np.uint64)
        return np.add.reduceat(
            mix64(blocks + mix64(remaining.view(np.uint64))),
            lengths_to_offsets(block_counts)[:-1],
        )

    def join(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` with single spaces, grouping them into texts by ``offsets``."""
        return pc.binary_join(list_array(self.strings.take(indices), offsets), b" ")


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``width`` consecutive words.

    A text shorter than ``width`` produces a single shingle, and a text with no words produces none.
    """
    counts = np.diff(words.offsets)
    starts = lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = words.hashes
    weighted = (
        padded[shift : shift + starts[-1]] * factor
        for shift, factor in enumerate(hash_multipliers(width))
    )
    hashes = mix64(sum(weighted)).view(np.int64)
    ends = starts[:-1] + np.maximum(counts - width + 1, np.minimum(counts, 1))
    sorted_hashes = (np.sort(hashes[start:end]) for start, end in zip(starts, ends))
    return [
        np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        for shingles in sorted_hashes
    ]
