"""Small NumPy and Arrow helpers for the work inside a task.

Many short sequences are held as one flat array and its *offsets*: sequence ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How much text is turned into arrays at a time.
CHUNK_BYTES = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, by the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_multipliers(count: int) -> np.ndarray:
    """Return fixed odd 64-bit numbers that look random, to weigh the positions of a hashed sequence."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of sequences with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return, for each element of sequences with these lengths, the number of its sequence."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return ``start, start + 1, ...`` for each start and length, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of neighbouring rows that agree in all ``columns``."""
    border = np.zeros(len(columns[0]) + 1, bool)
    border[[0, -1]] = True
    for column in columns:
        border[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(border)


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of ``size`` that is true within the ascending, disjoint intervals."""
    borders = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(borders) - 1) % 2 == 1, np.diff(borders))


def byte_view(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of strings or binaries and their offsets; a null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the bytes of each sequence as one binary value."""
    buffers = [
        None,
        pa.array(offsets * data.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Return each sequence as one list."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices whose ``sizes`` exceed ``limit`` by one row at most."""
    return (
        slice(start, stop)
        for start, stop in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
        )
    )


def text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a column into slices of whole texts with about ``limit`` bytes."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into smaller ones with about ``limit`` bytes in their column ``text``."""
    return (
        batch[rows] for batch in batches for rows in text_slices(batch["text"], limit)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` into blocks that end at the first new key after ``rows`` rows."""
    held = None
    for batch in batches:
        held = pa.Table.from_batches([*(held.to_batches() if held else []), batch])
        keys = held[key].to_numpy()
        while len(keys) > rows and (
            end := np.searchsorted(keys, keys[rows - 1], "right")
        ) < len(keys):
            yield held[:end]
            held, keys = held[end:], keys[end:]
    if held:
        yield held
