"""Substring deduplication that co-locates all copies of a window, so per-shard indexes find every repeat in the corpus.

A *window* is a fixed number of consecutive symbols (bytes or words) in one document. Its *anchor* (minimizer) is the
shorter substring within it that has the smallest hash, so equal windows have equal anchors (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Adjacent windows usually share an anchor and are shuffled together as one *passage*.

1. Hash-partition documents into chunks of bounded size. This is the only shuffle of full texts; it is read three times.
2. Count anchors per chunk, then sum the counts. A passage whose anchor occurs once has no repeat and is not shuffled.
3. Shuffle the remaining passages by anchor. Tasks index them one shard at a time and emit the repeated windows.
4. Shuffle the matches back to their chunks and remove the matched spans from the texts.

The result is exact: nothing is capped, and hashes are only used for partitioning. A skewed anchor is salted into
groups of bounded size; the first occurrences within each group are then compared across groups. Exact duplicates of
an earlier document are excluded before step 2, since they cannot contain a first occurrence.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newstide.llm.arrays import (
    CHUNK_BYTES,
    interval_mask,
    list_array,
    mix64,
    hash_multipliers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    slices_by_size,
    rebatch_by_key,
)
from newstide.llm.corpus import DOC_KEY, select_keyed_text
from newstide.operators.joins import join_summary
from newstide.scratch import Scratch, materialize

# Per-row overhead added to the text size when sizing chunks.
ROW_BYTES = 64

# Number of windows per anchor selection block; their positions fit in the low 16 bits reserved in each hash.
STRIDE = 1 << 15
POSITION_MASK = np.uint64(0xFFFF)

PASSAGES_SCHEMA = "group bigint, salted boolean, id bigint, row bigint, start bigint, windows bigint, text binary"
MATCHES_SCHEMA = "id bigint, row bigint, start bigint, end bigint, undecided binary"
SPAN_TYPE = "struct<start:bigint, end:bigint>"
RESULT_SCHEMA = f"id bigint, row bigint, doc_id bigint, length bigint, n_removed bigint, spans array<{SPAN_TYPE}>, kept binary"


class Symbols(Protocol):
    """A text column tokenized into symbols (bytes or words)."""

    hashes: np.ndarray
    offsets: np.ndarray

    def join(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the symbols at ``indices`` into texts delimited by ``offsets``."""


@dataclass(frozen=True)
class TaskLimits:
    """Limits on how much data a task holds in memory at once. They do not affect the result."""

    chunk_bytes: int = 2 << 20
    shard_passages: int = 4096
    group_passages: int = 2048


@dataclass(frozen=True)
class RepeatRemover:
    """Removes every symbol covered by a window that also occurs earlier in the corpus.

    ``search`` takes one shard's passages in corpus order and the window length. It returns a boolean mask marking
    the windows that duplicate an earlier window.
    """

    window: int
    symbols: Callable[[pa.Array], Symbols]
    search: Callable[[pa.Array, int], np.ndarray]
    sizes: TaskLimits

    def __post_init__(self):
        if not 1 <= self.window <= STRIDE:
            raise ValueError(f"A window has 1 to {STRIDE} symbols, not {self.window}.")

    def count_anchors(self, docs: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Count the occurrences of each anchor in one chunk."""
        _, _, anchors = self._anchored_runs(
            self.symbols(_drop_duplicate_docs(docs, duplicates)["text"])
        )
        anchors, counts = np.unique(anchors, return_counts=True)
        return pa.table(
            {
                "anchor": anchors,
                "chunk": pa.repeat(docs["chunk"][0], len(anchors)),
                "count": counts,
            }
        )

    def cut_passages(self, docs: pa.Table, metadata: pa.Table) -> pa.Table:
        """Extract one chunk's passages for the anchors in ``metadata``, which also holds their corpus-wide counts."""
        docs = _drop_duplicate_docs(docs, metadata)
        symbols = self.symbols(docs["text"])
        starts, ends, anchors = self._anchored_runs(symbols)
        anchor_counts = (
            metadata.select(["anchor", "count"]).drop_null().sort_by("anchor")
        )
        is_repeated = np.isin(anchors, anchor_counts["anchor"].to_numpy())
        starts = starts[is_repeated]
        ends = ends[is_repeated]
        anchors = anchors[is_repeated]

        # In periodic text every window is its own run, so merge adjacent runs with the same anchor into one passage.
        doc_idx = np.searchsorted(symbols.offsets, starts, "right") - 1
        skipped = starts - lengths_to_offsets(ends - starts)[:-1]
        merged = run_offsets(
            anchors,
            doc_idx,
            skipped,
            (starts - symbols.offsets[doc_idx]) // self.window,
        )
        first, last = merged[:-1], merged[1:] - 1
        starts, n_windows, anchors, doc_idx = (
            starts[first],
            ends[last] - starts[first],
            anchors[first],
            doc_idx[first],
        )

        counts = anchor_counts["count"].to_numpy()[
            np.searchsorted(anchor_counts["anchor"].to_numpy(), anchors)
        ]
        n_salts = -(-counts // self.sizes.group_passages)
        row_keys = docs["row"].to_numpy()[doc_idx]
        local_starts = starts - symbols.offsets[doc_idx]
        return pa.table(
            {
                "group": anchors
                + mix64((row_keys + local_starts).view(np.uint64)).view(np.int64)
                % n_salts,
                "salted": n_salts > 1,
                "id": docs["id"].take(doc_idx),
                "row": row_keys,
                "start": local_starts,
                "windows": n_windows,
                "text": _extract_substrings(
                    symbols, starts, n_windows + self.window - 1
                ),
            }
        )

    def search_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each shard's repeated spans, plus undecided windows that may occur earlier in another salted group."""
        for shard in rebatch_by_key(batches, "group", self.sizes.shard_passages):
            shard = shard.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
            texts = shard["text"].combine_chunks()
            n_windows = shard["windows"].to_numpy()
            is_repeated = self.search(texts, self.window)
            passage_idx = parent_indices(n_windows)
            local_starts = concat_ranges(0, n_windows)
            starts = shard["start"].to_numpy()[passage_idx] + local_starts

            runs = run_offsets(passage_idx, is_repeated)
            is_repeated_run = is_repeated[runs[:-1]]
            first = runs[:-1][is_repeated_run]
            last = runs[1:][is_repeated_run] - 1
            null_texts = pa.nulls(len(first), pa.binary())
            yield from _build_match_batches(
                shard,
                passage_idx[first],
                starts[first],
                starts[last] + self.window,
                null_texts,
            )

            undecided = np.flatnonzero(
                ~is_repeated & shard["salted"].to_numpy()[passage_idx]
            )
            if len(undecided):
                symbols = self.symbols(texts)
                positions = (
                    symbols.offsets[passage_idx[undecided]] + local_starts[undecided]
                )
                window_texts = _extract_substrings(
                    symbols, positions, np.full(len(positions), self.window)
                )
                yield from _build_match_batches(
                    shard,
                    passage_idx[undecided],
                    starts[undecided],
                    starts[undecided] + self.window,
                    window_texts,
                )

    def cut_texts(self, docs: pa.Table, matches: pa.Table) -> pa.Table:
        """Merge one chunk's matches into maximal spans and remove those spans from its texts."""
        row_keys, first_idx, inverse_idx = np.unique(
            docs["row"].to_numpy(), return_index=True, return_inverse=True
        )
        symbols = self.symbols(docs["text"].take(first_idx))
        lengths = np.diff(symbols.offsets)

        matches = matches.sort_by([("row", "ascending"), ("start", "ascending")])
        doc_idx = np.searchsorted(row_keys, matches["row"].to_numpy())
        has_full_window = lengths[doc_idx] >= self.window
        doc_idx = doc_idx[has_full_window]
        base = symbols.offsets[doc_idx]
        starts = base + matches["start"].to_numpy()[has_full_window]
        ends = np.maximum.accumulate(
            base
            + np.minimum(matches["end"].to_numpy()[has_full_window], lengths[doc_idx])
        )
        merged = run_offsets(doc_idx, np.cumsum(starts > np.roll(ends, 1)))
        doc_idx = doc_idx[merged[:-1]]
        base = base[merged[:-1]]
        starts = starts[merged[:-1]]
        ends = ends[merged[1:] - 1]

        span_offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(row_keys)))
        n_removed = np.diff(lengths_to_offsets(ends - starts)[span_offsets])
        spans = pa.StructArray.from_arrays(
            [starts - base, ends - base], ["start", "end"]
        )
        deduplicated = symbols.join(
            np.flatnonzero(~interval_mask(starts, ends, symbols.offsets[-1])),
            lengths_to_offsets(lengths - n_removed),
        )
        result = {
            "length": lengths,
            "n_removed": n_removed,
            "spans": list_array(spans, span_offsets),
            "kept": deduplicated,
        }
        keys = {name: docs[name] for name in (*DOC_KEY, "doc_id")}
        return pa.table(
            keys | {name: values.take(inverse_idx) for name, values in result.items()}
        )

    def _anchored_runs(
        self, symbols: Symbols
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and anchor hash of each run of windows that share an anchor position."""
        n_doublings = max(self.window // 2, 1).bit_length() - 1
        n_candidates = self.window - 2**n_doublings + 1
        doc_starts = symbols.offsets[:-1]
        ends = symbols.offsets[1:]
        is_window_start = interval_mask(
            doc_starts,
            np.maximum(doc_starts, ends - self.window + 1),
            symbols.offsets[-1],
        )
        run_blocks = [np.empty((4, 0), np.int64)]
        for start in range(0, len(is_window_start) - self.window + 1, STRIDE):
            hashes = symbols.hashes[start : start + STRIDE + self.window - 1].astype(
                np.uint64
            )
            for level, multiplier in enumerate(hash_multipliers(n_doublings)):
                hashes = hashes[: -(2**level)] * multiplier + hashes[2**level :]
            hashes = mix64(hashes)
            minimizers = _sliding_minimum(
                hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
                n_candidates,
            )
            is_valid = is_window_start[start : start + len(minimizers)]
            runs = run_offsets(minimizers, is_valid)
            anchor_idx = (minimizers[runs[:-1]] & POSITION_MASK).view(np.int64)
            columns = np.stack(
                [
                    start + runs[:-1],
                    start + runs[1:],
                    hashes[anchor_idx].view(np.int64),
                    start + anchor_idx,
                ]
            )
            run_blocks.append(columns[:, is_valid[runs[:-1]]])
        starts, ends, anchors, positions = np.concatenate(run_blocks, axis=1)
        merged = run_offsets(positions)
        return starts[merged[:-1]], ends[merged[1:] - 1], anchors[merged[:-1]]


def remove_repeats(
    docs: DataFrame, remover: RepeatRemover, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``length``, ``n_removed``, removed ``spans`` and deduplicated text (``kept``)."""
    docs = select_keyed_text(docs, id_col, text_col)
    with Scratch(docs.sparkSession, "digests") as scratch:
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        size = F.octet_length("text").alias("bytes")
        digests = scratch.table(docs.select(*DOC_KEY, digest, size))
        bytes_per_key = digests.groupBy(*DOC_KEY).agg(
            F.sum(F.col("bytes") + ROW_BYTES).alias("all"), F.max("bytes").alias("one")
        )
        total_bytes, max_duplicate_bytes = (
            bytes_per_key.agg(F.sum("all"), F.max(F.col("all") - F.col("one")))
            .fillna(0)
            .first()
        )
        duplicates = materialize(_find_exact_duplicates(digests, scratch), "copies")
    n_chunks = total_bytes // remover.sizes.chunk_bytes + 1
    if max_duplicate_bytes <= remover.sizes.chunk_bytes:
        return _find_and_remove_repeats(docs, duplicates, n_chunks, remover).drop(
            *DOC_KEY
        )
    # The duplicates of a single row would exceed the chunk size, so deduplicate first at the cost of a shuffle.
    return (
        docs.select(*DOC_KEY)
        .join(
            _find_and_remove_repeats(docs.distinct(), duplicates, n_chunks, remover),
            DOC_KEY,
        )
        .drop(*DOC_KEY)
    )


def _find_and_remove_repeats(
    docs: DataFrame, duplicates: DataFrame, n_chunks: int, remover: RepeatRemover
) -> DataFrame:
    chunk = F.pmod(F.xxhash64(*DOC_KEY), F.lit(n_chunks)).alias("chunk")

    def apply_per_chunk(func: Callable, other: DataFrame, schema: str) -> DataFrame:
        grouped_docs = docs.select(chunk, *docs.columns).groupBy("chunk")
        return grouped_docs.cogroup(other.groupBy("chunk")).applyInArrow(
            lambda left, right: func(left, right), schema
        )

    excluded_docs = duplicates.select(chunk, F.col("row").alias("copy"))
    # Each anchor has at most one row per chunk regardless of its frequency, which limits skew.
    repeated_anchors = (
        apply_per_chunk(
            remover.count_anchors,
            excluded_docs,
            "anchor bigint, chunk bigint, count bigint",
        )
        .withColumn("count", F.sum("count").over(Window.partitionBy("anchor")))
        .filter("count > 1")
    )
    matches = (
        apply_per_chunk(
            remover.cut_passages,
            repeated_anchors.unionByName(excluded_docs, allowMissingColumns=True),
            PASSAGES_SCHEMA,
        )
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(remover.search_shards, MATCHES_SCHEMA)
    )
    # An undecided window has at most one row per salt. Confirmed matches pass through, partitioned by document.
    is_confirmed = F.col("undecided").isNull()
    window_spec = Window.partitionBy(
        "undecided", F.when(is_confirmed, F.col("row"))
    ).orderBy(*DOC_KEY, "start")
    spans = (
        matches.withColumn("later", F.row_number().over(window_spec) > 1)
        .filter(is_confirmed | F.col("later"))
        .select(chunk, "row", "start", "end")
        .union(duplicates.select(chunk, "row", F.lit(0), "bytes"))
    )
    return apply_per_chunk(remover.cut_texts, spans, RESULT_SCHEMA)


def _find_exact_duplicates(digests: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``id, row, bytes`` for each document whose text is identical to an earlier document's."""
    key = F.struct(*DOC_KEY)
    first_docs = (
        digests.groupBy("digest")
        .agg(F.min(key).alias("first"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    duplicates = join_summary(
        digests, scratch.table(first_docs), "digest", "rows"
    ).filter(key > F.col("first"))
    return duplicates.select(*DOC_KEY, "bytes").distinct()


def _drop_duplicate_docs(docs: pa.Table, metadata: pa.Table) -> pa.Table:
    """Return a chunk's distinct documents in deterministic order, excluding the duplicates listed in ``metadata``."""
    row_keys, first_idx = np.unique(docs["row"].to_numpy(), return_index=True)
    return docs.take(
        first_idx[~np.isin(row_keys, metadata["copy"].drop_null().to_numpy())]
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_substrings(
    symbols: Symbols, starts: np.ndarray, lengths: np.ndarray
) -> pa.ChunkedArray:
    parts = slices_by_size(lengths, CHUNK_BYTES)
    texts = [
        symbols.join(
            concat_ranges(starts[part], lengths[part]),
            lengths_to_offsets(lengths[part]),
        )
        for part in parts
    ]
    return pa.chunked_array(texts, pa.binary())


def _build_match_batches(
    shard: pa.Table,
    passage_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    undecided_texts: pa.Array,
) -> list[pa.RecordBatch]:
    keys = {name: shard[name].take(passage_idx) for name in DOC_KEY}
    return pa.table(
        {**keys, "start": starts, "end": ends, "undecided": undecided_texts}
    ).to_batches()
