"""Deduplicate word sequences using matching statistics against a per-shard FM-index.

``repeats`` builds the shards. Each shard indexes its distinct passages, streams all its passages against that index
by backward search, and reports the spans whose match with earlier text reaches the threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newstide.llm.arrays import lengths_to_offsets, concat_ranges
from newstide.llm.fm_index import FmIndex
from newstide.llm.repeats import RepeatRemover, TaskLimits, remove_repeats
from newstide.llm.words import Words


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    sizes: TaskLimits | None = None,
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. "Earlier" means in a preceding document (see ``corpus``
    for null and duplicate ids) or at a lower offset in the same one. Matching runs against the original input.

    Returns one row per input row with only ``doc_id, n_words, n_removed``, the maximal removed ``spans`` (word
    offsets, end exclusive) and ``kept``, the remaining words joined by single spaces. Null text is treated as empty,
    and text of any length is searched in full.
    """
    remover = RepeatRemover(
        min_words, Words, _repeated_windows, sizes or TaskLimits(shard_passages=12_000)
    )
    result = remove_repeats(docs, remover, id_col, text_col)
    return result.withColumnRenamed("length", "n_words").withColumn(
        "kept", F.col("kept").cast("string")
    )


def _repeated_windows(passages: pa.Array, min_words: int) -> np.ndarray:
    encoded = passages.dictionary_encode()
    words = Words(encoded.dictionary)
    passage_ids = encoded.indices.to_numpy()
    symbols = words.strings.dictionary_encode().indices.to_numpy().astype(np.uint32) + 1
    lengths = np.diff(words.offsets)
    offsets = lengths_to_offsets(lengths[passage_ids])
    first_occurrences = np.unique(passage_ids, return_index=True)[1]
    index = FmIndex(
        symbols,
        words.offsets,
        origins=concat_ranges(offsets[first_occurrences], lengths),
    )
    stream = symbols[concat_ranges(words.offsets[passage_ids], lengths[passage_ids])]
    match_lengths = matching_statistics(index, stream, offsets, min_words)
    return (
        match_lengths[concat_ranges(offsets[:-1], lengths[passage_ids] - min_words + 1)]
        >= min_words
    )


def matching_statistics(
    index: FmIndex, stream: np.ndarray, offsets: np.ndarray, threshold: int
) -> np.ndarray:
    """For each position in the indexed sequences, return the length of a match starting there and at an earlier origin.

    The length reaches ``threshold`` whenever the longest such match does. All sequences are scanned backward in
    lockstep. A match is extended to the left while it still has an earlier occurrence; the search then restarts from
    the rightmost end that could give an unvisited position a match of ``threshold`` symbols.
    """
    match_lengths = np.zeros(len(stream), np.int64)
    start = offsets[:-1]
    pos = offsets[1:]
    end = offsets[1:]
    intervals = np.tile(index.everything, len(start))
    while (active := (pos > start) & (end - start >= threshold)).any():
        start = start[active]
        pos = pos[active] - 1
        end = end[active]
        intervals = index.prepend(stream[pos], intervals.compress(active, axis=1))
        matched = index.earliest(intervals) < pos
        match_lengths[pos] = np.maximum(match_lengths[pos], matched * (end - pos))
        end = np.where(matched, end, np.minimum(pos + threshold, end - 1))
        pos = np.where(matched, pos, end)
        intervals = np.where(matched, intervals, index.everything)
    return match_lengths
