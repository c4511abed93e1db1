"""Store a corpus as a single stream of token ids, in document order, across grammar-compressed files.

Each file holds a range of documents as a series of *blocks*, each with whole documents and its own grammar.
A block is ``MAGIC`` followed by eight arrays: document ids, their null mask, document lengths, the number of
terminals, the rules' left and right sides, their expansion lengths, and the compressed sequence. An array is
serialized as its count (8 bytes, little-endian), its bit width (1 byte) and one padded bit plane per bit.
The manifest has one row per block, with its checksum and its byte and token ranges within the file.
"""

import os
import string
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newstide.llm.arrays import (
    binary_array,
    byte_view,
    mix64,
    hash_multipliers,
    lengths_to_offsets,
    concat_ranges,
    slices_by_size,
    text_slices,
)
from newstide.llm.bpe_model import BpeModel
from newstide.llm.corpus import DOC_KEY, select_keyed_text
from newstide.llm.grammar import Grammar, compress
from newstide.llm.shard_files import (
    ROW_BYTES,
    NewFile,
    commit_manifest,
    folder_uri,
    open_file,
    range_partition_and_sort,
    read_manifest,
)
from newstide.scratch import Scratch
from newstide.session import default_settings

MAGIC = b"TOKGRAM1"
ARRAY_HEADER = "<QB"
MANIFEST_SCHEMA = "shard bigint, file string, offset bigint, bytes bigint, crc32 bigint, start bigint, n_tokens bigint"

# Per-task limits on buffered text and on the distinct words whose token ids are cached.
SPAN_BYTES = 12 << 20
CACHE_BYTES = 12 << 20
CACHE_SLOTS = 4 << 20

# Each row holds a full document, so Spark's default batches would use a lot of off-heap and Python memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

WORDS_PER_CALL = 128
BLOCKS_PER_READER = 16

# Possible leading bytes of a UTF-8 whitespace character.
WHITE_SPACE_LEADS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def write_token_shards(
    docs: DataFrame,
    folder: str,
    model: BpeModel,
    end_id: int = 0,
    shard_bytes: int = 256 << 20,
    block_tokens: int = 400_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each row with the ``tokenizers`` library, append ``end_id``, and write the token ids to a new ``folder``.

    Each file covers about ``shard_bytes`` of text and each block about ``block_tokens`` tokens; documents are never
    split. Null or empty text encodes to just ``end_id``. Duplicate rows are all written, and null ids sort last (see
    ``corpus``). Other columns are ignored. Returns the manifest, which is empty for empty input.
    """
    spark = docs.sparkSession
    docs = select_keyed_text(docs, id_col, text_col)
    uri = folder_uri(spark, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = first_batch["shard"][0].as_py()
        entries = []
        start = 0
        with NewFile(uri, f"tokens-{shard:06d}.bin") as file:
            for doc_ids, lengths, ids in _encoded_blocks(
                chain([first_batch], batches), model, end_id, block_tokens
            ):
                block = _write_block(doc_ids, lengths, compress(ids))
                location = {
                    "shard": shard,
                    "file": file.name,
                    "offset": file.size,
                    "bytes": len(block),
                }
                entries.append(
                    {
                        **location,
                        "crc32": zlib.crc32(block),
                        "start": start,
                        "n_tokens": len(ids),
                    }
                )
                file.write(block)
                start += len(ids)
        yield pa.RecordBatch.from_pylist(entries)

    with Scratch(spark, "sizes") as scratch:
        sizes = scratch.table(docs.selectExpr(*DOC_KEY, "octet_length(text) AS bytes"))
        sorted_docs = range_partition_and_sort(
            docs, sizes, shard_bytes, min_shards=spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, SMALL_BATCH_CONF):
        return commit_manifest(
            sorted_docs.mapInArrow(write_shard, MANIFEST_SCHEMA), folder
        )


def read_token_shards(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Return ``doc_id, start, n_tokens`` and the packed ``ids`` (see ``bpe``) of each document in ``folder``.

    Only blocks and symbols that overlap the token range ``[start, stop)`` are read and expanded, and documents at
    its boundaries are clipped to it. A block checksum mismatch fails the read.
    """
    uri = folder_uri(spark, folder)
    manifest = read_manifest(spark, folder)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(uri, entry["file"]) as file:
                block = file.read_at(entry["bytes"], entry["offset"])
            if zlib.crc32(block) != entry["crc32"]:
                raise ValueError(
                    f"The block at byte {entry['offset']} of {entry['file']} is damaged."
                )
            doc_ids, lengths, grammar = _read_block(block)
            doc_offsets = np.clip(
                entry["start"] + lengths_to_offsets(lengths), start, stop
            )
            ids = grammar.expand(
                doc_offsets[0] - entry["start"], doc_offsets[-1] - entry["start"]
            )
            columns = {
                "doc_id": doc_ids,
                "start": doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
            }
            doc_batch = pa.record_batch(
                {**columns, "ids": binary_array(ids, doc_offsets - doc_offsets[0])}
            )
            yield doc_batch.filter(columns["n_tokens"] > 0)

    # The unpartitioned window only processes one row per file.
    shard_totals = manifest.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    bases = shard_totals.select(
        "shard",
        (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("base"),
    )
    return (
        manifest.join(bases, "shard")
        .withColumn("start", F.col("base") + F.col("start"))
        .filter(
            F.greatest("start", F.lit(start))
            < F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
        )
        .repartition(manifest.count() // BLOCKS_PER_READER + 1)
        .mapInArrow(
            read_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
    )


class WordCache:
    """Caches packed token ids for up to ``word_bytes`` of words, in fixed-size buffers filled in place.

    The hash only selects a slot; lookups compare the word itself. A word that cannot be cached, because its slot is
    taken or the cache is full, is re-encoded on each lookup.
    """

    def __init__(self, word_bytes: int = CACHE_BYTES, slots: int = CACHE_SLOTS):
        # Entry ``2n`` is a word and ``2n + 1`` its token ids (at most one per byte). Free slots point to the empty word.
        self._slots = np.zeros(slots, np.int32)
        self._entries = 2
        self._room = word_bytes
        self._offsets = np.zeros(2 * slots + 3, np.int32)
        self._data = np.empty(5 * word_bytes, np.uint8)

    def packed_ids(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed token ids of each word, calling ``encode`` for cache misses."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        cached = pa.Array.from_buffers(pa.binary(), self._entries, buffers)
        slots = self._slots_of(words)
        entries = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(cached.take(entries), words))
        uncached_words = words.take(misses)
        packed = pa.concat_arrays([cached.take(entries + 1), encode(uncached_words)])
        self._remember(uncached_words, packed[len(words) :], slots[misses])
        indices = np.arange(len(words))
        indices[misses] = np.arange(len(words), len(packed))
        return packed.take(indices)

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        data, offsets = byte_view(words)
        weights = hash_multipliers(64).take(concat_ranges(0, np.diff(offsets)) & 63)
        return mix64(np.add.reduceat(weights * data, offsets[:-1])) % len(self._slots)

    def _remember(self, words: pa.Array, packed: pa.Array, slots: np.ndarray) -> None:
        unique_slots, first_indices = np.unique(slots, return_index=True)
        to_insert = first_indices[self._slots[unique_slots] == 0]
        sizes = pc.binary_length(words).to_numpy()
        to_insert = to_insert[np.cumsum(sizes[to_insert]) <= self._room]
        pairs = np.column_stack([to_insert, len(words) + to_insert]).ravel()
        data, offsets = byte_view(pa.concat_arrays([words, packed]).take(pairs))
        next_entry = self._entries
        end = self._offsets[self._entries]
        (
            self._data[end : end + len(data)],
            self._offsets[next_entry : next_entry + len(offsets)],
        ) = (data, end + offsets)
        self._entries, self._room = (
            next_entry + len(pairs),
            self._room - sizes[to_insert].sum(),
        )
        self._slots[slots[to_insert]] = np.arange(next_entry, self._entries, 2)


class CachingTokenizer:
    """Wraps the ``tokenizers`` library, calling it only for words that are not cached.

    A word starts at a space not followed by whitespace, at a line break after a visible ASCII character, or at a
    digit or punctuation mark from ``!`` to ``@`` after an ASCII letter. These are always pre-tokenizer boundaries too,
    so splitting text or joining words there does not change the token ids.
    """

    def __init__(self, model: BpeModel):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(model.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_sizes = np.bincount(
            [*model.token_bytes], [*map(len, model.token_bytes.values())]
        ).astype(int)
        self._is_no_space = ~np.isin(np.arange(256), WHITE_SPACE_LEADS)
        self._is_border = np.zeros((256, 256), bool)
        self._is_border[0x21:0x7F, [*b"\n\r"]] = True
        self._is_border[[*string.ascii_letters.encode()], ord("!") : ord("@") + 1] = (
            True
        )
        self._is_border[:, [*"".join(model.special_ids).encode()]] = False
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the per-text offsets."""
        # Per-word arrays use many times more memory than the text, so encode one slice at a time.
        packed = [self._encode_slice(texts[rows]) for rows in text_slices(texts)]
        ids, offsets = byte_view(pa.chunked_array(packed, pa.binary()))
        return ids.view("<u4"), offsets // 4

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, offsets = byte_view(texts)
        is_boundary = self._word_starts(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = byte_view(
            self._cache.packed_ids(words.dictionary, self._ask).take(words.indices)
        )
        return binary_array(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_start[spaces] = self._is_no_space.take(data[1:].take(spaces))
        is_start[offsets - 1] = False
        prev_positions = np.flatnonzero((data[1:] <= ord("@")) & (data[1:] != 0x20))
        is_start[prev_positions + 1] = self._is_border[
            data[prev_positions], data[prev_positions + 1]
        ]
        return is_start

    def _ask(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, batching multiple words per tokenizer call."""
        data, offsets = byte_view(words)
        split_mask = ~self._word_starts(data, offsets)[offsets]
        split_mask[::WORDS_PER_CALL] = True
        texts = [
            data[start:end].tobytes().decode()
            for start, end in pairwise(offsets[split_mask])
        ]
        encoded = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        return binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), offsets)
        )


def _encoded_blocks(
    batches: Iterable[pa.RecordBatch], model: BpeModel, end_id: int, block_tokens: int
) -> Iterator[tuple[pa.ChunkedArray, np.ndarray, np.ndarray]]:
    """Yield the document ids, document lengths and token ids of each block in a shard."""
    tokenizer = CachingTokenizer(model)
    for rows in _split_into_spans(batches):
        ids, offsets = tokenizer.encode(rows["text"])
        lengths = np.diff(offsets) + 1
        for block in slices_by_size(lengths, block_tokens):
            start = offsets[block.start]
            ends = offsets[1:][block]
            yield rows["doc_id"][block], lengths[block], np.insert(
                ids[start : ends[-1]], ends - start, end_id
            )


def _split_into_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split a shard into spans of about ``SPAN_BYTES``, independent of the input batch boundaries."""
    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        offsets = lengths_to_offsets(
            pc.binary_length(rows["text"]).to_numpy() + ROW_BYTES
        )
        start = 0
        while (
            end := max(
                np.searchsorted(offsets, offsets[start] + SPAN_BYTES, "right") - 1,
                start + 1,
            )
        ) < len(rows):
            yield rows[start:end]
            start = end
        buffered = rows[start:].to_batches()
    yield pa.Table.from_batches(buffered)


def _write_block(
    doc_ids: pa.ChunkedArray, lengths: np.ndarray, grammar: Grammar
) -> bytes:
    doc_arrays = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(),
        lengths,
    ]
    parts = [MAGIC]
    for values in [
        *doc_arrays,
        [grammar.terminals],
        grammar.left,
        grammar.right,
        grammar.lengths,
        grammar.sequence,
    ]:
        values = np.asarray(values, np.int64).view(np.uint64)
        max_value = int(values.max(initial=0))
        values = values.astype(np.min_scalar_type(max_value))
        parts.append(struct.pack(ARRAY_HEADER, len(values), max_value.bit_length()))
        parts += (
            np.packbits(values & 1 << bit != 0) for bit in range(max_value.bit_length())
        )
    return b"".join(parts)


def _read_block(block: bytes) -> tuple[pa.Array, np.ndarray, Grammar]:
    if not block.startswith(MAGIC):
        raise ValueError("This is no block of token ids.")
    arrays, offset = [], len(MAGIC)
    while offset < len(block):
        count, width = struct.unpack_from(ARRAY_HEADER, block, offset)
        offset += struct.calcsize(ARRAY_HEADER)
        values = np.zeros(count, np.min_scalar_type(2**width - 1))
        for bit in range(width):
            plane = np.frombuffer(block, np.uint8, -(-count // 8), offset)
            values |= np.unpackbits(plane, count=count).astype(values.dtype) << bit
            offset += len(plane)
        arrays.append(values.astype(np.int64))
    doc_ids, null_mask, lengths, (n_terminals,), *grammar_arrays = arrays
    return (
        pa.array(doc_ids, mask=null_mask == 1),
        lengths,
        Grammar(n_terminals, *grammar_arrays),
    )
