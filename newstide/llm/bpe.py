"""Byte-level BPE encoding and decoding using streaming transducers with state bounded regardless of text length.

Token ids are *packed* into a binary value of little-endian unsigned 32-bit integers, readable by ``numpy.frombuffer``.
"""

import codecs
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newstide.llm.arrays import split_batches, text_slices
from newstide.llm.bpe_model import ALL_PLANES, BASIC_PLANE, BpeModel
from newstide.llm.corpus import select_keyed_text

ENCODED_SCHEMA = "doc_id bigint, ids binary"

# Number of characters or token ids passed to a transducer per call.
CHUNK_LENGTH = 8192

# Limits for the encoder's piece cache: number of entries, and piece length in characters.
MAX_CACHED_PIECES = 400_000
MAX_CACHED_PIECE_LENGTH = 32


def encode(
    docs: DataFrame, model: BpeModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize each row and return ``doc_id, ids, n_tokens``, with packed ids matching the ``tokenizers`` library.

    No special tokens are added, but any that appear in the text map to their ids. Null and empty texts produce no
    ids, and long texts are never truncated. Rows are encoded independently without a shuffle, so null document ids
    and duplicate rows pass through. Other columns are dropped.
    """
    return _map_texts(
        select_keyed_text(docs, id_col, text_col),
        partial(_encode_batches, model),
        ENCODED_SCHEMA,
    )


def decode(
    df: DataFrame, model: BpeModel, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode packed token ids into ``text_col``, replacing any existing column of that name.

    Special tokens decode to their literal text, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    Null or empty ids decode to an empty string. All rows and all other columns are preserved.
    """
    renamed = df.toDF(*(f"column{i}" for i in range(len(df.columns))))
    schema = renamed.withColumn("text", F.lit(None).cast("string")).schema
    decoded = renamed.mapInArrow(
        partial(_decode_batches, model, f"column{df.columns.index(ids_col)}"), schema
    )
    other_cols = [
        decoded[i].alias(name) for i, name in enumerate(df.columns) if name != text_col
    ]
    return decoded.select(*other_cols, F.col("text").alias(text_col))


def round_trip(
    docs: DataFrame, model: BpeModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Equivalent to :func:`encode` followed by :func:`decode`, with one Python worker per task instead of two."""

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _decode_batches(model, "ids", _encode_batches(model, batches))

    return _map_texts(
        select_keyed_text(docs, id_col, text_col),
        encode_and_decode,
        f"{ENCODED_SCHEMA}, text string",
    )


class MergeTransducer:
    """Incrementally encodes one pre-tokenized piece, buffering bytes whose tokens could change with more input."""

    def __init__(self, model: BpeModel):
        self._model = model
        self.pending = b""

    def feed(self, data: bytes) -> list[int]:
        """Consume more bytes of the piece and return tokens that are followed by at least a full lookahead."""
        stable_ids = []
        lookahead = self._model.lookahead + 1
        for start in range(0, len(data), lookahead):
            self.pending += data[start : start + lookahead]
            if len(self.pending) >= 2 * lookahead:
                for token_id in self._model.merge(self.pending):
                    remaining = self.pending[len(self._model.token_bytes[token_id]) :]
                    if len(remaining) < lookahead:
                        break
                    stable_ids.append(token_id)
                    self.pending = remaining
        return stable_ids

    def finish(self) -> list[int]:
        """Flush the buffer and return the piece's remaining token ids."""
        remaining, self.pending = self.pending, b""
        return self._model.merge(remaining)


class Encoder:
    """Incrementally encodes arbitrary chunks of text into packed token ids. Reusable after ``finish``."""

    def __init__(self, model: BpeModel):
        longest_first = sorted(model.special_ids, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._special_ids = model.special_ids
        self._special_lookahead = len(longest_first[0]) - 1 if longest_first else 0
        self._patterns = {
            end: re.compile(pattern) for end, pattern in model.piece_patterns.items()
        }
        self._known = _PieceCache(MergeTransducer(model))
        self._open_piece = MergeTransducer(model)
        self._held = ""

    def feed(self, text: str) -> bytes:
        """Consume a chunk of text and return the token ids that further input cannot change."""
        text = self._held + text
        safe_end = max(len(text) - self._special_lookahead, 0)
        ids, consumed = self._through_specials(text, safe_end)
        pieces = self._split(text, consumed, safe_end)
        last_piece = pieces.pop() if pieces else ""
        if pieces and pieces[-1] == "'" and len(last_piece) == 1:
            last_piece = pieces.pop() + last_piece
        # The last piece may continue in the next chunk. For a long piece, two characters are enough to resume matching.
        stable_length = len(last_piece) - 2 if len(last_piece) > 3 else 0
        self._held = last_piece[stable_length:] + text[max(consumed, safe_end) :]
        return (
            ids
            + self._close(pieces)
            + _pack_ids(self._open_piece.feed(last_piece[:stable_length].encode()))
        )

    def finish(self) -> bytes:
        """Flush the buffered text and return its token ids."""
        text, self._held = self._held, ""
        ids, consumed = self._through_specials(text, len(text))
        return ids + self._close(self._split(text, consumed, len(text)))

    def _split(self, text: str, start: int, end: int) -> list[str]:
        """Pre-tokenize ``text[start:end]``. Prefer the Basic Multilingual Plane pattern, which is twice as fast."""
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        return self._patterns[BASIC_PLANE if is_bmp else ALL_PLANES].findall(
            text, start, end
        )

    def _through_specials(self, text: str, before: int) -> tuple[bytes, int]:
        """Encode through the last special token starting before index ``before``; return the ids and end offset."""
        ids, consumed = [], 0
        for match in self._specials.finditer(text):
            if match.start() < before:
                ids += [
                    self._close(self._split(text, consumed, match.start())),
                    _pack_ids([self._special_ids[match[0]]]),
                ]
                consumed = match.end()
        return b"".join(ids), consumed

    def _close(self, pieces: list[str]) -> bytes:
        """Encode complete pieces. If a piece is pending, the first element completes it."""
        flushed_ids = b""
        if pieces and self._open_piece.pending:
            flushed_ids = _pack_ids(
                self._open_piece.feed(pieces.pop(0).encode())
                + self._open_piece.finish()
            )
        return flushed_ids + b"".join(map(self._known.__getitem__, pieces))


class Decoder:
    """Incrementally decodes chunks of token ids, buffering at most three bytes of an incomplete UTF-8 character."""

    def __init__(self, model: BpeModel):
        self._bytes_of = model.token_bytes.get
        self.pending = b""

    def feed(self, ids: np.ndarray) -> str:
        """Consume a chunk of token ids and return the fully decoded characters."""
        data = self.pending + b"".join(filter(None, map(self._bytes_of, ids.tolist())))
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self.pending = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush the buffer, replacing an incomplete character with U+FFFD."""
        remaining, self.pending = self.pending, b""
        return remaining.decode(errors="replace")


class _PieceCache(dict):
    """Cache of packed token ids by piece, computed on first access."""

    def __init__(self, transducer: MergeTransducer):
        self._transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        ids = _pack_ids(
            self._transducer.feed(piece.encode()) + self._transducer.finish()
        )
        if len(self) >= MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


def _map_texts(docs: DataFrame, batch_fn: Callable, schema: str) -> DataFrame:
    encoded = docs.select("doc_id", "text").mapInArrow(batch_fn, schema)
    return encoded.withColumn("n_tokens", F.expr("octet_length(ids) DIV 4"))


def _encode_batches(
    model: BpeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(model)
    for chunk in split_batches(batches):
        ids = [
            b"".join([*map(encoder.feed, _iter_chunks(text)), encoder.finish()])
            for text in chunk["text"].to_pylist()
        ]
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "ids": pa.array(ids, pa.binary())}
        )


def _decode_batches(
    model: BpeModel, ids_col: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decoder = Decoder(model)
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch[ids_col])
    ):
        id_arrays = (
            np.frombuffer(packed or b"", "<u4") for packed in chunk[ids_col].to_pylist()
        )
        texts = [
            "".join([*map(decoder.feed, _iter_chunks(ids)), decoder.finish()])
            for ids in id_arrays
        ]
        yield chunk.append_column("text", pa.array(texts, pa.string()))


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _iter_chunks(sequence: str | np.ndarray) -> Iterable:
    return (
        sequence[start : start + CHUNK_LENGTH]
        for start in range(0, len(sequence), CHUNK_LENGTH)
    )
