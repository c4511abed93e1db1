"""Test grammar-compressed token shards: round trips, random access and corruption detection."""

import tracemalloc
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from newstide.llm import queries, token_shards
from newstide.llm.arrays import binary_array
from newstide.llm.grammar import _sort_with_positions, compress
from newstide.llm.token_shards import (
    SPAN_BYTES,
    CachingTokenizer,
    read_token_shards,
    write_token_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_STRATEGY,
    make_documents_df,
    packed_ids,
    generate_words,
    read_sample_columns,
)

END_MARKER = bytes(4)

# A memory pool must outlive every buffer allocated from it.
COUNTING_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


@pytest.fixture(scope="module")
def tokenizer(model) -> CachingTokenizer:
    return CachingTokenizer(model)


@given(
    parts=st.lists(
        st.sampled_from([[0], [1, 2], [7] * 9, [1, 2, 70_000, 3]]), max_size=60
    ),
    data=st.data(),
)
def test_grammar_expands_any_range_to_original_ids(parts, data):
    ids = [id_ for part in parts for id_ in part]
    start, stop = sorted(
        data.draw(st.lists(st.integers(0, len(ids)), min_size=2, max_size=2))
    )
    grammar = compress(np.array(ids, np.uint32))
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


@given(st.lists(st.integers(0, 5) | st.integers(0, 2**63 - 1), min_size=1))
def test_sort_with_positions_handles_large_keys(keys):
    assert list(
        zip(*_sort_with_positions(np.array(keys), np.arange(len(keys))))
    ) == sorted(zip(keys, range(len(keys))))


def test_compress_builds_nested_rules():
    grammar = compress(np.tile(np.random.default_rng(0).integers(0, 50_000, 100), 200))
    assert len(grammar.sequence) + 3 * len(grammar.left) < 500
    assert grammar.lengths.max() >= 100


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_per_word_encoding_matches_reference(tokenizer, library, texts):
    assert binary_array(*tokenizer.encode(pa.array(texts))).to_pylist() == [
        packed_ids(library, text) for text in texts
    ]


def test_encoding_matches_reference_for_any_ascii_character_after_letter(
    tokenizer, library
):
    texts = [
        f"it{c}s a{c}{c} b{c}'ll{c}1 x{c}<|endoftext|>{c}y{c}"
        for c in map(chr, range(128))
    ]
    assert binary_array(*tokenizer.encode(pa.array(texts))).to_pylist() == [
        packed_ids(library, text) for text in texts
    ]


@given(
    calls=st.lists(
        st.lists(
            st.text("ab\x00", min_size=1, max_size=4).map(str.encode), max_size=20
        ),
        max_size=6,
    ),
    word_bytes=st.integers(0, 60),
    slots=st.integers(1, 30),
)
def test_full_cache_and_slot_collisions_do_not_change_ids(calls, word_bytes, slots):
    def fake_encode(words: pa.Array) -> pa.Array:
        return pa.array([4 * word for word in words.to_pylist()], pa.binary())

    cache = token_shards.WordCache(word_bytes, slots)
    for words in calls:
        assert cache.packed_ids(
            pa.array(words, pa.binary()), fake_encode
        ).to_pylist() == [4 * word for word in words]


def test_cached_words_are_not_reencoded():
    cache = token_shards.WordCache()
    encoded_words = []
    for words in ([b"one", b" two"], [b" two", b" three", b"one"]):
        cache.packed_ids(
            pa.array(words),
            lambda misses: encoded_words.extend(misses.to_pylist()) or misses,
        )
    assert encoded_words == [b"one", b" two", b" three"]


def test_span_encoding_has_bounded_memory_overhead(model, library):
    texts = [
        " ".join(generate_words(seed, 50) + ["of", "the", "day"] * 200)
        for seed in range(100)
    ]
    num_copies = SPAN_BYTES // len("".join(texts).encode())
    span = pa.array(texts * num_copies)
    tokenizer = CachingTokenizer(model)
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(COUNTING_POOL)
    tracemalloc.start()
    try:
        ids, offsets = tokenizer.encode(span)
        peak_bytes = tracemalloc.get_traced_memory()[1] + COUNTING_POOL.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(original_pool)
    assert (
        binary_array(ids, offsets).to_pylist()
        == [packed_ids(library, text) for text in texts] * num_copies
    )
    assert peak_bytes < 2 * ids.nbytes + SPAN_BYTES


def test_task_batch_size_is_bounded_for_long_texts(spark, model, tmp_path, monkeypatch):
    def emit_batch_sizes(batches, *_):
        for batch in batches:
            yield pa.chunked_array([[batch.nbytes]]), np.array([len(batch)]), np.zeros(
                len(batch), "<u4"
            )

    monkeypatch.setattr(token_shards, "_encoded_blocks", emit_batch_sizes)
    docs = spark.range(400).selectExpr("7 AS doc_id", "repeat('word ', 10000) AS text")
    write_token_shards(docs, str(tmp_path), model)
    batch_bytes, row_counts = zip(
        *read_token_shards(spark, str(tmp_path)).select("doc_id", "n_tokens").collect()
    )
    assert sum(row_counts) == 400
    assert max(batch_bytes) < 2 << 20


def test_edge_case_rows_round_trip_and_support_range_reads(
    spark, model, library, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 30_000)),
        *(" ".join(generate_words(n, n)) for n in range(100)),
    ]
    rows = [
        (-(2**63), "least"),
        *enumerate(texts, start=-3),
        (500, "twice"),
        (500, "twice"),
        (None, "no id"),
    ]
    output_dir = str(tmp_path / "with space")
    manifest = write_token_shards(
        make_documents_df(spark, rows[::-1]),
        output_dir,
        model,
        shard_bytes=5000,
        block_tokens=500,
    )
    assert manifest.count() > manifest.select("file").distinct().count() > 5

    ids = [packed_ids(library, text) + END_MARKER for _, text in rows]
    starts = [0, *accumulate(len(packed) // 4 for packed in ids)]
    expected = [
        (row[0], start, len(packed) // 4, packed)
        for row, start, packed in zip(rows, starts, ids)
    ]
    assert (
        sorted(
            map(tuple, read_token_shards(spark, output_dir).collect()),
            key=lambda row: row[1],
        )
        == expected
    )
    for start, stop in [(1000, 1001), (starts[-1] - 5000, starts[-1] + 9), (7, 7)]:
        result_rows = sorted(
            read_token_shards(spark, output_dir, start, stop)
            .select("start", "ids")
            .collect()
        )
        assert (
            b"".join(row.ids for row in result_rows)
            == b"".join(ids)[4 * start : 4 * stop]
        )


def test_empty_table(spark, model, tmp_path):
    assert write_token_shards(
        make_documents_df(spark, []), str(tmp_path), model
    ).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).isEmpty()


def test_completed_output_is_not_overwritten_and_corruption_is_detected(
    spark, model, tmp_path
):
    write_token_shards(
        make_documents_df(spark, [(1, "some words")]), str(tmp_path), model
    )
    (shard_file,) = tmp_path.glob("*.bin")
    original_bytes = shard_file.read_bytes()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(
            make_documents_df(spark, [(1, "other words")]), str(tmp_path), model
        )
    assert shard_file.read_bytes() == original_bytes
    # Simulate corruption by overwriting the last byte.
    shard_file.write_bytes(original_bytes[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_token_shards(spark, str(tmp_path)).collect()


def test_query_matches_reference_on_sample_data(spark, library, sample_dir, tmp_path):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_columns(sample_dir, "documents", "doc_id", "text")
    ):
        ids = packed_ids(library, text) + END_MARKER
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert (
        sorted(
            map(
                tuple,
                queries.token_shards_round_trip(
                    spark, sample_dir, str(tmp_path)
                ).collect(),
            )
        )
        == expected
    )
    assert sum(file.stat().st_size for file in tmp_path.glob("*.bin")) < 1.7 * start
