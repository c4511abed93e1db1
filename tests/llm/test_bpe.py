"""Test the streaming BPE encoder and decoder against the ``tokenizers`` library."""

import dataclasses
import hashlib
import itertools
import json
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newstide.llm import bpe, queries
from newstide.llm.bpe_model import load_model, rank_table, sufficient_lookahead
from newstide.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_STRATEGY,
    to_multiset,
    make_documents_df,
    packed_ids,
    generate_words,
    read_sample_columns,
)


@pytest.fixture(scope="module")
def encoder(model) -> bpe.Encoder:
    return bpe.Encoder(model)


@settings(max_examples=1000, deadline=None)
@given(text=TEXT_STRATEGY, step=st.integers(1, 20))
def test_token_ids_are_independent_of_chunk_size(encoder, library, text, step):
    encoded_chunks = [
        encoder.feed(text[start : start + step]) for start in range(0, len(text), step)
    ]
    assert b"".join(encoded_chunks) + encoder.finish() == packed_ids(library, text)


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "-=_*.", " ", "\n ", "0123456789", "ÃÂ", "日本語é"]
)
def test_long_pretoken_is_streamed_with_bounded_buffering(
    encoder, model, library, alphabet
):
    text, ids = "".join(random.Random(0).choices(alphabet, k=6000)), b""
    for end in range(100, len(text) + 1, 100):
        ids += encoder.feed(text[end - 100 : end])
        emitted_bytes = sum(
            len(model.token_bytes[id_]) for id_ in np.frombuffer(ids, "<u4")
        )
        assert len(text[:end].encode()) - emitted_bytes <= 2 * model.lookahead + 64
    assert ids + encoder.finish() == packed_ids(library, text)


@pytest.mark.parametrize("seed", range(30))
def test_lookahead_is_sufficient_for_random_merge_lists(model, seed):
    rng = random.Random(seed)
    tokens = ["\x00", "\x01", "\x02"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens, [len(token) ** -2 for token in tokens], k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    small_model = dataclasses.replace(
        model,
        token_bytes=dict(enumerate(map(str.encode, tokens))),
        byte_ids=[0, 1, 2],
        ranks=rank_table(
            [(tokens.index(left), tokens.index(right)) for left, right in merges],
            len(tokens),
        ),
        merged=list(range(3, len(tokens))),
    )
    data = bytes(rng.choices(range(3), k=150))
    lookahead = sufficient_lookahead(merges)
    full_ids = small_model.merge(data)
    for prefix_len in range(len(data)):
        ids = small_model.merge(data[:prefix_len])
        num_stable = sum(
            end <= prefix_len - lookahead
            for end in itertools.accumulate(len(tokens[id_]) for id_ in ids)
        )
        assert ids[:num_stable] == full_ids[:num_stable]


def test_lookahead_accounts_for_chains_of_later_merges():
    chain = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert (
        sufficient_lookahead(chain),
        sufficient_lookahead(chain[::-1]),
        sufficient_lookahead([]),
    ) == (4, 1, 0)
    with pytest.raises(ValueError, match="before its parts"):
        sufficient_lookahead([("ab", "c"), ("a", "b")])


@settings(max_examples=500, deadline=None)
@given(ids=st.lists(st.integers(90, 255) | st.integers(0, 50_300), max_size=20))
def test_incremental_decoding_matches_reference(model, library, ids):
    decoder, text = bpe.Decoder(model), ""
    for id_ in ids:
        text += decoder.feed(np.array([id_]))
        assert len(decoder.pending) <= 3
    assert text + decoder.finish() == library.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip(spark, model, library):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, " ".join(generate_words(0, 40_000)), "z" * 30_000]
        ),
        (4, "one"),
        (None, "no id"),
    ]
    decoded = bpe.decode(bpe.encode(make_documents_df(spark, rows), model), model)
    assert to_multiset(decoded, "doc_id", "ids", "n_tokens", "text") == Counter(
        (doc_id, ids := packed_ids(library, text), len(ids) // 4, text or "")
        for doc_id, text in rows
    )
    assert not to_multiset(
        bpe.decode(bpe.encode(make_documents_df(spark, []), model), model)
    )


def test_decode_overwrites_conflicting_column_and_accepts_null_ids(spark, model):
    df = create_local_dataframe(
        spark, [("old", None, 1)], "text string, ids binary, `a.b` int"
    )
    assert bpe.decode(df, model).first().asDict() == {"ids": None, "a.b": 1, "text": ""}


def test_load_model_rejects_unsupported_tokenizer(model, tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(model.definition) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        load_model(str(tmp_path / "other.json"))


def test_query_matches_reference_on_sample_data(spark, library, tiny_dir):
    expected = Counter()
    for doc_id, text in read_sample_columns(tiny_dir, "documents", "doc_id", "text"):
        ids = packed_ids(library, text)
        expected[
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        ] += 1
    assert to_multiset(queries.bpe_round_trip(spark, tiny_dir)) == expected
