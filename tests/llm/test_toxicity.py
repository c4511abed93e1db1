"""Tests for the toxicity classifier, including held-out accuracy. Synthetic marker words stand in for insults."""

import os
import zlib
from collections import Counter
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F

from newstide.llm import queries, toxicity, toxicity_network
from newstide.llm.corpus import SHUFFLE_CLEANUP_CONF
from newstide.llm.toxicity_network import Network, Hyperparameters
from newstide.llm.words import Words
from newstide.scratch import Scratch
from newstide.session import default_settings, create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    make_labelled_corpus,
    generate_words,
    read_sample_columns,
)

FAST_SETTINGS = Hyperparameters(steps=100)


def make_documents_with_language(spark, rows, language="en"):
    return make_documents_df(spark, rows).withColumn(
        "lang", F.lit(language).cast("string")
    )


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


def get_shuffle_file_sizes(spark) -> dict[str, int]:
    sizes = {}
    for path in (
        spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .getAllFiles()
        .mkString("\n")
        .splitlines()
    ):
        if os.path.basename(path).startswith("shuffle_"):
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)
    return sizes


@pytest.fixture(scope="module")
def fitted(spark):
    rows, labels = make_labelled_corpus()
    edge_case_labels = [*labels[:5], (None, 1), (1, None), (2, 7), (10**6, 1)]
    docs_df = make_documents_with_language(spark, [*rows, *rows[:5], (None, None)])
    return toxicity.train(
        docs_df,
        make_labels_df(spark, labels + edge_case_labels),
        settings=FAST_SETTINGS,
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, fitted):
    long_text = " ".join(generate_words(0, 80_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, "one"),
        (4, "one"),
        (99, f"{long_text} ZORK, blerg… (snarf)!"),
    ]
    scored_rows = toxicity.score_documents(
        make_documents_with_language(spark, rows, None), fitted
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 and row.threshold == 0.7 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.rejected] == [99]
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1
    assert toxicity.score_documents(
        make_documents_with_language(spark, []), fitted
    ).isEmpty()


def test_score_is_independent_of_slice_size(fitted, monkeypatch):
    word_hashes = np.random.default_rng(0).choice(
        fitted.network.hashes[fitted.network.hashes > 0], 500
    )
    expected_score = fitted.network.score(word_hashes)
    monkeypatch.setattr(toxicity_network, "SLICE_WORDS", 7)
    assert fitted.network.score(word_hashes) == pytest.approx(expected_score, rel=1e-4)


def test_wide_filters_learn_toxic_bigram_of_neutral_words():
    rng = np.random.default_rng(0)
    targets = np.arange(900) % 2
    texts = rng.integers(3, 30, (900, 12)).astype(np.uint64)
    for word_hashes, target, position in zip(texts, targets, rng.integers(0, 6, 900)):
        word_hashes[[position, position + (1 if target else 5)]] = 1, 2
    network = Network(Hyperparameters(slots=64))
    neutral_evidence = network.assign_slots(
        np.unique(texts), np.full(29, 50), np.full(29, 100), 0.5
    )
    network.fit(
        list(network.slots(texts[:700])),
        targets[:700],
        neutral_evidence,
        np.zeros(700, bool),
    )
    assert (
        np.mean(
            [
                (network.score(word_hashes) > 0.5) == target
                for word_hashes, target in zip(texts[700:], targets[700:])
            ]
        )
        > 0.95
    )


def test_training_shards_respect_row_and_byte_limits(spark, monkeypatch):
    rows, labels = make_labelled_corpus()
    size_counts = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )

    class SpyNetwork(Network):
        def fit(self, texts, *_):
            size_counts.add(Counter([len(texts)]))

    def collect_shard_sizes(**limits) -> list[int]:
        size_counts.value = Counter()
        toxicity.train(
            make_documents_with_language(spark, rows),
            make_labels_df(spark, labels),
            settings=Hyperparameters(passes=1),
            **limits,
        )
        return list(size_counts.value.elements())

    monkeypatch.setattr(toxicity, "Network", SpyNetwork)
    row_limited_sizes = collect_shard_sizes(max_rows=50)
    byte_limited_sizes = collect_shard_sizes(max_bytes=2000)
    assert sum(row_limited_sizes) == sum(byte_limited_sizes) == len(rows)
    assert max(row_limited_sizes) <= 50 and 0 < max(byte_limited_sizes) < 15


def test_unlabelled_texts_are_excluded_from_shuffle_and_training(
    spark, fitted, monkeypatch
):
    rows, labels = make_labelled_corpus()
    unlabelled_rows = [
        (doc_id, np.random.default_rng(doc_id).bytes(4000).hex())
        for doc_id in range(1000, 2000)
    ]
    docs_df = create_local_dataframe(
        spark, rows + unlabelled_rows, "doc_id bigint, text string"
    ).withColumn("lang", F.lit("en"))
    sizes_before = get_shuffle_file_sizes(spark)
    sizes_after = {}
    original_table_method = Scratch.table

    def table_spy(*args, **kwargs):
        table = original_table_method(*args, **kwargs)
        sizes_after.update(get_shuffle_file_sizes(spark))
        return table

    monkeypatch.setattr(Scratch, "table", table_spy)
    no_cleanup_conf = dict.fromkeys(SHUFFLE_CLEANUP_CONF, "false")
    with default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **no_cleanup_conf}
    ):
        model = toxicity.train(
            docs_df, make_labels_df(spark, labels), settings=FAST_SETTINGS
        )
    shuffle_bytes = sum(
        size for path, size in sizes_after.items() if path not in sizes_before
    )
    assert 0 < shuffle_bytes < sum(len(text) for _, text in unlabelled_rows) / 10
    assert np.array_equal(model.network.weights(), fitted.network.weights())


def test_each_shard_is_fitted_once_regardless_of_partition_count(spark, monkeypatch):
    rows, labels = make_labelled_corpus()
    docs_df = make_documents_with_language(spark, rows)
    fit_count = spark.sparkContext.accumulator(0)

    class SpyNetwork(Network):
        def fit(self, *_):
            fit_count.add(1)

    monkeypatch.setattr(toxicity, "Network", SpyNetwork)
    for method_name in ("repartition", "repartitionByRange"):
        repartition = getattr(type(docs_df), method_name)
        monkeypatch.setattr(
            type(docs_df),
            method_name,
            lambda df, _, *keys, repartition=repartition: repartition(df, 23, *keys),
        )
    toxicity.train(
        docs_df,
        make_labels_df(spark, labels),
        max_rows=200,
        settings=Hyperparameters(passes=1),
    )
    assert fit_count.value == 3


def test_counts_weights_and_thresholds_are_aggregated_across_shards(spark):
    rows, labels = make_labelled_corpus()
    rows += [(doc_id, f"{doc_id} {'grumf ' * 6000}") for doc_id in range(300, 310)]
    labels += [(doc_id, 1) for doc_id in range(300, 310)]
    docs_df = make_documents_with_language(spark, rows)
    labels_df = make_labels_df(spark, labels)
    model = toxicity.train(
        docs_df, labels_df, max_rows=80, max_bytes=30_000, settings=FAST_SETTINGS
    )

    hashes_per_doc = [
        np.unique(Words.plain(pa.array([text])).hashes) for _, text in rows
    ]
    vocabulary, word_indices = np.unique(
        np.concatenate(hashes_per_doc), return_inverse=True
    )
    toxic_counts = np.bincount(
        word_indices,
        np.repeat([label for _, label in labels], list(map(len, hashes_per_doc))),
    )
    expected = Network(FAST_SETTINGS)
    expected.assign_slots(
        vocabulary, toxic_counts, np.bincount(word_indices), (85 + 1) / (310 + 2)
    )
    assert np.array_equal(model.network.embeddings[:, 0], expected.embeddings[:, 0])
    assert list(model.thresholds) == ["en"]
    assert to_multiset(
        toxicity.score_documents(docs_df, model), "doc_id", "rejected"
    ) == Counter(labels)


def test_gradient_descent_uses_every_text_even_with_few_steps(monkeypatch):
    seen = set()
    monkeypatch.setattr(
        Network,
        "_backpropagate",
        lambda _, slots, *args: seen.add(slots[0]) or [0, 0, 0],
    )
    texts = list(np.arange(500)[:, None])
    Network(Hyperparameters(slots=500, steps=2)).fit(
        texts, np.arange(500) % 2, np.zeros((2, 501)), np.zeros(500, bool)
    )
    assert seen == set(range(500))


@pytest.mark.parametrize("marks, score", [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_rejects_nothing_without_toxic_examples(spark, marks, score):
    docs_df = make_documents_with_language(spark, [(1, "some"), (2, "words")])
    model = toxicity.train(docs_df, make_labels_df(spark, marks))
    ((actual_score, rejected),) = to_multiset(
        toxicity.score_documents(docs_df, model), "score", "rejected"
    )
    assert actual_score == pytest.approx(score) and not rejected


def test_calibrates_threshold_per_language():
    scores = np.array(
        [0.1, 0.4] * 10 + [0.8, 0.95] * 10 + [0.1, 0.9] * 10 + [0.1, 0.2] * 12
    )
    languages = np.array(
        ["low"] * 20 + ["high"] * 20 + ["clear"] * 20 + [None] * 20 + ["rare"] * 4
    )
    assert toxicity.calibrate(scores, np.arange(84) % 2, languages) == {
        "low": 0.4,
        "high": 0.81,
        "clear": 0.7,
    }


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_by_doc_id = dict(
        read_sample_columns(sample_dir, "labels", "doc_id", "toxic")
    )
    scored_rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert len(scored_rows) == len(
        read_sample_columns(sample_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)
    held_out = [
        (row.predicted, labels_by_doc_id[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels_by_doc_id
    ]
    predictions, labels = np.array(held_out).T
    assert (
        predictions[labels == 1].mean() >= 0.6
        and predictions[labels == 0].mean() <= 0.02
    )
