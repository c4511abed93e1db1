"""Latent Dirichlet allocation (LDA) by expectation maximization (EM) over partition-local document blocks.

Initialization and updates match MLlib's ``em`` optimizer and produce the same topics. MLlib shuffles one vector per
document on every iteration, whereas this implementation only transfers the term-topic counts.
"""

from collections.abc import Iterator
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext
from pyspark.ml.clustering import LocalLDAModel
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


class DocumentBlock(NamedTuple):
    """A batch of documents: terms per document, flattened term indices and counts, and a topic-by-document matrix."""

    lengths: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    document_topics: np.ndarray | None = None


def fit_lda(
    vectors: DataFrame,
    vocab_size: int,
    topics: int,
    num_iterations: int,
    doc_concentration: float,
    topic_concentration: float = 1.1,
    seed: int = 1,
) -> LocalLDAModel:
    """Fit an LDA model on sparse ``features``. The input must be non-empty, with at least one term per document."""
    sc = vectors.sparkSession.sparkContext
    entries = vectors.select(F.unwrap_udt("features").alias("vector")).select(
        "vector.indices", "vector.values"
    )
    packed = entries.mapInArrow(
        _pack_batches, "lengths binary, terms binary, counts binary"
    )
    state = packed.rdd.mapPartitions(partial(_init_topic_assignments, topics, seed))
    term_topics = _aggregate_term_topic_counts(state, topics, vocab_size)
    for _ in range(num_iterations):
        smoothed = term_topics + (topic_concentration - 1)
        term_probs = sc.broadcast(smoothed / smoothed.sum(axis=1, keepdims=True))
        previous_state = state
        state = state.map(
            partial(_update_topic_assignments, term_probs, doc_concentration - 1)
        )
        term_topics = _aggregate_term_topic_counts(state, topics, vocab_size)
        previous_state.unpersist()
        term_probs.unpersist()
    state.unpersist()
    return _model(
        vectors.sparkSession, term_topics, doc_concentration, topic_concentration
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, counts = batch.columns
        arrays = terms.value_lengths(), terms.flatten(), counts.flatten()
        yield pa.record_batch(
            [[array.to_numpy().tobytes()] for array in arrays],
            ["lengths", "terms", "counts"],
        )


def _init_topic_assignments(
    topics: int, seed: int, rows: Iterator[Row]
) -> Iterator[tuple]:
    """Assign random topic weights to each document term, reproducing ``java.util.Random.nextDouble``."""
    multiplier = np.uint64(0x5DEECE66D)
    mask = (1 << 48) - 1
    rng_state = np.uint64((seed + TaskContext.get().partitionId()) & mask) ^ multiplier
    for row in rows:
        block = DocumentBlock(
            *map(np.frombuffer, row, [np.int32, np.int32, np.float64])
        )
        powers = np.full(2 * topics * len(block.terms), multiplier).cumprod()
        states = (powers * rng_state + 11 * (powers.cumsum() - powers + 1)) & mask
        rng_state = states[-1]
        doubles = ((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / 2.0**53
        yield _allocate_topic_counts(
            block,
            np.ascontiguousarray(doubles.reshape(-1, topics).T),
            np.unique(block.terms),
        )


def _update_topic_assignments(
    chances: Broadcast, smoothing: float, assigned: tuple
) -> tuple:
    """Update topic assignments from the document-topic counts and the per-topic term probabilities ``chances``."""
    block, unique_terms, _ = assigned
    weights = np.repeat(block.document_topics + smoothing, block.lengths, axis=1)
    weights *= chances.value.take(block.terms, axis=1)
    return _allocate_topic_counts(block, weights, unique_terms)


def _allocate_topic_counts(
    block: DocumentBlock, weights: np.ndarray, unique_terms: np.ndarray
) -> tuple[DocumentBlock, np.ndarray, np.ndarray]:
    """Allocate counts to topics by ``weights``; return the updated block, its unique terms and their topic counts."""
    weights *= block.counts / weights.sum(axis=0)
    document_topics = np.add.reduceat(
        weights, block.lengths.cumsum() - block.lengths, axis=1
    )
    term_topics = np.array(
        [
            np.bincount(block.terms, topic_weights)[unique_terms]
            for topic_weights in weights
        ]
    )
    return block._replace(document_topics=document_topics), unique_terms, term_topics


def _aggregate_term_topic_counts(
    state: RDD, topics: int, vocab_size: int
) -> np.ndarray:
    """Persist the blocks for the next iteration and sum their term-topic counts."""

    def sum_partition(blocks: Iterator[tuple]) -> Iterator[np.ndarray]:
        total = np.zeros((topics, vocab_size))
        for _, unique_terms, term_topics in blocks:
            total[:, unique_terms] += term_topics
        yield total

    return (
        state.persist(StorageLevel.MEMORY_AND_DISK)
        .mapPartitions(sum_partition)
        .treeReduce(add)
    )


def _model(
    spark: SparkSession,
    term_topics: np.ndarray,
    doc_concentration: float,
    topic_concentration: float,
) -> LocalLDAModel:
    """Build an MLlib model to describe, apply and save topics. Uses the JVM, as there is no Python constructor."""
    topics, vocab_size = term_topics.shape
    jvm_spark = spark._jvm.org.apache.spark
    gamma_shape = 100.0
    matrix = DenseMatrix(vocab_size, topics, term_topics.ravel())
    priors = DenseVector([doc_concentration] * topics)
    constructor = jvm_spark.mllib.clustering.LocalLDAModel
    mllib_model = callJavaFunc(
        spark.sparkContext,
        constructor,
        matrix,
        priors,
        float(topic_concentration),
        gamma_shape,
    )
    return LocalLDAModel(
        jvm_spark.ml.clustering.LocalLDAModel(
            "LDA", vocab_size, mllib_model, spark._jsparkSession
        )
    )
