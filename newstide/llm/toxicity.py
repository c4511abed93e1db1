"""Toxicity scoring with a convolutional network and per-language rejection thresholds.

The network is trained on all labelled documents with iterative parameter mixing (McDonald et al., 2010): in each epoch,
tasks fit local copies on partitions of the data, and Spark averages their weight updates. Text is the only model input;
the language is used only to select the threshold.
"""

import copy
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstide.llm.arrays import text_slices
from newstide.llm.corpus import stored_steps, sanitize_text
from newstide.llm.toxicity_network import Network, Hyperparameters, word_evidence
from newstide.llm.words import Words
from newstide.operators.joins import apply_bloom_filter
from newstide.session import default_settings

DEFAULT_THRESHOLD = 0.7
THRESHOLDS = np.arange(5, 100) / 100

# Hold out one in CALIBRATION_STRIDE texts to calibrate thresholds; a language needs MIN_CALIBRATION_ROWS per class.
CALIBRATION_STRIDE = 5
MIN_CALIBRATION_ROWS = 10

# Each row holds every word of a text, so Spark's default batches would be too large.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with calibrated thresholds for the languages that had enough labels."""

    network: Network
    thresholds: dict[str, float]

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null text is scored as an empty string."""
        network = self.network

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(map(network.score, _hashed_words(texts)), pa.float64())

        return toxicity(sanitize_text(text))

    def threshold(self, language: Column) -> Column:
        """Return the inclusive rejection threshold; null or uncalibrated languages use ``DEFAULT_THRESHOLD``."""
        cases = (
            F.when(language.cast("string") == name, threshold)
            for name, threshold in self.thresholds.items()
        )
        return F.coalesce(*cases, F.lit(DEFAULT_THRESHOLD))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 48 << 20,
    settings: Hyperparameters = Hyperparameters(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on the full text of all labelled documents.

    Each task trains on chunks of at most ``max_rows`` texts and ``max_bytes``; an oversized text gets its own chunk.
    Null ids and labels other than 0 and 1 are ignored, an id with conflicting labels is treated as toxic, and texts are
    deduplicated. If a class is missing, every score is the smoothed positive rate (0.5 with no labelled documents).
    """
    spark = docs.sparkSession
    text = sanitize_text(docs[text_col])
    docs = docs.select(
        docs[id_col].alias("id"),
        text.alias("text"),
        docs[lang_col].cast("string").alias("lang"),
    )
    docs = docs.withColumn("hash", F.xxhash64("text"))
    labels = labels.select(
        labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")
    )
    network = Network(settings)
    with default_settings(spark, SMALL_BATCH_CONF | COMPRESSION_CONF), stored_steps(
        spark, "toxicity"
    ) as scratch:
        labelled = scratch.table(_labelled_texts(docs, labels))
        agg_exprs = (
            "count(*)",
            "count_if(label = 1)",
            "nvl(sum(bytes), 0)",
            "count(DISTINCT if(aside, NULL, label))",
        )
        num_rows, num_toxic, total_bytes, num_classes = labelled.selectExpr(
            *agg_exprs
        ).first()

        # Size partitions at half the row and byte limits, so they rarely need to be split.
        num_partitions = max(
            math.ceil(2 * max(num_rows / max_rows, total_bytes / max_bytes)), 1
        )
        # Each step tokenizes again, because storing the word hashes would take more disk space than the texts.
        texts = scratch.table(
            _partition_labelled_texts(docs, labelled, num_rows, num_partitions)
        )
        positive_rate = (num_toxic + 1) / (num_rows + 2)
        evidence = network.assign_slots(
            *_word_counts(texts, settings, positive_rate), positive_rate
        )
        if num_classes == 2:
            for progress in pairwise(np.linspace(0, 1, settings.passes + 1)):
                network.move(
                    _average_weight_updates(
                        texts, network, evidence, progress, max_rows, max_bytes
                    )
                )
        return ToxicityModel(
            network, calibrate(*_score_counts(texts.filter("aside"), network, evidence))
        )


def score_documents(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add or replace the ``score``, per-language ``threshold`` and ``rejected`` columns.

    Rows are scored independently with no shuffle, so null ids and duplicates are preserved; empty input stays empty.
    """
    scored = docs.withColumns(
        {
            "score": model.score(docs[text_col]),
            "threshold": model.threshold(docs[lang_col]),
        }
    )
    return scored.withColumn("rejected", F.col("score") >= F.col("threshold"))


def calibrate(
    scores: np.ndarray,
    labels: np.ndarray,
    languages: np.ndarray,
    texts: np.ndarray | int = 1,
) -> dict[str, float]:
    """Select the threshold with the fewest errors for each language, breaking ties by distance to the default.

    ``texts`` is the sample weight: the number of texts each entry represents.
    """
    candidates = np.array(
        sorted(THRESHOLDS, key=lambda threshold: abs(threshold - DEFAULT_THRESHOLD))
    )
    texts = np.broadcast_to(texts, len(scores))
    thresholds = {}
    for language in sorted(set(languages) - {None}):
        mask = languages == language
        if (
            np.bincount(labels[mask], texts[mask], minlength=2).min()
            >= MIN_CALIBRATION_ROWS
        ):
            errors = ((scores[mask] >= candidates[:, None]) != labels[mask]) @ texts[
                mask
            ]
            thresholds[language] = float(candidates[errors.argmin()])
    return thresholds


def _labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return metadata for each distinct labelled text, with a representative ``id`` and the holdout flag ``aside``."""
    return (
        docs.selectExpr("id", "hash", "lang", "octet_length(text) AS bytes")
        .join(labels.filter("label IN (0, 1)").distinct(), "id")
        .groupBy("hash")
        .agg(*(F.max(name).alias(name) for name in ("id", "label", "lang", "bytes")))
        .withColumn(
            "aside", F.pmod("hash", F.lit(CALIBRATION_STRIDE)) == CALIBRATION_STRIDE - 1
        )
    )


def _partition_labelled_texts(
    docs: DataFrame, labelled: DataFrame, rows: int, parts: int
) -> DataFrame:
    """Add ``text`` and ``part`` to ``labelled``, whose row count is ``rows``, and repartition by ``part``.

    Texts are matched to labels with a union and a per-partition aggregation; a join would shuffle them again. Using
    more ranges than ``parts`` gives each ``part`` its own task, whereas hash partitioning would cause collisions.
    """
    candidates = apply_bloom_filter(
        docs.drop("lang").filter("id IS NOT NULL"), labelled, ["id", "hash"], rows
    )
    return (
        candidates.unionByName(labelled, allowMissingColumns=True)
        .withColumn("part", F.pmod(F.hash("hash"), F.lit(parts)))
        .repartitionByRange(2 * parts, "part")
        .groupBy("part", "hash", "id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("text", "label", "lang", "bytes", "aside")
            )
        )
        .filter("text IS NOT NULL AND label IS NOT NULL")
        .drop("id")
        .sortWithinPartitions("part", "hash")
    )


def _word_counts(
    texts: DataFrame, settings: Hyperparameters, share: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the highest-evidence word in each hash slot, with its toxic and total document frequencies."""

    @F.arrow_udf("slot bigint, evidence double")
    def score(
        words: pa.Array, toxic_counts: pa.Array, total_counts: pa.Array
    ) -> pa.Array:
        slots = (words.to_numpy().view(np.uint64) % settings.slots).view(np.int64)
        evidence = word_evidence(
            toxic_counts.to_numpy(), total_counts.to_numpy(), share
        )
        return pa.StructArray.from_arrays([slots, evidence], ["slot", "evidence"])

    exploded = texts.select(
        "label", F.explode(F.array_distinct(_word_hashes("text"))).alias("word")
    )
    counts = exploded.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("texts")
    )
    scored = counts.filter(counts.texts >= settings.min_documents).withColumn(
        "claim", score("word", "toxic", "texts")
    )
    top_word = F.expr(
        "max_by(struct(word, toxic, texts), struct(claim.evidence, texts, word))"
    )
    vocabulary = (
        scored.groupBy("claim.slot").agg(top_word.alias("best")).select("best.*")
    )
    words, toxic_counts, total_counts = map(np.asarray, vocabulary.toArrow().columns)
    return words.view(np.uint64), toxic_counts, total_counts


def _average_weight_updates(
    texts: DataFrame,
    network: Network,
    evidence: np.ndarray,
    progress: tuple[float, float],
    max_rows: int,
    max_bytes: int,
) -> np.ndarray:
    """Fit a copy of the network on each chunk and average the updates, weighted by training row count."""
    num_train_rows = texts.filter("NOT aside").count()

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_training_chunks(batches, network, max_rows, max_bytes):
            slots, labels, is_holdout = zip(*chunk)
            local_network = copy.deepcopy(network)
            local_network.fit(
                list(slots), np.array(labels), evidence, np.array(is_holdout), progress
            )
            delta = (
                (local_network.weights() - network.weights())
                * is_holdout.count(False)
                / num_train_rows
            )
            indices = np.flatnonzero(delta)
            yield pa.record_batch({"weight": indices, "change": delta[indices]})

    updates = texts.mapInArrow(fit_partition, "weight bigint, change double")
    # Sum as decimals so the result does not depend on task completion order.
    sums = updates.groupBy("weight").agg(
        F.sum(F.col("change").cast("decimal(18, 10)")).cast("double")
    )
    indices, delta = map(np.asarray, sums.toArrow().columns)
    return np.bincount(indices, delta, minlength=len(network.weights()))


def _iter_training_chunks(
    batches: Iterable[pa.RecordBatch], network: Network, max_rows: int, max_bytes: int
) -> Iterator[list[tuple]]:
    """Yield chunks of ``(slots, label, aside)`` tuples for each ``part``, splitting at the row and byte limits."""
    chunk, chunk_bytes, current_part = [], 0, None
    for batch in batches:
        rows = batch.select(["part", "bytes", "label", "aside"]).to_pylist()
        for row, words in zip(rows, _hashed_words(batch["text"])):
            if chunk and (
                row["part"] != current_part
                or len(chunk) >= max_rows
                or chunk_bytes + row["bytes"] > max_bytes
            ):
                yield chunk
                chunk, chunk_bytes = [], 0
            chunk.append((network.slots(words), row["label"], row["aside"]))
            chunk_bytes = chunk_bytes + row["bytes"]
            current_part = row["part"]
    if chunk:
        yield chunk


def _score_counts(
    texts: DataFrame, network: Network, evidence: np.ndarray
) -> Iterator[np.ndarray]:
    """Count texts by score bin, label and language; rounding scores down to ``THRESHOLDS`` preserves predictions."""
    bin_edges = np.append(0, THRESHOLDS)

    @F.arrow_udf("double")
    def score_and_bin(texts: pa.Array, labels: pa.Array) -> pa.Array:
        labelled = zip(_hashed_words(texts), labels.to_pylist())
        scores = [
            network.score_as_unseen(network.slots(words), label, evidence)
            for words, label in labelled
        ]
        return pa.array(bin_edges[np.searchsorted(THRESHOLDS, scores, "right")])

    scored = texts.select(
        score_and_bin("text", "label").alias("score"), "label", "lang"
    )
    return map(
        np.asarray, scored.groupBy("score", "label", "lang").count().toArrow().columns
    )


def _word_hashes(text: str) -> Column:
    @F.arrow_udf("array<bigint>")
    def hash_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [words.view(np.int64) for words in _hashed_words(texts)],
            pa.list_(pa.int64()),
        )

    return hash_words(text)


def _hashed_words(texts: pa.Array) -> Iterator[np.ndarray]:
    for rows in text_slices(texts):
        words = Words.plain(texts[rows])
        yield from np.split(words.hashes, words.offsets[1:-1])
