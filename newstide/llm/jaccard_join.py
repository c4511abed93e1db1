"""Near-duplicate detection by exact Jaccard similarity of word shingles. See ``set_join`` for the algorithm."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newstide.llm.arrays import list_array, lengths_to_offsets, split_batches
from newstide.llm.corpus import (
    DOC_KEY,
    min_per_component,
    select_keyed_text,
    stored_steps,
)
from newstide.llm.set_join import SetJoin
from newstide.llm.words import Words, shingle_sets
from newstide.operators.joins import join_summary
from newstide.scratch import materialize

SETS_SCHEMA = "id bigint, row bigint, doc_id bigint, size bigint, digest binary, elements array<bigint>"


def near_duplicate_documents(
    docs: DataFrame,
    width: int = 5,
    join: SetJoin = SetJoin(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, using ``join`` to match their shingles of ``width`` words.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``width`` words is a single
    shingle; a null or empty text has no shingles and matches nothing. Shingles are compared as 64-bit hashes, and
    texts are never truncated.

    Returns one row per input row, with only these columns: ``doc_id, n_shingles``, ``component_id`` (the smallest id
    in the component), ``kept`` (whether this is the component's first document), and ``id, row``. See ``corpus`` for
    the last two, and for how null ids and duplicate rows are handled. Empty input produces an empty result.
    """
    docs = select_keyed_text(docs, id_col, text_col)
    key = F.struct(*DOC_KEY, "doc_id")
    with stored_steps(docs.sparkSession, "jaccard") as scratch:
        exclusive_counts = scratch.table(
            _count_exclusive_shingles(docs, width, share=2 * float(1 - join.similarity))
        )
        doc_sets = scratch.table(
            _candidate_sets(docs.join(exclusive_counts, DOC_KEY, "left"), width, join)
        )
        distinct_sets = scratch.table(
            doc_sets.filter("digest IS NOT NULL")
            .groupBy("digest", "size")
            .agg(
                F.first("elements").alias("elements"),
                F.min(key).alias("first"),
                F.count("*").alias("rows"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        components = min_per_component(
            distinct_sets.drop("size", "elements"),
            join.leaders(distinct_sets, scratch),
            scratch,
        )
        doc_sets, components = materialize(
            doc_sets.drop("elements"), "documents"
        ), materialize(components, "classes")

    singletons = doc_sets.filter("digest IS NULL").withColumn("first", key)
    grouped = singletons.union(
        join_summary(doc_sets, components, "digest", "rows").select(singletons.columns)
    )
    output_cols = [
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    ]
    return grouped.select(
        "doc_id", *output_cols, (F.col("first") == key).alias("kept"), *DOC_KEY
    )


def _count_exclusive_shingles(docs: DataFrame, width: int, share: float) -> DataFrame:
    """Return ``id, row, own``, where ``own`` is a lower bound on the number of shingles exclusive to the document.

    Every document is scanned, but only a fixed fraction (``share``) of the hash space is sampled. That is enough to
    prove that most documents cannot match anything; the rest are joined on their full shingle sets.
    """
    hash_limit = min(round(share * 2**64) - 2**63, 2**63 - 1)

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sampled = [
                shingles[: np.searchsorted(shingles, hash_limit)]
                for shingles in _shingles(batch, width)
            ]
            yield batch.select(DOC_KEY).append_column(
                "shingles", _to_list_array(sampled)
            )

    return (
        docs.mapInArrow(
            sample_shingles, "id bigint, row bigint, shingles array<bigint>"
        )
        .select(*DOC_KEY, F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("documents"),
            *(F.min(name).alias(name) for name in DOC_KEY)
        )
        .filter("documents = 1")
        .groupBy(*DOC_KEY)
        .agg(F.count("*").alias("own"))
    )


def _candidate_sets(docs: DataFrame, width: int, join: SetJoin) -> DataFrame:
    """Return each row's shingle count (``size``), shingle set and the set's 128-bit ``digest``.

    Rows with too many exclusive shingles to reach the similarity threshold get an empty set and a null digest.
    """
    numerator, denominator = join.similarity.as_integer_ratio()

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = _shingles(batch, width)
            sizes = np.array([len(shingles) for shingles in sets])
            candidate_mask = (
                sizes - batch["own"].fill_null(0).to_numpy()
            ) * denominator >= sizes * numerator
            sets = [
                shingles if is_candidate else shingles[:0]
                for shingles, is_candidate in zip(sets, candidate_mask)
            ]
            digests = pa.array(
                [
                    xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                    for shingles in sets
                ],
                pa.binary(),
            )
            keys = {name: batch[name] for name in (*DOC_KEY, "doc_id")}
            yield pa.record_batch(
                {
                    **keys,
                    "size": sizes,
                    "digest": digests,
                    "elements": _to_list_array(sets),
                }
            )

    return docs.mapInArrow(build_sets, SETS_SCHEMA)


def _shingles(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    return shingle_sets(Words(pc.ascii_lower(batch["text"])), width)


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return list_array(
        np.concatenate(sets), lengths_to_offsets([len(shingles) for shingles in sets])
    )
