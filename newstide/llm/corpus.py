"""Helpers for reading corpus tables, building document keys and materializing intermediate results.

Ids may be duplicated or null. Rows with the same id and text are treated as one document and all receive the same
result. Documents are ordered by id, nulls last, with ties broken by a hash.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.operators.joins import join_summary
from newstide.scratch import Scratch, materialize
from newstide.session import default_settings
from newstide.sources.tables import table_path

DOC_KEY = ["id", "row"]
MAX_ID = 2**63 - 1

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def key_columns(source_id: Column, *content_cols: Column) -> list[Column]:
    """Return the non-null ``DOC_KEY`` columns that identify documents and define their sort order."""
    source_id = source_id.cast("bigint")
    return [
        F.coalesce(source_id, F.lit(MAX_ID)).alias("id"),
        F.xxhash64(source_id, *content_cols).alias("row"),
    ]


def sanitize_text(text: Column) -> Column:
    """Convert text to valid UTF-8 and replace nulls with an empty string."""
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def select_keyed_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``id, row, doc_id, text`` to avoid name collisions with columns added downstream."""
    doc_id = docs[id_col].cast("bigint")
    text = docs[text_col]
    return docs.select(
        *key_columns(doc_id, text),
        doc_id.alias("doc_id"),
        sanitize_text(text).alias("text")
    )


def filter_by_keys(
    docs: DataFrame,
    keys: DataFrame,
    how: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Semi- or anti-join ``docs`` to ``keys``, returning ``id, row`` and a ``doc`` struct of all input columns."""
    keyed_docs = docs.select(
        *key_columns(docs[id_col], docs[text_col]), F.struct("*").alias("doc")
    )
    return keyed_docs.join(materialize(keys.select(*DOC_KEY), "keys"), DOC_KEY, how)


@contextmanager
def stored_steps(spark: SparkSession, label: str) -> Iterator[Scratch]:
    """Yield scratch storage for intermediate tables, cleaning up shuffle files as soon as each table is written."""
    with default_settings(spark, SHUFFLE_CLEANUP_CONF), Scratch(
        spark, label
    ) as scratch:
        yield scratch


def min_per_component(
    nodes: DataFrame, roots: DataFrame, scratch: Scratch
) -> DataFrame:
    """Replace the ``first`` value of each ``node`` with the minimum across its connected component."""
    labeled = nodes.join(roots, "node", "left").withColumn(
        "leader", F.coalesce("leader", "node")
    )
    labeled = scratch.table(labeled)
    minima = labeled.groupBy("leader").agg(
        F.min("first").alias("first"), F.count("*").alias("nodes")
    )
    return join_summary(
        labeled.drop("first"), scratch.table(minima), "leader", "nodes"
    ).drop("leader", "nodes")
