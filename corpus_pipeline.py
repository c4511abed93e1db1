"""Corpus preprocessing: filter toxic text, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes a Spark session, the output of the previous stage, and the data directory containing ``labels`` and
``benchmark``. All stages except the last preserve the input columns. Null and empty texts pass through every
stage, null ids are kept, long texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.llm import bpe, toxicity
from newstide.llm.bpe_model import load_model
from newstide.llm.corpus import DOC_KEY, filter_by_keys, read_table
from newstide.llm.decontamination import find_contamination
from newstide.llm.jaccard_join import near_duplicate_documents
from newstide.llm.queries import HOLDOUT_PREDICATE
from newstide.llm.secrets import redact_secrets
from newstide.scratch import materialize
from newstide.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the non-holdout labels and drop the documents it flags."""
    model = toxicity.train(
        docs, read_table(spark, sf_dir, "labels").filter(~F.expr(HOLDOUT_PREDICATE))
    )
    return docs.filter(model.score(docs["text"]) < model.threshold(docs["lang"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles)."""
    canonical_docs = near_duplicate_documents(docs).filter("kept")
    return (
        filter_by_keys(docs, canonical_docs, "left_semi")
        .dropDuplicates(DOC_KEY)
        .select("doc.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that overlaps a benchmark item."""
    return filter_by_keys(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")),
        "left_anti",
    ).select("doc.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Rows without secrets pass through unchanged."""
    redacted = redact_secrets(docs.select(F.struct("*").alias("doc"), "text"))
    doc, text = redacted["doc"], redacted["text"]
    n_chars = F.when(text != doc["text"], F.length(text)).otherwise(doc["n_chars"])
    return redacted.select(
        doc.withField("text", text).withField("n_chars", n_chars).alias("doc")
    ).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, the packed ``ids``, ``n_tokens`` and the decoded ``text``."""
    return bpe.round_trip(docs, load_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="data folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded documents"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input).write.parquet(args.output)
