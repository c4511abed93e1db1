"""Queries that run each operator on its table in a data folder, summarizing large outputs as counts and digests."""

from collections.abc import Callable
from fractions import Fraction
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.llm import bpe, toxicity
from newstide.llm.bpe_model import load_model
from newstide.llm.corpus import read_table
from newstide.llm.decontamination import contamination_report, find_contamination
from newstide.llm.embedding_dedup import near_duplicate_vectors
from newstide.llm.jaccard_join import near_duplicate_documents
from newstide.llm.secrets import RULES, Scanner, scan_secrets
from newstide.llm.set_join import SetJoin
from newstide.llm.substring_dedup import remove_repeated_words
from newstide.llm.suffix_dedup import remove_repeated_bytes
from newstide.llm.token_shards import read_token_shards, write_token_shards
from newstide.llm.warc import read_warc, write_warc
from newstide.scratch import create_scratch_folder

# Selects the third of the documents whose labels are held out from training.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 3 <=> 1"


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    decoded = bpe.round_trip(
        read_table(spark, sf_dir, "documents"), load_model()
    ).withColumnRenamed("text", "decoded")
    return decoded.select("doc_id", "n_tokens", _sha256("ids"), _sha256("decoded"))


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate matches and component within its label, at cosine similarity >= 0.93."""
    return near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), min_cosine=0.93
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document toxicity and apply the default (``predicted``) and per-language (``rejected``) thresholds."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.train(
        docs, read_table(spark, sf_dir, "labels").filter(~F.expr(HOLDOUT_PREDICATE))
    )
    predicted = (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
    return toxicity.score_documents(docs, model).select(
        "doc_id",
        F.expr(HOLDOUT_PREDICATE).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and summarize the result per document."""
    return remove_repeated_bytes(
        read_table(spark, sf_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        _sha256("kept"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether and where each document shares 13 words with a benchmark item, allowing two substitutions."""
    docs = read_table(spark, sf_dir, "documents")
    return contamination_report(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using 4-word shingles and Jaccard similarity >= 0.85."""
    components = near_duplicate_documents(
        read_table(spark, sf_dir, "documents"), 4, SetJoin(Fraction(85, 100))
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a digest of the rule matches, and all spans as ``kind:start:end``.

    A rule's span covers its whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(secrets, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    return scan_secrets(
        read_table(spark, sf_dir, "documents"), Scanner(whole_matches=True)
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(rule.kind)).cast("bigint").alias(f"n_{rule.kind}")
            for rule in RULES
        ),
        F.sha2(format_spans(filter_by_kind(*(rule.kind for rule in RULES))), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_shards_round_trip(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards, then read back each document's offset, token count and checksum."""
    folder = output_dir or create_scratch_folder(spark, "tokens")
    write_token_shards(
        read_table(spark, sf_dir, "documents"), folder, load_model(), end_id=0
    )
    return read_token_shards(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 20-word sequences that occur earlier in the corpus and summarize the result per document."""
    deduplicated = remove_repeated_words(
        read_table(spark, sf_dir, "documents"), min_words=20
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", _sha256("kept"))


def warc_round_trip(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files, then read back each record's payload metadata."""
    folder = output_dir or create_scratch_folder(spark, "warc")
    write_warc(read_table(spark, sf_dir, "pages"), folder, min_revisit_bytes=100)
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def load_reference_sql(query: Callable) -> str:
    """Load a query's DuckDB reference SQL from ``sql/``. The SQL assumes tables with unique ids."""
    return (resources.files(__package__) / "sql" / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )


def _sha256(column: str) -> Column:
    return F.sha2(column, 256).alias(f"{column}_sha256")
