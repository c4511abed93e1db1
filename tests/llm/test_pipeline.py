"""Test the pipeline stages on a corpus with injected cases. The insults, benchmark item and password are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from newstide.llm.secrets import redact_secrets
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    to_multiset,
    replace_random_words,
    make_labelled_corpus,
    packed_ids,
    generate_words,
)


def write_corpus(
    data_dir: Path, rows: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    document_rows = [
        (*row, "en" if row[1] else None, len(row[1] or ""), *CONFLICTING_COLUMNS)
        for row in rows
    ]
    extra_types = dict.fromkeys(CONFLICTING_COLUMNS, "string")
    tables = {
        "documents": (
            document_rows,
            {
                "doc_id": "int64",
                "text": "string",
                "lang": "string",
                "n_chars": "int64",
                **extra_types,
            },
        ),
        "labels": (labels, {"doc_id": "int64", "toxic": "int32"}),
        "benchmark": (items, {"item_id": "int64", "text": "string"}),
    }
    for name, (values, types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in values], pa.schema(types)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, library, tmp_path):
    rows, labels = make_labelled_corpus()
    original = generate_words(1, 20_000)
    question = " ".join(generate_words(2, 25))
    injected_docs = {
        1000: " ".join(original),
        1001: " ".join(original),
        1002: " ".join(replace_random_words(original, 100, 0)),
        1003: f"it was asked: {question}",
        1004: "my password = hunter22 is safe",
        1005: "you zork, blerg and snarf",
        1006: None,
        1007: "",
        None: "a text without an id",
    }
    rows += [*injected_docs.items(), rows[1]]
    data_dir = write_corpus(tmp_path, rows, labels, [(1, question)])
    dropped_ids_by_stage = [
        {1005, *range(0, 300, 4)},
        {1001, 1002},
        {1003},
        set(),
        set(),
    ]

    docs = input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining = dict(rows) | {1004: "my password = <SECRET> is safe"}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=True
    ):
        assert docs.dtypes == input_docs.dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        remaining = {
            doc_id: text
            for doc_id, text in remaining.items()
            if doc_id not in dropped_ids
        }
        assert {doc_id for (doc_id,) in to_multiset(docs, "doc_id")} == set(remaining)
    expected = {
        (doc_id, packed_ids(library, text), text or ""): 1
        for doc_id, text in remaining.items()
    }
    assert to_multiset(docs, "doc_id", "ids", "text") == expected


def test_redaction_updates_n_chars_only_for_changed_rows_and_scans_once(
    spark, tmp_path
):
    clean_rows = [(1, "miscounted", 3), (2, "uncounted", None), (3, None, 7)]
    docs = spark.createDataFrame(
        [*clean_rows, (4, "token=hunter22222", 17)],
        "doc_id long, text string, n_chars long",
    )

    def count_secret_scans(df) -> int:
        return df._jdf.queryExecution().optimizedPlan().toString().count("AKIA")

    redacted = corpus_pipeline.redact(spark, docs, str(tmp_path))
    assert to_multiset(redacted) == dict.fromkeys(
        [*clean_rows, (4, "token=<SECRET>", 14)], 1
    )
    assert count_secret_scans(redacted) == count_secret_scans(redact_secrets(docs)) > 0


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).isEmpty()
