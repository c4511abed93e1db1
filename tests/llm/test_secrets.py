"""Test the secret scanner against a pure-Python reference. All keys, tokens and passwords here are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

from newstide.llm import queries
from newstide.llm.secrets import (
    ALLOWLIST_PATTERNS,
    CHARACTER_CLASSES,
    Scanner,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    generate_words,
    read_sample_columns,
)

BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
SAMPLE_SECRET = "q8Zr3LmX0vB7nTk2YwHd5JcF9sGp4AeU"


def merge_spans(spans) -> list[tuple]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def entropy(window: str) -> float:
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def brute_force(
    text: str | None, classes=CHARACTER_CLASSES, whole_matches=False
) -> list[tuple]:
    text, findings = text or "", []
    for kind, pattern, group, min_length in BASE_RULES:
        matches = [
            match
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        findings += [
            (*match.span(0 if whole_matches else group), kind) for match in matches
        ]
    for char_class in classes:
        for run in re.finditer(f"[{re.escape(char_class.alphabet)}]+", text):
            windows = [
                (i, i + char_class.window)
                for i in range(run.start(), run.end() - char_class.window + 1)
            ]
            high_entropy_windows = [
                (start, end)
                for start, end in windows
                if entropy(text[start:end]) >= char_class.min_bits
            ]
            if high_entropy_windows and not any(
                re.search(pattern, run[0]) for pattern in ALLOWLIST_PATTERNS
            ):
                findings += [
                    (*merged_span, char_class.kind)
                    for merged_span in merge_spans(high_entropy_windows)
                ]
    return sorted(findings, key=lambda span: span[0])


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    fragments = ["token", "API_KEY", "ſecret", *"=:\"' \n😀é\ufeff"]
    fragments += ["AKIA", "ABCD1234", "0a1b2c3d4e5f", "abc", SAMPLE_SECRET, "A" * 30]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        "token=token: abcdefgh",
        "f" * 23,
        "f" * 24,
        "AKIA" + "B" * 15,
        "AKIA" + "B" * 16,
    ]
    texts += [
        "é passwd=hunter2 " * 3000,
        " ".join([*generate_words(0, 40_000), SAMPLE_SECRET]),
        "Word" * 20_000,
    ]
    texts += ["".join(rng.choices(string.ascii_letters + string.digits, k=20_000))]
    return [
        *enumerate([*EDGE_CASE_TEXTS, *texts]),
        (7000, SAMPLE_SECRET),
        (7000, SAMPLE_SECRET),
        (None, SAMPLE_SECRET),
    ]


def test_edge_cases_match_brute_force(spark):
    result_rows = scan_secrets(
        make_documents_df(spark, make_edge_case_rows()).withColumnRenamed(
            "row", "secrets"
        )
    ).collect()
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.secrets))) for row in result_rows
    ) == Counter(
        (doc_id, tuple(brute_force(text))) for doc_id, text in make_edge_case_rows()
    )


def test_redaction_replaces_only_detected_spans(spark):
    def redact_text(text: str | None) -> str | None:
        for start, end in reversed(merge_spans(span[:2] for span in brute_force(text))):
            text = f"{text[:start]}<SECRET>{text[end:]}"
        return text

    docs = make_documents_df(spark, make_edge_case_rows())
    result = redact_secrets(docs)
    assert result.columns == docs.columns
    assert to_multiset(result, "doc_id", "text") == Counter(
        (doc_id, redact_text(text)) for doc_id, text in make_edge_case_rows()
    )


def test_entropy_scan_detects_padded_key_and_skips_allowlisted_strings(spark):
    allowlisted = [
        "QuickBrownFoxJumpsOverTheLazyDog",
        string.ascii_letters + string.digits,
        f"{SAMPLE_SECRET}EXAMPLE",
    ]
    docs = make_documents_df(
        spark, enumerate([f"{'A' * 200}{SAMPLE_SECRET}{'A' * 200}", *allowlisted])
    )
    ((doc_id, (secret,)),) = (
        scan_secrets(docs)
        .where("size(secrets) > 0")
        .select("doc_id", "secrets")
        .collect()
    )
    assert (
        doc_id == 0
        and secret.kind == "entropy_base64"
        and 190 < secret.start <= 200
        and 232 <= secret.end < 242
    )
    assert (
        scan_secrets(docs, Scanner(allowed=())).where("size(secrets) > 0").count() == 4
    )


def test_empty_table(spark):
    assert (
        scan_secrets(make_documents_df(spark, [])).isEmpty()
        and redact_secrets(make_documents_df(spark, [])).isEmpty()
    )


def test_query_reports_full_assignment_span_and_applies_min_length_to_value(
    spark, tmp_path
):
    texts = ["😀 Password = 'hunter2'", "password = short", f"token={'f' * 24}"]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (0, 1, 0, 0, "assign:2:21"),
        (1, 0, 0, 0, ""),
        (2, 1, 0, 1, "assign:0:30,hex:6:30"),
    ]
    assert to_multiset(queries.secret_scan(spark, str(tmp_path))) == Counter(
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected
    )


def test_query_matches_brute_force_on_sample_data_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    expected = Counter()
    for doc_id, text in read_sample_columns(sample_dir, "documents", "doc_id", "text"):
        base_spans, spans = brute_force(
            text, classes=(), whole_matches=True
        ), brute_force(text, whole_matches=True)
        counts = [
            sum(span[2] == kind for span in base_spans) for kind, *_ in BASE_RULES
        ]
        expected[
            doc_id,
            *counts,
            hashlib.sha256(format_spans(base_spans).encode()).hexdigest(),
            format_spans(spans),
        ] += 1
    result = queries.secret_scan(spark, sample_dir)
    assert to_multiset(result) == expected
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result._jdf.queryExecution().executedPlan().toString(),
    )
