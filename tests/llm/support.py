"""Helpers and small synthetic corpora for the tests."""

import random
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newstide.session import create_local_dataframe

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "chunk",
    "size",
    "digest",
    "spans",
    "score",
    "kept",
    "doc",
    "ids",
    "start",
    "shard",
    "set",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n \r",
    "one",
    "two words",
    "\x00",
    "é" * 7,
    "😀 日本語 x y",
    "<|endoftext|>",
]

# Fragments that exercise token boundaries; U+0558 is a letter only in recent versions of Unicode.
TEXT_FRAGMENTS = [
    *" '\n\t\xa0\x1c\x85\u3000\u0558aelrsv1.é😀",
    "    ",
    "'ll",
    "''''",
    "there",
    "<|",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


def generate_words(seed: int, num_words: int) -> list[str]:
    """Return random words; different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnoprstuéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Return a multi-partition ``doc_id, text`` DataFrame with extra columns that test for name collisions."""
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def read_sample_columns(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read columns of a sample table without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Return rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def packed_ids(tokenizer: Tokenizer, text: str | None) -> bytes:
    """Encode a whole text with the ``tokenizers`` library and pack the token ids as little-endian uint32."""
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def replace_random_words(words: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with new words at ``num_edits`` random positions."""
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def find_min_reachable_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component; ``edges`` are pairs of row indices."""
    components = list(range(len(ids)))
    for a, b in edges:
        if components[a] != components[b]:
            components = [
                components[a] if label == components[b] else label
                for label in components
            ]
    labelled_ids = [
        (label, id_) for label, id_ in zip(components, ids) if id_ is not None
    ]
    return list(map(dict(sorted(labelled_ids, reverse=True)).get, components))


def make_labelled_corpus() -> tuple[list[tuple], list[tuple]]:
    """Return documents and their labels; every fourth document contains placeholder insults and is labelled toxic."""
    rng = random.Random(0)
    vocabulary = generate_words(0, 500)
    rows = []
    for doc_id in range(300):
        words = rng.choices(vocabulary, k=rng.randint(20, 90)) + [
            "zork",
            "blerg",
            "snarf",
        ] * (doc_id % 4 == 0)
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    return rows, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
