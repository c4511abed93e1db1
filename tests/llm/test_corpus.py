"""Test the helpers shared by all operators."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from newstide.llm.corpus import stored_steps
from newstide.llm.shard_files import arrow_uri
from newstide.llm.words import Words


@given(st.lists(st.none() | st.text("ab\x00é \t\x1c", max_size=30), max_size=6))
def test_words_are_split_on_whitespace_and_hashed_by_content(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [(text or "").encode().split() for text in texts]
    actual = words.strings.to_pylist()
    assert [
        actual[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == expected
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )


@pytest.mark.parametrize(
    ("hadoop", "arrow"),
    [
        ("s3a://bucket/shards", "s3://bucket/shards"),
        ("hdfs://host:8020/shards", "hdfs://host:8020/shards"),
        ("file:/shared/100% of it", "file:/shared/100%25%20of%20it"),
    ],
)
def test_converts_hadoop_uri_to_arrow_uri(hadoop, arrow):
    assert arrow_uri(hadoop) == arrow


def test_materialized_step_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    with stored_steps(spark, "test") as scratch:
        scratch.table(spark.range(1000).repartition(3)).collect()
        assert list_shuffle_files() <= files_before
