"""Shard files written by tasks in key order and committed through a manifest.

Each task writes to a temporary file and renames it on completion. File names and contents depend only on the input,
so task retries are idempotent. Spark commits the manifest once every task has succeeded, and readers open only the
files it lists. Tasks access the folder through ``pyarrow.fs``, on a mounted filesystem, HDFS, S3 or GCS.
"""

import json
import uuid
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.files import qualified_uri
from newstide.llm.corpus import DOC_KEY

# Approximate number of keys sampled per shard to choose range bounds, and the cap on the total sample size.
SAMPLES_PER_SHARD = 64
MAX_SAMPLES = 4_000_000

# Per-row overhead added to the content size when sizing shards.
ROW_BYTES = 64

# Hadoop URI schemes that have a different name in Arrow.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def range_partition_and_sort(
    df: DataFrame, sizes: DataFrame, shard_bytes: int, *sort_cols: str, min_shards: int
) -> DataFrame:
    """Sort ``df`` by ``id, row``, then ``sort_cols``, into one partition per ``shard`` of about ``shard_bytes``.

    ``sizes`` is a materialized table with columns ``id, row, bytes``. Small inputs still get ``min_shards`` shards.
    Unlike ``repartitionByRange``, the bounds are weighted by row size and independent of the input partitioning.
    """
    weight = F.col("bytes") + ROW_BYTES
    total_bytes = sizes.agg(F.sum(weight)).first()[0] or 0
    n_shards = max(-(-total_bytes // shard_bytes), min_shards)
    sample_interval = (
        total_bytes // max(min(n_shards * SAMPLES_PER_SHARD, MAX_SAMPLES), n_shards) + 1
    )
    sample = (
        sizes.filter(F.pmod("row", F.lit(sample_interval)) < weight)
        .select(*DOC_KEY)
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in DOC_KEY])
    split_keys = (
        sample.take(np.arange(1, n_shards) * len(sample) // n_shards)
        if len(sample)
        else sample
    )
    bounds = F.from_json(
        F.lit(json.dumps(split_keys.to_pylist())),
        "array<struct<id:bigint, row:bigint>>",
    )
    shard = F.aggregate(
        F.lit([1 << bit for bit in reversed(range(n_shards.bit_length()))]),
        F.lit(0),
        lambda low, step: F.when(
            F.get(bounds, low + step - 1) <= F.struct(*DOC_KEY), low + step
        ).otherwise(low),
    )
    return (
        df.withColumn("shard", shard)
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions(*DOC_KEY, *sort_cols)
    )


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the URI that tasks use to access ``folder``."""
    return arrow_uri(qualified_uri(spark, folder))


def arrow_uri(hadoop_uri: str) -> str:
    """Convert a fully qualified Hadoop path to a ``pyarrow.fs`` URI."""
    scheme, _, path = hadoop_uri.partition(":")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe=':/@')}"


def commit_manifest(entries: DataFrame, folder: str) -> DataFrame:
    """Run the write tasks and save their ``entries`` as the manifest. Fails if a manifest already exists."""
    entries.write.parquet(f"{folder}/manifest")
    return read_manifest(entries.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a completed write to ``folder``."""
    return spark.read.parquet(f"{folder}/manifest")


def open_file(uri: str, name: str) -> pa.NativeFile:
    """Open a file in the folder at ``uri`` for random-access reads."""
    filesystem, folder = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(f"{folder}/{name}")


class NewFile:
    """Context manager that writes to a temporary file and renames it to ``name`` only on success."""

    def __init__(self, uri: str, name: str):
        self._system, folder = fs.FileSystem.from_uri(uri)
        self._system.create_dir(folder)
        self._final = f"{folder}/{name}"
        self._temporary = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
        self._stream = self._system.open_output_stream(
            self._temporary, compression=None, buffer_size=1 << 20
        )
        self.name = name
        self.size = 0

    def __enter__(self) -> "NewFile":
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._stream.close()
        if exc_type:
            self._system.delete_file(self._temporary)
        else:
            self._system.move(self._temporary, self._final)

    def write(self, data: bytes) -> None:
        """Append ``data``."""
        self.size += self._stream.write(data)
