"""Intermediate tables in the folder that all executors share, ``spark.checkpoint.dir``.

A written table cuts lineage and outlives lost executors. It also has a known size, from which Spark
decides whether to broadcast it or to shuffle.
"""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from newstide.files import CreatedPaths, make_folder
from newstide.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="newstide-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return _get_local_temp_folder().name
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named subdirectory of the shared directory and return its path."""
    scratch_dir = f"{get_shared_folder(spark)}/newstide-{label}-{uuid.uuid4().hex}"
    make_folder(spark, scratch_dir)
    return scratch_dir


def _write_and_read(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet, kept until application exit so that plans returned to callers can read it."""
    scratch_dir = create_scratch_folder(df.sparkSession, label)
    created_paths = CreatedPaths(df.sparkSession)
    created_paths.add(scratch_dir)
    created_paths.remove_at_exit()
    return _write_and_read(df, f"{scratch_dir}/rows")


class Scratch:
    """Context manager for intermediate tables that are deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = create_scratch_folder(spark, label)
        self._own = CreatedPaths(spark)
        self._own.add(self._folder)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._own.remove(self._folder)

    def table(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``df`` as a temporary Parquet table and read it back."""
        return _write_and_read(df, f"{self._folder}/{uuid.uuid4().hex}", partition_by)
