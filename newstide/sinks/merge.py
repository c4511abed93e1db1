"""Idempotent upserts into a partitioned Parquet table, with recovery from interrupted runs."""

import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from newstide.files import (
    CreatedPaths,
    list_folder,
    exists,
    make_folder,
    read_text,
    write_text,
)
from newstide.operators.grouping import collect_distinct_values
from newstide.scratch import Scratch
from newstide.sinks.partitions import (
    repartition_for_write,
    read_partitions,
    replace_partitions,
)

PARTITION_COLUMN = "part"

# Takes the existing rows of the affected partitions and the updates; returns the new contents of those partitions.
MergeStrategy = Callable[[DataFrame, DataFrame], DataFrame]


class UnfinishedMergeError(RuntimeError):
    """A previous merge was interrupted and must be retried first."""


def upsert_by(keys: Sequence[str]) -> MergeStrategy:
    """Return a merge strategy in which updates replace all existing rows with the same non-null ``keys``."""
    return lambda existing_df, updates_df: existing_df.join(
        updates_df, list(keys), "left_anti"
    ).unionByName(updates_df)


def accumulate_by(
    keys: Sequence[str], counts: Sequence[str], sketches: Sequence[str] = ()
) -> MergeStrategy:
    """Return a merge strategy that sums ``counts`` and unions HyperLogLog ``sketches`` per key."""

    def aggregate(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in counts]
        unions = [F.hll_union_agg(name).alias(name) for name in sketches]
        return existing_df.unionByName(updates_df).groupBy(*keys).agg(*sums, *unions)

    return aggregate


def month_of(day: str) -> Column:
    """Convert a YYYYMMDD date key to YYYYMM, the partition key for tables with few rows per day."""
    return F.expr(f"`{day}` div 100")


class MergedTable:
    """A single-writer table, stored in its own folder and updated by merging named changes.

    ``partition`` is a non-null integer derived from a row's key; only affected partitions are read and
    rewritten. Their new contents are staged before the table is modified, so a retry never has to read a partially
    overwritten partition. In the ``_merges`` subfolder, ``latest`` names the change that last modified the table
    and ``done`` holds a commit marker for each completed change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: Column,
    ):
        self._spark = spark
        self._path = path
        self._latest = f"{path}/_merges/latest"
        self._done = f"{path}/_merges/done"
        data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._schema = StructType(
            [*data_schema, StructField(PARTITION_COLUMN, LongType())]
        )
        self._partition = partition.cast("bigint")
        self._own = CreatedPaths(spark)
        make_folder(spark, path)

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the table, or only the partitions that the rows of ``like`` belong to."""
        if like is None:
            return (
                self._spark.read.schema(self._schema)
                .parquet(self._path)
                .drop(PARTITION_COLUMN)
            )
        return self._stored_in(collect_distinct_values(like, self._partition))

    def has_merged(self) -> bool:
        """Return whether any change has been committed."""
        return exists(self._spark, self._done)

    def merged(self) -> set[str]:
        """Return the names of the committed changes."""
        return list_folder(self._spark, self._done)

    def unfinished(self) -> str | None:
        """Return the name of the interrupted change, if any."""
        latest = (
            read_text(self._spark, self._latest)
            if exists(self._spark, self._latest)
            else None
        )
        return (
            latest
            if latest and not exists(self._spark, f"{self._done}/{latest}")
            else None
        )

    def arranged(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Add ``PARTITION_COLUMN`` and repartition for writing, co-locating rows with equal ``keys`` in one task.

        A merge strategy may call this first and keep the column. Its output is then written without another shuffle.
        """
        if PARTITION_COLUMN in rows.columns:
            return rows
        return repartition_for_write(
            rows.withColumn(PARTITION_COLUMN, self._partition),
            PARTITION_COLUMN,
            split_by=keys,
        )

    def merge(
        self, change: str, updates_df: DataFrame, strategy: MergeStrategy
    ) -> bool:
        """Merge ``updates_df`` under the name ``change`` and return whether the updates had to be computed.

        Returns False if the change is already committed, or if an interrupted run has already staged the result.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", change):
            raise ValueError(
                f"The name of a change must be usable as a file name: {change!r}"
            )
        if exists(self._spark, f"{self._done}/{change}"):
            return False
        pending_change = self.unfinished()
        if pending_change not in (None, change):
            raise UnfinishedMergeError(
                f"Merge {pending_change} into {self._path} again first."
            )

        staging_path = f"{self._path}/_merges/staged/{change}"
        resumed = pending_change is not None and exists(self._spark, staging_path)
        if resumed:
            self._copy_into_table(staging_path)
        elif pending_change is None and self.has_merged():
            if self._stage(updates_df, strategy, staging_path):
                write_text(self._spark, self._latest, change)
                self._copy_into_table(staging_path)
        else:
            # There is no committed data to lose yet, so the first change skips staging.
            write_text(self._spark, self._latest, change)
            replace_partitions(
                self.arranged(strategy(self._stored_in([]), updates_df)),
                self._path,
                PARTITION_COLUMN,
            )
        write_text(self._spark, f"{self._done}/{change}")
        self._own.remove(staging_path)
        return not resumed

    def _stage(
        self, updates_df: DataFrame, strategy: MergeStrategy, staging_path: str
    ) -> bool:
        """Stage the new contents of the partitions affected by ``updates_df``; return False if there are none."""
        with Scratch(self._spark, "changes") as scratch:
            updates_df = scratch.table(updates_df)
            partitions = collect_distinct_values(updates_df, self._partition)
            if not partitions:
                return False
            if not exists(self._spark, staging_path):
                self._own.add(staging_path)
            self.arranged(strategy(self._stored_in(partitions), updates_df)).write.mode(
                "overwrite"
            ).parquet(staging_path)
        write_text(
            self._spark, f"{staging_path}/_touched", " ".join(map(str, partitions))
        )
        return True

    def _copy_into_table(self, staging_path: str) -> None:
        partitions = read_text(self._spark, f"{staging_path}/_touched").split()
        replace_partitions(
            self._spark.read.schema(self._schema).parquet(staging_path),
            self._path,
            PARTITION_COLUMN,
            partitions,
        )

    def _stored_in(self, partitions: Collection[int]) -> DataFrame:
        return read_partitions(
            self._spark, self._path, self._schema, PARTITION_COLUMN, partitions
        ).drop(PARTITION_COLUMN)
