"""Storage and retention of raw feeds as Parquet tables partitioned by batch timestamp."""

import logging
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.files import CreatedPaths, list_folder, exists, make_folder, write_text
from newstide.functions.stamps import timestamp_literal
from newstide.session import map_concurrently
from newstide.sinks.partitions import (
    partition_folder_name,
    read_partitions,
    replace_partitions,
)
from newstide.sources.layouts import BY_SLICE, PartitionLayout
from newstide.sources.schemas import FEEDS
from newstide.sources.tables import CUTOFF_FOLDER, read_retention_cutoff, table_path

log = logging.getLogger(__name__)

# Lists the expired partition directories that are still on disk, one per line.
EXPIRED_ON_DISK_FILE = "_expired_on_disk.txt"


@dataclass
class RetentionResult:
    """Paths of the partitions that contained expired rows, grouped by retention outcome."""

    removed: list[str] = field(default_factory=list)
    trimmed: list[str] = field(default_factory=list)
    left_on_disk: list[str] = field(default_factory=list)
    left_untrimmed: list[str] = field(default_factory=list)


class FeedStore:
    """Store for the raw tables written by this run. Its ``root`` can be read like any other data directory."""

    def __init__(
        self, spark: SparkSession, root: str, layout: PartitionLayout = BY_SLICE
    ):
        self.spark = spark
        self.root = root
        self.layout = layout
        self.last_expiry = RetentionResult()
        self._own = CreatedPaths(spark)
        for feed in FEEDS:
            make_folder(spark, self._path(feed.table))

    def read(
        self,
        table: str,
        schema: str,
        batch_timestamps: Collection[datetime] | None = None,
    ) -> DataFrame:
        """Read a table, including expired rows. If ``batch_timestamps`` is given, read only their partitions."""
        path = self._path(table)
        partition_column = self.layout.column
        schema = f"{schema}, {partition_column} {self.layout.data_type}"
        if batch_timestamps is None and exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return read_partitions(
            self.spark,
            path,
            schema,
            partition_column,
            self._values(batch_timestamps or ()),
        )

    def with_folder(self, df: DataFrame) -> DataFrame:
        """Add the partition column if missing. An existing one is left as is to preserve the sort order."""
        if self.layout.column in df.columns:
            return df
        return df.withColumn(
            self.layout.column, self.layout.of_column(F.col("batch_ts"))
        )

    def replace(
        self, table: str, df: DataFrame, batch_timestamps: Collection[datetime] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, plus those for ``batch_timestamps`` even if they get no rows."""
        path = self._path(table)
        partition_values = self._values(batch_timestamps)
        other_partitions = self._folders(table) - {
            partition_folder_name(self.layout.column, value)
            for value in partition_values
        }
        replace_partitions(
            self.with_folder(df), path, self.layout.column, partition_values
        )
        self._note_new_folders(table, other_partitions)

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the partitioned table."""
        existing_partitions = self._folders(table)
        self.with_folder(df).write.mode("append").partitionBy(
            self.layout.column
        ).parquet(self._path(table))
        self._note_new_folders(table, existing_partitions)

    def cutoff(self) -> datetime | None:
        """Return the batch timestamp before which rows are expired, or ``None`` if no cutoff is recorded."""
        return read_retention_cutoff(self.spark, self.root)

    def expire(self, tables: Iterable[str], cutoff: datetime) -> RetentionResult:
        """Expire rows with a batch timestamp before ``cutoff``. The stored cutoff never decreases.

        The cutoff is recorded first, which immediately hides expired rows from all of the library's readers. The
        rows are then deleted from partitions created by this instance. Files written by other runs are never
        deleted: their partitions are reported, and listed in ``EXPIRED_ON_DISK_FILE`` for the storage owner to clean up.
        """
        cutoff = self._advance_cutoff(cutoff)
        result = self.last_expiry = RetentionResult()
        map_concurrently(
            self.spark, lambda table: self._free(table, cutoff, result), tables
        )
        log.info(
            "Expired rows before %s: removed %s, trimmed %s.",
            cutoff,
            result.removed,
            result.trimmed,
        )
        write_text(
            self.spark,
            f"{self.root}/{EXPIRED_ON_DISK_FILE}",
            "".join(map("{}\n".format, result.left_on_disk)),
        )
        if result.left_on_disk:
            log.warning(
                "Expired folders that another run wrote are left on disk: %s",
                result.left_on_disk,
            )
        return result

    def _advance_cutoff(self, cutoff: datetime) -> datetime:
        previous = self.cutoff()
        if previous is not None and previous >= cutoff:
            return previous
        write_text(self.spark, self._marker(cutoff))
        self._own.add(self._marker(cutoff))
        if previous is not None:
            self._own.remove(self._marker(previous))
        return cutoff

    def _free(self, table: str, cutoff: datetime, result: RetentionResult) -> None:
        cutoff_partition = partition_folder_name(
            self.layout.column, self.layout.of_instant(cutoff)
        )
        cutoff_splits_partition = self.layout.folder_start(cutoff) < cutoff
        for partition in sorted(self._folders(table)):
            partition_path = f"{self._path(table)}/{partition}"
            if partition > cutoff_partition or (
                partition == cutoff_partition and not cutoff_splits_partition
            ):
                break
            if partition < cutoff_partition:
                (
                    result.removed
                    if self._own.remove(partition_path)
                    else result.left_on_disk
                ).append(partition_path)
            else:
                self._trim(partition_path, cutoff, result)

    def _trim(
        self, partition_path: str, cutoff: datetime, result: RetentionResult
    ) -> None:
        """Drop expired rows from the cutoff partition, replacing it only after the retained rows are fully staged."""
        df = self.spark.read.parquet(partition_path)
        is_expired = F.col("batch_ts") < timestamp_literal(cutoff)
        if df.filter(is_expired).isEmpty():
            return
        if partition_path not in self._own:
            result.left_untrimmed.append(partition_path)
            return
        staging_path = (
            f"{partition_path.rpartition('/')[0]}/_trimmed-{uuid.uuid4().hex}"
        )
        self._own.add(staging_path)
        df.filter(~is_expired).write.parquet(staging_path)
        self._own.replace(partition_path, staging_path)
        result.trimmed.append(partition_path)

    def _marker(self, cutoff: datetime) -> str:
        return f"{self.root}/{CUTOFF_FOLDER}/{cutoff.isoformat().replace(':', '')}"

    def _path(self, table: str) -> str:
        return table_path(self.root, table)

    def _values(self, batch_timestamps: Collection[datetime]) -> set:
        return {self.layout.of_instant(batch_ts) for batch_ts in batch_timestamps}

    def _folders(self, table: str) -> set[str]:
        return {
            name
            for name in list_folder(self.spark, self._path(table))
            if name.startswith(f"{self.layout.column}=")
        }

    def _note_new_folders(self, table: str, existing_partitions: set[str]) -> None:
        for partition in self._folders(table) - existing_partitions:
            self._own.add(f"{self._path(table)}/{partition}")
