"""Incremental streaming counts whose update cost depends on batch size, not on table size or data lateness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from newstide.files import CreatedPaths, exists
from newstide.sinks.merge import MergedTable, accumulate_by
from newstide.sinks.partitions import partition_folder_name, read_partitions

# One day of 15-minute slices.
COMPACTION_INTERVAL_BATCHES = 96


class RunningCounts:
    """A table whose last column is a count and whose other columns form the key.

    Each batch writes its partial counts to a separate folder under ``recent``. Every ``fold_batches`` batches, these
    are compacted into ``totals``, which bounds the number of partial counts a reader has to aggregate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column,
        fold_batches: int = COMPACTION_INTERVAL_BATCHES,
    ):
        *keys, count_column = StructType.fromDDL(schema).names
        self._spark = spark
        self._schema = schema
        self._add_up = accumulate_by(keys, [count_column])
        self._totals = MergedTable(spark, f"{path}/totals", schema, partition)
        self._recent = f"{path}/recent"
        self._fold_batches = fold_batches
        self._own = CreatedPaths(spark)

    def add(self, batch_id: int, counts_df: DataFrame) -> None:
        """Add the counts of the next micro-batch. A batch replayed after a restart is counted only once."""
        uncompacted_ids = self._unfolded()
        if batch_id < uncompacted_ids.start:
            return
        if not exists(self._spark, self._folder(batch_id)):
            self._own.add(self._folder(batch_id))
        counts_df.write.mode("overwrite").parquet(self._folder(batch_id))
        if batch_id == uncompacted_ids[-1]:
            self._totals.merge(
                str(batch_id), self._read_batches(uncompacted_ids), self._add_up
            )
            for compacted_id in uncompacted_ids:
                self._own.remove(self._folder(compacted_id))

    def parts(self) -> DataFrame:
        """Read the stored counts without aggregating them; a key may have multiple rows."""
        return self._totals.read().unionByName(self._read_batches(self._unfolded()))

    def read(self) -> DataFrame:
        """Read the aggregated counts, one row per key."""
        return self._add_up(self._totals.read(), self._read_batches(self._unfolded()))

    def _unfolded(self) -> range:
        first_batch_id = max(map(int, self._totals.merged()), default=-1) + 1
        return range(first_batch_id, first_batch_id + self._fold_batches)

    def _read_batches(self, batch_ids: range) -> DataFrame:
        schema = f"{self._schema}, batch int"
        return read_partitions(
            self._spark, self._recent, schema, "batch", batch_ids
        ).drop("batch")

    def _folder(self, batch_id: int) -> str:
        return f"{self._recent}/{partition_folder_name('batch', batch_id)}"
