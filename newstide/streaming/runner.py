"""Helpers for reading file streams and running streaming queries on a schedule.

A job stores its checkpoints and tables in one output directory, and resumes from those checkpoints when it is
restarted with the same directory.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from newstide.files import make_folder
from newstide.functions.stamps import delivery_date
from newstide.session import default_settings, is_local
from newstide.sinks.merge import MergeStrategy, MergedTable
from newstide.sources.schemas import Feed
from newstide.sources.tables import table_path

log = logging.getLogger(__name__)

# Defaults for queries whose state grows with input volume. User settings take precedence.
LARGE_STATE_CONFIG = {
    # Keep state on disk, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for progress metrics would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # State eviction and watermark-dependent output can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class Schedule:
    """Trigger interval and file source limits for a streaming job.

    Without an ``interval`` a job processes all available data and returns; with one it runs until it is stopped.
    Spark tracks the name of every file up to ``max_file_age`` older than the newest, and skips older ones.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    max_file_age: str = "36500d"


AVAILABLE_NOW = Schedule()
EVERY_SLICE = Schedule("15 minutes")


def read_file_stream(
    spark: SparkSession, path: str, file_format: str, schema: str, schedule: Schedule
) -> DataFrame:
    """Recursively read the files under ``path`` as a stream, in arrival order."""
    # By default Spark silently skips a file that is a week older than the newest, such as one from a backup.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=schedule.max_file_age
    )
    if schedule.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", schedule.files_per_batch)
    return reader.load(path, file_format)


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, schema: str, schedule: Schedule
) -> DataFrame:
    """Read a table's Parquet files as a stream."""
    return read_file_stream(
        spark, table_path(data_dir, table), "parquet", schema, schedule
    )


def read_feed_stream(
    spark: SparkSession, data_dir: str, feed: Feed, schedule: Schedule
) -> DataFrame:
    """Read a feed as a stream with its declared schema."""
    return read_table_stream(spark, data_dir, feed.table, feed.schema, schedule)


def build_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends each row exactly once to a Parquet table partitioned by delivery date."""
    make_folder(df.sparkSession, path)
    with_batch_date = df.select("*", delivery_date())
    return (
        with_batch_date.writeStream.format("parquet")
        .partitionBy("batch_date")
        .option("path", path)
    )


def build_merge_writer(
    df: DataFrame,
    table: MergedTable,
    merge_strategy: MergeStrategy,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataStreamWriter:
    """Build a writer that applies ``transform`` to each batch and merges the result into ``table`` exactly once.

    Column pruning in ``transform`` doesn't reach the source scan, so ``df`` should contain only the required columns.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.merge(f"batch-{batch_id}", transform(batch), merge_strategy):
            # A retried batch is already in the table, but must still be executed so that Spark commits its state.
            batch.write.format("noop").mode("append").save()

    return df.writeStream.outputMode("update").foreachBatch(merge_batch)


def run(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    output: str,
    schedule: Schedule,
    large_state: bool = False,
) -> None:
    """Run the named ``writers`` concurrently until all terminate. If one fails, the others are stopped."""
    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    queries: list[StreamingQuery] = []
    try:
        with default_settings(
            spark,
            _get_state_partition_config(spark)
            | (LARGE_STATE_CONFIG if large_state else {}),
        ):
            for name, writer in writers.items():
                checkpointed = writer.option(
                    "checkpointLocation", f"{output}/_checkpoints/{name}"
                )
                queries.append(checkpointed.trigger(**trigger).start())
        _await_queries(queries)
    finally:
        for query in queries:
            query.stop()


def _get_state_partition_config(spark: SparkSession) -> dict[str, str]:
    """Use the default parallelism in local mode: state is never coalesced, so 200 partitions mean 200 nearly empty stores."""
    return (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


def _await_queries(queries: list[StreamingQuery]) -> None:
    """Poll the queries round-robin so that any failure surfaces, and warn about rows dropped by a watermark."""
    last_reported_batch = {query.id: -1 for query in queries}
    running = list(queries)
    while running:
        query = running.pop(0)
        if not query.awaitTermination(5):
            running.append(query)
        for progress in query.recentProgress:
            num_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if num_dropped and progress.batchId > last_reported_batch[query.id]:
                last_reported_batch[query.id] = progress.batchId
                log.warning(
                    "Batch %d dropped %d rows: files came out of delivery order.",
                    progress.batchId,
                    num_dropped,
                )
