"""Streaming ingestion jobs: raw append, routing by lateness, and deduplication."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.files import make_folder
from newstide.functions.stamps import (
    delivery_date,
    seconds_between,
    parse_timestamp,
    timestamp_literal,
)
from newstide.plans.quality import count_daily_deliveries
from newstide.scratch import create_scratch_folder
from newstide.sinks.partitions import (
    repartition_for_write,
    overwrite_partitions,
    read_partitions,
)
from newstide.sources.schemas import FEEDS, MENTIONS
from newstide.sources.tables import read_feeds, read_mentions, table_path
from newstide.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    build_append_writer,
    read_feed_stream,
    run,
)

ALLOWED_DELAY = timedelta(hours=1)
ON_TIME_TABLE = "on_time_mentions"
SET_ASIDE_TABLE = "set_aside_mentions"

# Each batch writes to its own partitions and overwrites them on retry, which makes the write idempotent.
DISTINCT_MENTIONS_SCHEMA = f"{MENTIONS.schema}, batch_date date, added_in bigint"


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append each incoming row of the three feeds to its table exactly once, and count rows and slices per day."""
    output = output or create_scratch_folder(spark, "ingest")
    writers = {
        f"ingest_{feed.name}": build_append_writer(
            read_feed_stream(spark, data_dir, feed, schedule),
            table_path(output, feed.table),
        )
        for feed in FEEDS
    }
    run(spark, writers, output, schedule)
    return count_daily_deliveries(read_feeds(spark, output))


def with_event_time(
    mentions: DataFrame, allowed_delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Add ``event_time`` and a quarantine ``reason``: ``invalid_time``, ``late``, or null.

    Lateness is measured against the mention's own delivery time rather than a watermark, so the result doesn't
    depend on arrival order.
    """
    is_late = F.col("batch_ts") - F.col("event_time") > F.lit(allowed_delay)
    reason = F.when(F.isnull("event_time"), "invalid_time").when(is_late, "late")
    return mentions.withColumn(
        "event_time", parse_timestamp("mentiontimedate")
    ).withColumn("reason", reason)


def summarize_lateness(classified: DataFrame) -> DataFrame:
    """Count on-time, late and invalid rows from :func:`with_event_time` per delivery date, with the maximum delay."""
    return classified.groupBy(delivery_date()).agg(
        F.count_if(F.isnull("reason")).alias("on_time_rows"),
        F.count_if(F.col("reason") == "late").alias("late_rows"),
        F.count_if(F.col("reason") == "invalid_time").alias("invalid_rows"),
        F.max(seconds_between(F.col("event_time"), F.col("batch_ts"))).alias(
            "max_delay_seconds"
        ),
    )


def stream_late_mentions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Write on-time mentions to one table, quarantine late or invalid ones in another, and count both per day."""
    output = output or create_scratch_folder(spark, "punctuality")
    classified = with_event_time(read_feed_stream(spark, data_dir, MENTIONS, schedule))
    streams_by_table = {
        ON_TIME_TABLE: classified.filter("reason IS NULL").drop("reason"),
        SET_ASIDE_TABLE: classified.filter("reason IS NOT NULL"),
    }
    run(
        spark,
        {
            table: build_append_writer(df, table_path(output, table))
            for table, df in streams_by_table.items()
        },
        output,
        schedule,
    )
    on_time, quarantined = (
        spark.read.schema(classified.schema).parquet(table_path(output, table))
        for table in streams_by_table
    )
    return summarize_lateness(
        on_time.drop("batch_date").unionByName(quarantined.drop("batch_date"))
    )


def stream_replay_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate mentions, no matter how late a file is replayed.

    Duplicates share a ``batch_ts``, so a batch is compared only with stored rows in its delivery time range.
    Deduplicating against the target table needs no watermark and avoids unbounded streaming state.
    """
    output = output or create_scratch_folder(spark, "distinct")
    path = table_path(output, MENTIONS.table)
    make_folder(spark, path)

    def write_new_mentions(batch: DataFrame, batch_id: int) -> None:
        dates, min_ts, max_ts = batch.agg(
            F.collect_set(delivery_date()), F.min("batch_ts"), F.max("batch_ts")
        ).first()
        if not dates:
            return
        stored = read_partitions(
            spark, path, DISTINCT_MENTIONS_SCHEMA, "batch_date", dates
        )
        in_delivery_range = F.col("batch_ts").between(
            timestamp_literal(min_ts), timestamp_literal(max_ts)
        )
        existing_mentions = stored.filter(
            in_delivery_range & (F.col("added_in") < batch_id)
        )
        new_mentions = batch.distinct().subtract(
            existing_mentions.select(*MENTIONS.columns)
        )
        with_partition_cols = new_mentions.select(
            "*", delivery_date(), F.lit(batch_id).alias("added_in")
        )
        overwrite_partitions(
            repartition_for_write(with_partition_cols, "batch_date"),
            path,
            "batch_date",
            "added_in",
        )

    writer = read_feed_stream(
        spark, data_dir, MENTIONS, schedule
    ).writeStream.foreachBatch(write_new_mentions)
    run(spark, {"distinct_mentions": writer}, output, schedule)
    return read_mentions(spark, output)
