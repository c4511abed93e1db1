"""Streaming mention counts that include late data.

Without a watermark, state per event and hour would grow without bound. These queries are stateless: each batch is
aggregated independently and merged into the result table.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.functions.codes import event_bucket
from newstide.functions.stamps import (
    to_date_key,
    timestamp_to_date_key,
    timestamp_literal,
)
from newstide.operators.grouping import collect_distinct_values
from newstide.plans.coverage import (
    build_diversity_sketches,
    estimate_diversity,
    get_event_countries,
)
from newstide.plans.escalation import count_hourly_mentions, count_sliding_24h_mentions
from newstide.scratch import Scratch, create_scratch_folder
from newstide.sinks.merge import MergedTable, accumulate_by, month_of
from newstide.sinks.partitions import repartition_for_write
from newstide.sinks.running_counts import RunningCounts
from newstide.sources.schemas import MENTIONS
from newstide.sources.tables import read_events
from newstide.streaming.event_time import ONE_DAY
from newstide.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    read_feed_stream,
    build_merge_writer,
    run,
)

HOURLY_SCHEMA = "globaleventid bigint, hora timestamp_ntz, menciones_hora bigint"
WINDOWS_VIEW = "sliding_24h"


def open_hourly_table(spark: SparkSession, output: str) -> RunningCounts:
    """Open the hourly counts table under ``output``. Any session can read it while the stream runs."""
    return RunningCounts(
        spark, f"{output}/hourly_mentions", HOURLY_SCHEMA, to_date_key(F.col("hora"))
    )


def read_sliding_windows(
    spark: SparkSession, output: str, since: datetime | None = None
) -> DataFrame:
    """Return 24-hour windows over :func:`open_hourly_table`; ``since`` keeps those ending after it and prunes older days."""
    hourly_counts = open_hourly_table(spark, output).parts()
    if since is None:
        return count_sliding_24h_mentions(hourly_counts)
    recent_counts = hourly_counts.filter(
        F.col("hora") > timestamp_literal(since - ONE_DAY)
    )
    return count_sliding_24h_mentions(recent_counts).filter(
        F.col("window_end") > timestamp_literal(since)
    )


def stream_hourly_mentions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    after_batch: Callable[[], object] = lambda: None,
) -> DataFrame:
    """Maintain mention counts per event and clock hour."""
    output = output or create_scratch_folder(spark, "hourly")
    table = open_hourly_table(spark, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(batch_id, count_hourly_mentions(batch))
        after_batch()

    mentions = read_feed_stream(spark, data_dir, MENTIONS, schedule).select(
        "globaleventid", "mentiontimedate"
    )
    run(
        spark,
        {"hourly_mentions": mentions.writeStream.foreachBatch(process_batch)},
        output,
        schedule,
    )
    return table.read()


def stream_sliding_24h(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Count each event's mentions in 24-hour windows that slide by one hour.

    The windows are derived from hourly counts, so a mention is shuffled and stored once instead of 24 times.
    They are exposed in the temporary view ``sliding_24h``, which is created at startup and refreshed after each batch.
    """
    output = output or create_scratch_folder(spark, "hourly")

    def refresh_view() -> None:
        read_sliding_windows(spark, output).createOrReplaceTempView(WINDOWS_VIEW)

    refresh_view()
    stream_hourly_mentions(spark, data_dir, output, schedule, refresh_view)
    return read_sliding_windows(spark, output)


def stream_source_diversity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain approximate distinct counts of outlets and events per day and country.

    The event-to-country lookup is written at startup, partitioned by bucket, so each batch joins only the buckets it needs.
    """
    output = output or create_scratch_folder(spark, "diversity")
    schema = (
        "fecha int, pais string, total_menciones bigint, outlets binary, events binary"
    )
    table = MergedTable(spark, f"{output}/daily_diversity", schema, month_of("fecha"))
    with Scratch(spark, "countries") as scratch:
        bucketed = get_event_countries(read_events(spark, data_dir)).withColumn(
            "bucket", event_bucket()
        )
        country_lookup = scratch.table(
            repartition_for_write(bucketed, "bucket"), partition_by="bucket"
        )

        def build_batch_sketches(batch: DataFrame) -> DataFrame:
            pruned_lookup = country_lookup.filter(
                F.col("bucket").isin(collect_distinct_values(batch, event_bucket()))
            )
            return build_diversity_sketches(
                batch.withColumn("fecha", timestamp_to_date_key("mentiontimedate")),
                pruned_lookup,
                "fecha",
            )

        merge_strategy = accumulate_by(
            ["fecha", "pais"], ["total_menciones"], ["outlets", "events"]
        )
        required_cols = ("globaleventid", "mentiontimedate", "mentionsourcename")
        writer = build_merge_writer(
            read_feed_stream(spark, data_dir, MENTIONS, schedule).select(
                *required_cols
            ),
            table,
            merge_strategy,
            build_batch_sketches,
        )
        run(spark, {"daily_diversity": writer}, output, schedule)
    return estimate_diversity(table.read(), "fecha")
