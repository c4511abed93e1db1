"""Continuous ingestion cycle: load downloads as they arrive, then expire slices older than an hour.

The zipped downloads of unexpired slices are retained alongside the raw tables, so a slice can be reloaded when it
receives a new or corrected file. The store's contents therefore depend only on which downloads have arrived, not on
arrival order, batch boundaries or batches replayed after a restart.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.files import exists
from newstide.jobs.analytics import RESULT_SPECS, publication_report, publish_results
from newstide.jobs.load import load_files, read_lineage
from newstide.jobs.retention import RAW_RETENTION
from newstide.scratch import Scratch, create_scratch_folder
from newstide.sinks.feed_store import FeedStore
from newstide.sinks.results import ResultSink
from newstide.sources.archives import validate_downloads, get_latest_files
from newstide.sources.schemas import DOWNLOADS_SCHEMA, FEEDS
from newstide.sources.staged import BINARY_FILE_SCHEMA, as_downloads
from newstide.sources.tables import DOWNLOADS_TABLE, read_regions, filter_unexpired
from newstide.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    read_file_stream,
    read_table_stream,
    run,
)

LIVE_DOWNLOADS_TABLE = "live_downloads"
LIVE_DOWNLOADS_SCHEMA = f"{DOWNLOADS_SCHEMA}, feed string, batch_ts timestamp_ntz"


def ingest_batch(
    store: FeedStore, downloads_df: DataFrame, horizon: timedelta = RAW_RETENTION
) -> None:
    """Ingest one batch of downloads into the store, skipping only those whose slice has already expired."""
    with Scratch(store.spark, "downloads") as scratch:
        validated_df = scratch.table(
            filter_unexpired(validate_downloads(downloads_df), store.root)
        )
        valid_batch_ts = F.when(F.isnotnull("content"), F.col("batch_ts"))
        slices, latest_valid_ts = validated_df.agg(
            F.collect_set("batch_ts"), F.max(valid_batch_ts)
        ).first()
        store.append(LIVE_DOWNLOADS_TABLE, validated_df)
    if slices:
        load_files(
            get_latest_files(
                store.read(LIVE_DOWNLOADS_TABLE, LIVE_DOWNLOADS_SCHEMA, slices)
            ),
            store,
        )
    if latest_valid_ts is not None:
        store.expire(
            [LIVE_DOWNLOADS_TABLE, *(feed.table for feed in FEEDS)],
            latest_valid_ts - horizon,
        )


def run_cycle(
    data_dir: str,
    store: FeedStore,
    schedule: Schedule = AVAILABLE_NOW,
    horizon: timedelta = RAW_RETENTION,
    after_load: Callable[[], object] = lambda: None,
    saved_from: str | None = None,
) -> None:
    """Stream downloads from ``data_dir`` into the store. A batch is replayed until ``after_load`` succeeds.

    If ``saved_from`` is set to the source's base URL, downloads are read from the raw zip files in ``archives``.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest_batch(store, batch_df, horizon)
        after_load()

    if saved_from:
        archives_df = read_file_stream(
            store.spark,
            f"{data_dir}/archives",
            "binaryFile",
            BINARY_FILE_SCHEMA,
            schedule,
        )
        downloads_df = as_downloads(archives_df, saved_from)
    else:
        downloads_df = read_table_stream(
            store.spark, data_dir, DOWNLOADS_TABLE, DOWNLOADS_SCHEMA, schedule
        )
    run(
        store.spark,
        {"cycle": downloads_df.writeStream.foreachBatch(process_batch)},
        store.root,
        schedule,
    )


def summarize_live_slices(store: FeedStore) -> DataFrame:
    """Return file and row counts for each feed and unexpired slice in the store."""
    per_slice = filter_unexpired(read_lineage(store), store.root).groupBy(
        "feed", "batch_ts"
    )
    return per_slice.agg(
        F.count_distinct("url").alias("files"), F.count("*").alias("row_count")
    )


def feed_cycle_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest downloads into the raw tables with one-hour retention, and return file and row counts per slice."""
    store = FeedStore(spark, output or create_scratch_folder(spark, "cycle"))
    run_cycle(data_dir, store, schedule)
    return summarize_live_slices(store)


def cycle_to_results_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest downloads with one-hour retention, and republish the twenty result tables after every load."""
    output = output or create_scratch_folder(spark, "cycle")
    store = FeedStore(spark, f"{output}/raw")
    sink = ResultSink(f"{output}/results")

    def republish() -> None:
        publish_results(spark, store.root, sink, regions=read_regions(spark, data_dir))

    run_cycle(data_dir, store, schedule, after_load=republish)
    if not all(exists(spark, sink.path(table)) for table in RESULT_SPECS):
        republish()
    return publication_report(
        {table: sink.read(spark, table) for table in RESULT_SPECS}
    )
