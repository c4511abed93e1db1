"""End-to-end pipeline from downloaded files to published results."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from newstide.jobs.analytics import publication_report, publish_results
from newstide.jobs.load import join_index_to_downloads, load_files
from newstide.jobs.retention import RAW_RETENTION
from newstide.scratch import create_scratch_folder
from newstide.sinks.feed_store import FeedStore
from newstide.sinks.results import ResultSink
from newstide.sources.schemas import FEEDS
from newstide.sources.tables import read_downloads, read_index, read_regions


def load_and_publish(
    files_df: DataFrame,
    regions_df: DataFrame,
    store: FeedStore,
    sink: ResultSink,
    retention: timedelta = RAW_RETENTION,
) -> DataFrame:
    """Load the files, expire old raw data, then compute and publish the result tables.

    ``retention`` is measured back from the latest loaded batch. A failed stage raises and stops the pipeline.
    Every stage is idempotent, so the whole run is safe to retry.
    """
    loaded_timestamps = [
        row.batch_ts for row in load_files(files_df, store) if row.files_loaded
    ]
    if loaded_timestamps:
        store.expire([feed.table for feed in FEEDS], max(loaded_timestamps) - retention)
    return publication_report(
        publish_results(store.spark, store.root, sink, regions=regions_df)
    )


def feed_to_results_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the indexed downloads, retain the latest hour of data and publish the twenty result tables from it."""
    output = output or create_scratch_folder(spark, "chain")
    files_df = join_index_to_downloads(
        read_index(spark, data_dir), read_downloads(spark, data_dir)
    )
    store = FeedStore(spark, f"{output}/raw")
    sink = ResultSink(f"{output}/results")
    return load_and_publish(files_df, read_regions(spark, data_dir), store, sink)
