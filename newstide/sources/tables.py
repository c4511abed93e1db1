"""Readers for a data folder in which each table is a Parquet file or folder named ``<table>.parquet``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from newstide.files import list_folder
from newstide.sources.layouts import filter_by_delivery_time
from newstide.sources.schemas import (
    DOWNLOADS_SCHEMA,
    EVENTS,
    FEEDS,
    GKG,
    INDEX_SCHEMA,
    MENTIONS,
    REGIONS_SCHEMA,
    Feed,
)

DOWNLOADS_TABLE = "feed_archives"

# Retention writes an empty marker file to this subfolder, named after the cutoff timestamp.
CUTOFF_FOLDER = "_expired_before"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_retention_cutoff(spark: SparkSession, data_dir: str) -> datetime | None:
    """Return the delivery time before which rows have expired, or None if retention has not run on ``data_dir``."""
    return max(
        map(datetime.fromisoformat, list_folder(spark, f"{data_dir}/{CUTOFF_FOLDER}")),
        default=None,
    )


def filter_unexpired(df: DataFrame, data_dir: str) -> DataFrame:
    """Filter out rows delivered before the retention cutoff of ``data_dir``."""
    return filter_by_delivery_time(
        df, since=read_retention_cutoff(df.sparkSession, data_dir)
    )


def read_feed(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Read a stored feed with exactly its declared columns; ``since`` and ``before`` bound the delivery time."""
    stored_df = spark.read.schema(feed.schema).parquet(table_path(data_dir, feed.table))
    filtered_df = filter_by_delivery_time(
        filter_unexpired(stored_df, data_dir), since, before
    )
    return (
        filtered_df
        if filtered_df.columns == feed.columns
        else filtered_df.selectExpr(*feed.columns)
    )


def read_feeds(
    spark: SparkSession,
    data_dir: str,
    since: datetime | None = None,
    before: datetime | None = None,
) -> dict[str, DataFrame]:
    """Read all three feeds, keyed by table name."""
    return {
        feed.table: read_feed(spark, data_dir, feed, since, before) for feed in FEEDS
    }


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored events."""
    return read_feed(spark, data_dir, EVENTS)


def read_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored mentions."""
    return read_feed(spark, data_dir, MENTIONS)


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored article records (the ``gkg`` feed)."""
    return read_feed(spark, data_dir, GKG)


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the country-to-region lookup table without deduplicating it."""
    return spark.read.schema(REGIONS_SCHEMA).parquet(
        table_path(data_dir, "country_regions")
    )


def read_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the polled lines of the source's index file."""
    return spark.read.schema(INDEX_SCHEMA).parquet(table_path(data_dir, "feed_index"))


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded archives."""
    return spark.read.schema(DOWNLOADS_SCHEMA).parquet(
        table_path(data_dir, DOWNLOADS_TABLE)
    )
