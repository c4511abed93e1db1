"""Raw data retention: keep only the last hour of batches, since results persist after the raw data expires."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newstide.operators.grouping import count_by, union_table_reports
from newstide.scratch import materialize
from newstide.session import create_local_dataframe
from newstide.sinks.feed_store import FeedStore
from newstide.sources.layouts import filter_by_delivery_time
from newstide.sources.schemas import FEEDS
from newstide.sources.tables import read_feeds

RAW_RETENTION = timedelta(hours=1)


def _count_rows_per_slice(store: FeedStore, count_col: str) -> DataFrame:
    batch_timestamps = union_table_reports(
        read_feeds(store.spark, store.root), lambda df: df.select("batch_ts")
    )
    return count_by(batch_timestamps, ["table_name", "batch_ts"], count_col)


def enforce_retention(
    store: FeedStore, as_of: datetime | None = None, horizon: timedelta = RAW_RETENTION
) -> DataFrame:
    """Expire rows whose batch timestamp is more than ``horizon`` before ``as_of`` (UTC).

    ``as_of`` defaults to the latest batch in any feed rather than wall-clock time, so an outage doesn't empty
    the store. Returns per-table counts of retained and expired rows and slices, and the oldest retained batch.
    """
    tables = [feed.table for feed in FEEDS]
    expired_counts = materialize(_count_rows_per_slice(store, "expired"), "slices")
    as_of = as_of or expired_counts.agg(F.max("batch_ts")).first()[0]
    if as_of:
        store.expire(tables, as_of - horizon)
        expired_counts = filter_by_delivery_time(expired_counts, before=as_of - horizon)
    return (
        create_local_dataframe(store.spark, zip(tables), "table_name string")
        .unionByName(_count_rows_per_slice(store, "kept"), allowMissingColumns=True)
        .unionByName(expired_counts.drop("batch_ts"), allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.sum("kept").alias("rows_kept"),
            F.sum("expired").alias("rows_expired"),
            F.count("kept").alias("slices_kept"),
            F.count("expired").alias("slices_expired"),
            F.min("batch_ts").alias("oldest_kept"),
        )
        .fillna(0)
    )
