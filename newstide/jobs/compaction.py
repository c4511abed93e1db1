"""Compact the raw history from 15-minute slices into daily partitions, dropping exact duplicates."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstide.files import qualified_uri
from newstide.functions.stamps import delivery_date
from newstide.operators.grouping import count_by, union_table_reports, is_skewed_key
from newstide.plans.quality import count_daily_deliveries
from newstide.scratch import create_scratch_folder
from newstide.session import map_concurrently
from newstide.sinks.feed_store import FeedStore
from newstide.sinks.partitions import repartition_for_write
from newstide.sources.layouts import BY_DAY
from newstide.sources.tables import read_feeds


def _read_days(
    spark: SparkSession, data_dir: str, days: Collection[date]
) -> dict[str, DataFrame]:
    if not days:
        return read_feeds(spark, data_dir)
    first_day, last_day = (
        datetime.combine(day, time()) for day in (min(days), max(days))
    )
    feeds = read_feeds(
        spark, data_dir, since=first_day, before=last_day + timedelta(days=1)
    )
    return {
        table: df.filter(delivery_date().isin(*days)) for table, df in feeds.items()
    }


def _deduplicate_by_day(df: DataFrame) -> DataFrame:
    """Drop exact duplicates, reusing the shuffle and sort that cluster rows by day for the write."""
    batch_cols = [BY_DAY.column, "batch_ts"]
    data_cols = [name for name in df.columns if name not in batch_cols]
    # Duplicates all shuffle to the same task, so deduplicate skewed keys first. A feed's first column is its id.
    is_skewed = is_skewed_key(df, "batch_ts", data_cols[0])
    pre_deduped_df = df.filter(~is_skewed).unionByName(df.filter(is_skewed).distinct())
    row_hash = F.hash(*data_cols)
    partitioned_df = repartition_for_write(
        pre_deduped_df, BY_DAY.column, split_by=["batch_ts", row_hash]
    )
    row_num = F.row_number().over(
        Window.partitionBy(*batch_cols, *data_cols, row_hash).orderBy("batch_ts")
    )
    # Normalize -0.0 to 0.0 to match ``distinct``, which treats them as equal.
    normalized_doubles = {
        name: F.col(name) + 0.0 for name, dtype in df.dtypes if dtype == "double"
    }
    return (
        partitioned_df.withColumn("copy", row_num)
        .filter("copy = 1")
        .drop("copy")
        .withColumns(normalized_doubles)
    )


def raw_history_compaction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Collection[date] = (),
) -> DataFrame:
    """Write deduplicated rows partitioned by batch date and report daily row counts before and after.

    Rows that share an id but differ in any column are kept. If ``days`` is given, only those partitions are rewritten.
    """
    store = FeedStore(spark, output or create_scratch_folder(spark, "history"), BY_DAY)
    if qualified_uri(spark, store.root) == qualified_uri(spark, data_dir):
        raise ValueError("The compacted history needs another folder than its input.")
    feeds = _read_days(spark, data_dir, days)

    def compact_table(table: str) -> None:
        df = feeds[table]
        store.replace(
            table,
            (
                df.distinct()
                if len(days) == 1
                else _deduplicate_by_day(store.with_folder(df))
            ),
        )

    map_concurrently(spark, compact_table, feeds)
    join_keys = ["table_name", "batch_date"]
    counts_before = count_by(
        union_table_reports(feeds, lambda df: df.select(delivery_date())),
        join_keys,
        "rows_before",
    )
    counts_after = count_daily_deliveries(
        _read_days(spark, store.root, days)
    ).withColumnRenamed("row_count", "rows_after")
    return counts_before.join(counts_after, join_keys)
