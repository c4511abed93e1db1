"""Load zipped TSV downloads into three typed Parquet tables, partitioned by slice.

Bad input never fails a load: invalid lines and files go to a per-feed quarantine table with the rejection
reason. A load overwrites only its own slices, so it is idempotent and safe to restart.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from newstide.operators.grouping import count_by, union_all
from newstide.scratch import Scratch, create_scratch_folder
from newstide.session import create_local_dataframe, map_concurrently
from newstide.sinks.feed_store import FeedStore
from newstide.sources.archives import (
    validate_downloads,
    get_latest_files,
    parse_archives,
    rejects,
    typed_rows,
)
from newstide.sources.index import feed_name_from_url, parse_index, with_slice
from newstide.sources.schemas import EVENTS, FEEDS, GKG, MENTIONS, Feed
from newstide.sources.tables import read_downloads, read_feed, read_index

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = "url string, line_no bigint, reason string, field_count int, line string, batch_ts timestamp_ntz"
SLICES_SCHEMA = (
    "feed string, batch_ts timestamp_ntz, files_loaded bigint, files_failed bigint"
)


def quarantine_table(feed: Feed) -> str:
    """Return the name of the table that holds a feed's rejected lines and unreadable files."""
    return f"rejected_{feed.name}"


def join_index_to_downloads(index: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return one file per distinct URL in the index, with null content if it was never downloaded.

    Index entries share the shuffle that deduplicates downloads by URL, so file contents don't go through a join.
    """
    index_entries = with_slice(parse_index(index).select("url")).withColumn(
        "listed", F.lit(True)
    )
    candidates = validate_downloads(downloads).unionByName(
        index_entries, allowMissingColumns=True
    )
    return (
        get_latest_files(candidates, F.max("listed").alias("listed"))
        .filter("listed")
        .drop("listed")
    )


def load_files(
    files: DataFrame, store: FeedStore, check_only: bool = False
) -> list[Row]:
    """Overwrite the slices of ``files`` in the quarantine tables and, unless ``check_only``, the feed tables.

    Returns one ``feed, batch_ts, files_loaded, files_failed`` row per slice. Each line is parsed once, in the
    partition that holds its file, and the result is reused for both the feed and quarantine tables.
    """
    with Scratch(store.spark, "lines") as scratch:
        lines = scratch.table(parse_archives(files), partition_by="feed")
        counts = F.count_if(F.isnull("reason")).alias("files_loaded"), F.count(
            "reason"
        ).alias("files_failed")
        slices = (
            lines.filter("line_no = 0")
            .groupBy("feed", "batch_ts")
            .agg(*counts)
            .collect()
        )

        def write_table(
            output: tuple[Feed, str, Callable[[DataFrame, Feed], DataFrame]],
        ) -> None:
            feed, table, parse = output
            if batch_timestamps := [
                row.batch_ts for row in slices if row.feed == feed.name
            ]:
                store.replace(table, parse(lines, feed), batch_timestamps)

        feed_outputs = (
            [] if check_only else [(feed, feed.table, typed_rows) for feed in FEEDS]
        )
        map_concurrently(
            store.spark,
            write_table,
            feed_outputs + [(feed, quarantine_table(feed), rejects) for feed in FEEDS],
        )
    if failed_count := sum(row.files_failed for row in slices):
        log.warning(
            "%d files have no intact download; the quarantine in %s names them.",
            failed_count,
            store.root,
        )
    return slices


def read_quarantine(
    store: FeedStore, batch_timestamps: Collection[datetime] | None = None
) -> DataFrame:
    """Read quarantined lines and files, optionally filtered by batch. Quarantine tables are exempt from retention."""
    return union_all(
        store.read(quarantine_table(feed), QUARANTINE_SCHEMA, batch_timestamps).select(
            "url",
            "line_no",
            F.lit(feed.name).alias("feed"),
            "reason",
            "field_count",
            "line",
            "batch_ts",
        )
        for feed in FEEDS
    )


def read_lineage(
    store: FeedStore, batch_timestamps: Collection[datetime] | None = None
) -> DataFrame:
    """Read the ``feed``, ``batch_ts`` and ``url`` of the loaded rows, optionally filtered by batch."""
    return union_all(
        store.read(
            feed.table, "batch_ts timestamp_ntz, url string", batch_timestamps
        ).withColumn("feed", F.lit(feed.name))
        for feed in FEEDS
    )


def load_report(store: FeedStore, slices: Sequence[Row]) -> DataFrame:
    """Add ``rows_loaded`` and ``lines_rejected`` counts, read back from the store, to a load's ``slices``."""
    join_keys = ["feed", "batch_ts"]
    batch_timestamps = {row.batch_ts for row in slices}
    return (
        create_local_dataframe(store.spark, slices, SLICES_SCHEMA)
        .join(
            count_by(read_lineage(store, batch_timestamps), join_keys, "rows_loaded"),
            join_keys,
            "left",
        )
        .join(
            count_by(
                read_quarantine(store, batch_timestamps).filter("line_no > 0"),
                join_keys,
                "lines_rejected",
            ),
            join_keys,
            "left",
        )
        .fillna(0)
    )


def feed_load_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load every file listed in the index and report file, row and reject counts per feed and slice."""
    store = FeedStore(spark, output or create_scratch_folder(spark, "raw"))
    files = join_index_to_downloads(
        read_index(spark, data_dir), read_downloads(spark, data_dir)
    )
    return load_report(store, load_files(files, store))


def _load_feed(
    spark: SparkSession, data_dir: str, output: str | None, feed: Feed
) -> DataFrame:
    store = FeedStore(spark, output or create_scratch_folder(spark, "raw"))
    downloads = read_downloads(spark, data_dir).filter(
        feed_name_from_url("url") == feed.name
    )
    load_files(get_latest_files(validate_downloads(downloads)), store)
    return read_feed(spark, store.root, feed)


def load_events_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all downloaded event files, including those not in the index, and return the table."""
    return _load_feed(spark, data_dir, output, EVENTS)


def load_mentions_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all downloaded mention files, including those not in the index, and return the table."""
    return _load_feed(spark, data_dir, output, MENTIONS)


def load_gkg_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all downloaded article files, including those not in the index, and return the table."""
    return _load_feed(spark, data_dir, output, GKG)


def feed_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate all downloads without loading them, and quarantine invalid lines and files."""
    store = FeedStore(spark, output or create_scratch_folder(spark, "quarantine"))
    load_files(
        get_latest_files(validate_downloads(read_downloads(spark, data_dir))),
        store,
        check_only=True,
    )
    return read_quarantine(store).drop("batch_ts")
