"""Current events table: one full row per event, upserted as the source publishes revisions.

The ``action`` column records each row's origin: ``kept`` from the stored events, or from a download that ``updated``
a stored event or ``inserted`` a new one.
"""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.files import make_folder
from newstide.functions.codes import event_bucket
from newstide.operators.grouping import is_skewed_key, filter_not_null
from newstide.scratch import Scratch, create_scratch_folder
from newstide.sinks.merge import PARTITION_COLUMN, MergedTable
from newstide.sources.archives import (
    validate_downloads,
    get_latest_files,
    parse_archives,
    typed_rows,
)
from newstide.sources.index import feed_name_from_url
from newstide.sources.schemas import EVENTS
from newstide.sources.tables import read_downloads, read_events

# Updating an event rewrites its whole id range. Ranges wrap around to cap the number of partition directories.
IDS_PER_PARTITION = 10_000
NUM_PARTITIONS = 1 << 16


def current_events_table(
    spark: SparkSession, base_dir: str, ids_per_partition: int = IDS_PER_PARTITION
) -> MergedTable:
    """Open the current events table. ``ids_per_partition`` must not change after the table is created."""
    partition = event_bucket(ids_per_partition, NUM_PARTITIONS)
    return MergedTable(
        spark,
        f"{base_dir}/current_events",
        f"{EVENTS.schema}, action string",
        partition,
    )


def _merge_priority() -> Column:
    # The hash is a deterministic final tiebreaker.
    sort_keys = [
        F.col("dateadded"),
        F.col("action") == "kept",
        F.col("nummentions"),
        F.xxhash64(*EVENTS.columns),
    ]
    return F.array(*(key.cast("bigint") for key in sort_keys))


def newest_versions(
    one: DataFrame, other: DataFrame, into: MergedTable | None = None
) -> DataFrame:
    """Deduplicate by event id, preferring the latest ``dateadded``, then stored rows, then the most mentions.

    The merge is order-independent and idempotent. With ``into``, deduplication reuses the shuffle that partitions
    rows for that table. No rows are deduplicated before that shuffle, so the input should not be skewed by event id.
    """
    candidates = filter_not_null(one.unionByName(other), "globaleventid")
    partition_cols = []
    if into:
        candidates = into.arranged(candidates, "globaleventid")
        partition_cols = [PARTITION_COLUMN]
    latest = candidates.groupBy(*partition_cols, F.col("globaleventid").alias("event"))
    latest = latest.agg(
        F.max_by(F.struct("*"), _merge_priority()).alias("row"),
        F.expr("any(action != 'inserted') AS stored"),
    )
    action = F.when(F.expr("stored AND row.action = 'inserted'"), "updated").otherwise(
        F.col("row.action")
    )
    return latest.select(
        *(f"row.{column}" for column in EVENTS.columns),
        action.alias("action"),
        *partition_cols,
    )


def merge_events(table: MergedTable, incoming: DataFrame, stored: DataFrame) -> None:
    """Upsert ``incoming`` and ``stored`` events into the table, rewriting only the partitions that change.

    An interrupted merge is completed first, then any remaining changes are applied.
    """
    existing = stored.withColumn("action", F.lit("kept"))
    downloaded = incoming.selectExpr(*EVENTS.columns, "'inserted' AS action")
    updates = newest_versions(existing, downloaded)
    merge_fn = partial(newest_versions, into=table)
    if pending_merge := table.unfinished():
        table.merge(pending_merge, updates, merge_fn)
    with Scratch(incoming.sparkSession, "upsert") as scratch:
        if table.has_merged():
            updates = scratch.table(updates)
            current = table.read(like=updates)
            current_versions = current.select(
                "globaleventid",
                _merge_priority().alias("held"),
                F.col("action").alias("was"),
            )
            is_changed = (
                F.isnull("held")
                | (_merge_priority() > F.col("held"))
                | F.expr("was = 'inserted' AND action != was")
            )
            updates = (
                updates.join(current_versions, "globaleventid", "left")
                .filter(is_changed)
                .drop("held", "was")
            )
        else:
            # The merge deduplicates anyway, so only stored rows with skewed ids are deduplicated up front.
            is_skewed = is_skewed_key(existing, "globaleventid")
            updates = existing.filter(~is_skewed).unionByName(
                newest_versions(existing.filter(is_skewed), downloaded)
            )
        table.merge(uuid.uuid4().hex, updates, merge_fn)


def events_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ids_per_partition: int = IDS_PER_PARTITION,
) -> DataFrame:
    """Upsert downloaded events into the stored events and report which were inserted, updated or kept.

    Each run also ingests batches of stored events that are new or have changed since the previous run.
    """
    output = output or create_scratch_folder(spark, "events")
    table = current_events_table(spark, output, ids_per_partition)
    checkpoint_path = f"{output}/_seen_deliveries"
    make_folder(spark, checkpoint_path)
    stored = read_events(spark, data_dir)
    downloads = read_downloads(spark, data_dir).filter(
        feed_name_from_url("url") == EVENTS.name
    )
    incoming = typed_rows(
        parse_archives(get_latest_files(validate_downloads(downloads)), [EVENTS]),
        EVENTS,
    )
    checksum = F.sum(F.hash("globaleventid", "dateadded", "nummentions")).alias(
        "checksum"
    )
    batches = stored.groupBy(F.col("batch_ts").alias("delivery")).agg(checksum)
    with Scratch(spark, "deliveries") as scratch:
        new_batches = scratch.table(
            batches.subtract(spark.read.schema(batches.schema).parquet(checkpoint_path))
        )
        merge_events(
            table,
            incoming,
            stored.join(new_batches, F.expr("batch_ts <=> delivery"), "left_semi"),
        )
        new_batches.write.mode("append").parquet(checkpoint_path)
    return table.read().select("globaleventid", "dateadded", "nummentions", "action")
