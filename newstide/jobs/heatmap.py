"""Conflict heat map table, refreshed incrementally from new batches.

Each cell also stores its score sum, so late-arriving events can be merged after its raw rows have expired.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.plans.conflict import (
    HEATMAP_SCHEMA,
    build_heatmap,
    aggregate_heatmap_cells,
)
from newstide.plans.tallies import compute_event_tallies
from newstide.scratch import create_scratch_folder
from newstide.sinks.merge import MergedTable, month_of
from newstide.sources.schemas import EVENTS
from newstide.sources.tables import read_feed


def heatmap_table(spark: SparkSession, base_dir: str) -> MergedTable:
    """Open the heat map table. Each cell records the increments that created and last updated it."""
    schema = (
        f"{HEATMAP_SCHEMA}, conflict_score double, created_by string, changed_by string"
    )
    return MergedTable(
        spark, f"{base_dir}/refreshed_heatmap", schema, month_of("fecha")
    )


def add_increment(table: MergedTable, increment_id: str, events: DataFrame) -> None:
    """Merge the conflicts in ``events`` into the heat map, unless ``increment_id`` was already applied."""

    def merge_cells(existing: DataFrame, updates: DataFrame) -> DataFrame:
        combined = existing.withColumnRenamed(
            "total_eventos_conflicto", "conflicts"
        ).unionByName(
            updates.withColumn("added_by", F.lit(increment_id)),
            allowMissingColumns=True,
        )
        cells = combined.groupBy("fecha", "pais").agg(
            F.sum("conflicts").alias("conflicts"),
            F.sum("conflict_score").alias("conflict_score"),
            F.coalesce(F.max("created_by"), F.max("added_by")).alias("created_by"),
            F.coalesce(F.max("added_by"), F.max("changed_by")).alias("changed_by"),
        )
        return build_heatmap(cells, "conflict_score", "created_by", "changed_by")

    table.merge(
        increment_id,
        aggregate_heatmap_cells(compute_event_tallies(events)),
        merge_cells,
    )


def read_increment_actions(table: MergedTable, increment_id: str) -> DataFrame:
    """Read the heat map with each cell's ``action`` (inserted, updated or kept) for the latest ``increment_id``."""
    action = F.when(F.col("created_by") == increment_id, "inserted").when(
        F.col("changed_by") == increment_id, "updated"
    )
    cells = table.read().withColumn("action", action.otherwise("kept"))
    return cells.drop("conflict_score", "created_by", "changed_by")


def heatmap_incremental_refresh(
    spark: SparkSession, data_dir: str, recent_days: int = 7
) -> DataFrame:
    """Report which heat map cells the recent batches (a week by default) insert, update or leave unchanged.

    Earlier batches are published first, then the recent batches are merged into that table.
    """
    table = heatmap_table(spark, create_scratch_folder(spark, "heatmap"))
    if (
        latest_batch_ts := read_feed(spark, data_dir, EVENTS)
        .agg(F.max("batch_ts"))
        .first()[0]
    ):
        cutoff = datetime.combine(latest_batch_ts.date(), time()) - timedelta(
            days=recent_days - 1
        )
        add_increment(
            table, "earlier", read_feed(spark, data_dir, EVENTS, before=cutoff)
        )
        add_increment(table, "recent", read_feed(spark, data_dir, EVENTS, since=cutoff))
    return read_increment_actions(table, "recent")
