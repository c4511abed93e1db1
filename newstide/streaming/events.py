"""Streaming aggregations over the event feed.

An event may be reported years late and still counts toward its original date, so these aggregations have no watermark.
Their state grows with the number of days and countries, not with input volume. Each batch upserts the rows it changed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstide.functions.codes import is_conflict
from newstide.functions.stamps import to_date_key, delivery_date
from newstide.functions.stats import pooled_mean
from newstide.operators.grouping import count_by, filter_not_null
from newstide.plans.actors import build_country_edges
from newstide.plans.conflict import build_heatmap, aggregate_heatmap_cells
from newstide.plans.coverage import count_daily_country_events, rank_daily_top_countries
from newstide.plans.tallies import compute_event_tallies
from newstide.scratch import Scratch, create_scratch_folder
from newstide.sinks.merge import MergedTable, month_of, upsert_by
from newstide.sources.regions import with_region
from newstide.sources.schemas import EVENTS
from newstide.sources.tables import read_regions
from newstide.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    read_feed_stream,
    build_merge_writer,
    run,
)


def _upsert_daily_aggregate(
    table_name: str,
    aggregate: DataFrame,
    keys: list[str],
    output: str | None,
    schedule: Schedule,
) -> DataFrame:
    """Upsert a daily streaming aggregate into ``table_name`` and return the table's contents."""
    spark = aggregate.sparkSession
    output = output or create_scratch_folder(spark, table_name)
    table = MergedTable(
        spark, f"{output}/{table_name}", aggregate.schema, month_of("fecha")
    )
    run(
        spark,
        {table_name: build_merge_writer(aggregate, table, upsert_by(keys))},
        output,
        schedule,
    )
    return table.read()


def stream_conflict_heatmap(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the conflict heatmap."""
    cells = build_heatmap(
        aggregate_heatmap_cells(
            compute_event_tallies(read_feed_stream(spark, data_dir, EVENTS, schedule))
        )
    )
    return _upsert_daily_aggregate(
        "live_heatmap", cells, ["fecha", "pais"], output, schedule
    )


def stream_sign_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily and running counts of cooperation and conflict events.

    A late row changes every later running count. There are only two rows per day, so each batch rewrites them all.
    """
    output = output or create_scratch_folder(spark, "signs")
    event_type = (
        F.when(is_conflict(), "Conflicto").otherwise("Cooperacion").alias("tipo_evento")
    )
    scored_events = filter_not_null(
        read_feed_stream(spark, data_dir, EVENTS, schedule), "goldsteinscale"
    )
    running_count = F.sum("count").over(
        Window.partitionBy("tipo_evento").orderBy("batch_date")
    )
    schema = "batch_date date, tipo_evento string, count bigint, running_count bigint"
    table = MergedTable(
        spark,
        f"{output}/live_sign_counts",
        schema,
        F.coalesce(F.year("batch_date"), F.lit(0)),
    )
    daily_counts = count_by(scored_events, [delivery_date(), event_type], "count")
    writer = build_merge_writer(
        daily_counts,
        table,
        lambda _, current: current,
        lambda batch: batch.withColumn("running_count", running_count),
    )
    run(spark, {"live_sign_counts": writer.outputMode("complete")}, output, schedule)
    return table.read()


def _build_daily_edges(events: DataFrame) -> DataFrame:
    return build_country_edges(events, delivery_date())


def _merge_edges(stored: DataFrame, added: DataFrame) -> DataFrame:
    combined = stored.unionByName(added).withColumn(
        "score", F.col("peso_arista") * F.col("goldstein_promedio")
    )
    return combined.groupBy(
        "batch_date", "pais_origen", "pais_destino", "tipo_relacion"
    ).agg(
        F.sum("peso_arista").alias("peso_arista"),
        pooled_mean("score", "peso_arista").alias("goldstein_promedio"),
    )


def stream_interaction_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the diplomatic and hostile edges between countries for each delivery date.

    Aggregating by country pair would add too much state every day, so each batch's edges are merged into the table instead.
    """
    output = output or create_scratch_folder(spark, "edges")
    required_cols = (
        "actor1countrycode",
        "actor2countrycode",
        "goldsteinscale",
        "batch_ts",
    )
    events = read_feed_stream(spark, data_dir, EVENTS, schedule).select(*required_cols)
    week = to_date_key(F.trunc("batch_date", "week"))
    edges = MergedTable(
        spark, f"{output}/live_edges", _build_daily_edges(events).schema, week
    )
    run(
        spark,
        {
            "live_edges": build_merge_writer(
                events, edges, _merge_edges, _build_daily_edges
            )
        },
        output,
        schedule,
    )
    return edges.read()


def stream_region_enrichment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich streamed events with their world region and maintain counts per day, region and root code."""
    events = filter_not_null(
        read_feed_stream(spark, data_dir, EVENTS, schedule),
        "sqldate",
        "actiongeo_countrycode",
        "eventrootcode",
    )
    enriched = with_region(
        events, read_regions(spark, data_dir), "actiongeo_countrycode"
    )
    keys = ["fecha", "region_mundo", "eventrootcode"]
    counts = count_by(
        enriched.withColumnRenamed("sqldate", "fecha"), keys, "total_eventos"
    )
    return _upsert_daily_aggregate(
        "live_regional_types", counts, keys, output, schedule
    )


def stream_top_countries_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Republish the top ten countries by event count for every day that a batch changes.

    Counts for all countries are also stored, so a country that re-enters the ranking has its full count.
    """
    output = output or create_scratch_folder(spark, "leaders")
    daily_counts = count_daily_country_events(
        compute_event_tallies(read_feed_stream(spark, data_dir, EVENTS, schedule))
    )
    schema = "fecha int, pais string, total_eventos_noticiosos bigint"
    counts_table = MergedTable(
        spark, f"{output}/live_country_counts", schema, month_of("fecha")
    )
    rankings_table = MergedTable(
        spark, f"{output}/live_leaders", f"{schema}, ranking int", month_of("fecha")
    )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch(spark, "changed") as scratch:
            updates = scratch.table(batch)
            counts_table.merge(
                f"batch-{batch_id}", updates, upsert_by(["fecha", "pais"])
            )
            affected_day_counts = counts_table.read(like=updates).join(
                updates, "fecha", "left_semi"
            )
            rankings_table.merge(
                f"batch-{batch_id}",
                rank_daily_top_countries(affected_day_counts),
                upsert_by(["fecha"]),
            )

    run(
        spark,
        {
            "live_leaders": daily_counts.writeStream.outputMode("update").foreachBatch(
                publish_batch
            )
        },
        output,
        schedule,
    )
    return rankings_table.read()
