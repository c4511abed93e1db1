"""Registry of named queries and jobs, with reference SQL where available.

A query is a function ``(spark, data_dir)`` that returns a DataFrame. Queries that write data accept an optional
``output`` directory, and streaming queries accept a ``schedule``.
"""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from newstide.jobs import (
    analytics,
    chain,
    compaction,
    current_events,
    entities,
    heatmap,
    load,
    ranked_report,
    reach,
    report,
    serving,
    verify,
)
from newstide.models import classifier, event_mix, forecast, topics
from newstide.plans import (
    actors,
    articles,
    conflict,
    coverage,
    escalation,
    exploration,
    networks,
    outlets,
    quality,
    tone,
)
from newstide.streaming import alerts, cycle, enrichment, events, ingest, mentions

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query
    for query in (
        actors.actor_type_matrix,
        actors.actor_type_matrix_wide,
        actors.interaction_graph,
        actors.relation_shifts,
        actors.region_case,
        articles.top_themes_region_year,
        articles.top_organizations_day,
        articles.top_persons_day,
        articles.trending_themes,
        articles.frequent_organizations_approx,
        articles.organization_pairs,
        articles.conflict_themes_by_country,
        conflict.conflict_heatmap,
        conflict.conflict_map_cells,
        conflict.conflict_surges,
        conflict.conflict_pairs,
        conflict.conflict_by_religion_region,
        conflict.conflict_by_ethnicity,
        conflict.positive_negative,
        coverage.top_countries_per_day,
        coverage.least_newsworthy,
        coverage.least_newsworthy_ranked,
        coverage.media_coverage,
        coverage.event_type_by_region,
        coverage.source_diversity,
        coverage.source_diversity_approx,
        escalation.escalation_rows24,
        escalation.escalation_range24h,
        escalation.escalation_growth,
        escalation.escalation_same_hour,
        escalation.escalation_alerts,
        escalation.attention_span,
        escalation.breaking_first_hour,
        escalation.breaking_news_onset,
        escalation.breaking_news_briefing,
        exploration.table_counts,
        exploration.severe_events,
        exploration.top_actor_countries,
        exploration.country_score_tone,
        exploration.mentions_per_event,
        exploration.top_organizations,
        exploration.top_themes,
        exploration.quadclass_distribution,
        exploration.quadclass_labeled,
        exploration.lowest_tone_per_country,
        exploration.distinct_country_codes,
        networks.country_influence_rank,
        networks.diplomatic_blocs,
        networks.story_clusters,
        outlets.outlet_first_reports,
        outlets.outlet_tone_bias,
        outlets.source_concentration,
        quality.feed_quality_report,
        quality.feed_gap_report,
        quality.orphan_mentions_report,
        quality.mention_delay_percentiles,
        quality.event_revisions,
        quality.column_profile,
        quality.feed_index_routes,
        quality.archive_checksum_audit,
        tone.tone_source_correlation,
        tone.sentiment_trend,
        tone.sentiment_moving_avg,
        tone.tone_conflict_daily,
        tone.tone_conflict_corr,
        tone.tone_conflict_next_day,
        tone.tone_predicts_conflict,
        tone.tone_conflict_lag_profile,
        analytics.analytics_job,
        chain.feed_to_results_job,
        compaction.raw_history_compaction,
        current_events.events_upsert,
        entities.article_entities_job,
        heatmap.heatmap_incremental_refresh,
        load.feed_load_job,
        load.load_events_feed,
        load.load_mentions_feed,
        load.load_gkg_feed,
        load.feed_rejected_lines,
        ranked_report.ranked_results_report_job,
        reach.source_reach_rollup,
        report.exploration_report_job,
        serving.dashboard_catalog_job,
        serving.country_dashboard,
        serving.result_lookup_by_key,
        verify.verify_tables_job,
        alerts.stream_breaking_news,
        cycle.feed_cycle_job,
        cycle.cycle_to_results_job,
        enrichment.stream_mentions_with_events,
        events.stream_conflict_heatmap,
        events.stream_sign_counts,
        events.stream_interaction_graph,
        events.stream_region_enrichment,
        events.stream_top_countries_publish,
        ingest.stream_feed_ingest,
        ingest.stream_late_mentions,
        ingest.stream_replay_dedup,
        mentions.stream_hourly_mentions,
        mentions.stream_sliding_24h,
        mentions.stream_source_diversity,
        classifier.escalation_classifier,
        classifier.open_events,
        event_mix.country_event_mix_clusters,
        forecast.next_day_conflict_forecast,
        forecast.conflicts_tomorrow,
        topics.theme_topics,
    )
}

# Streaming queries whose final output is, by definition, the result of a batch query.
BATCH_EQUIVALENTS = {
    "stream_conflict_heatmap": "conflict_heatmap",
    "stream_top_countries_publish": "top_countries_per_day",
}


def load_reference_sql(name: str) -> str | None:
    """Load a query's reference DuckDB SQL from its package's ``sql/`` directory, or ``None`` if it has none."""
    name = BATCH_EQUIVALENTS.get(name, name)
    package = QUERIES[name].__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
