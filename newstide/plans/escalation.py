"""Mention volume per event over time: rolling totals, growth and breaking news detection.

Mentions are pre-aggregated per event and period to limit skew. Even an event with a third of all mentions
is reduced to one row per hour or day before any window function runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.functions.stamps import (
    HOUR_SECONDS,
    parse_date_key,
    epoch_seconds,
    from_epoch_seconds,
    truncate_to_hour,
    is_valid_timestamp,
    timestamp_to_date_key,
    stamp_number,
    parse_timestamp,
)
from newstide.functions.stats import pooled_mean
from newstide.operators.grouping import count_by, filter_not_null
from newstide.operators.ranking import compute_percentiles, top_k_per_group
from newstide.operators.timeline import (
    trailing_rows_window,
    compute_sliding_totals,
    tick_range_window,
)
from newstide.scratch import materialize
from newstide.sources.tables import read_events, read_mentions

EVENT_ID_COLUMN = "globaleventid"

# Minimum mentions within one clock hour for an event to count as breaking news.
BREAKING_MIN_MENTIONS = 100


def filter_valid_mentions(mentions: DataFrame) -> DataFrame:
    """Keep mentions with a non-null event ID and a valid timestamp."""
    return filter_not_null(mentions, EVENT_ID_COLUMN, "mentiontimedate").filter(
        is_valid_timestamp("mentiontimedate")
    )


def count_hourly_mentions(mentions: DataFrame) -> DataFrame:
    """Count mentions per event and clock hour ``hora`` as ``menciones_hora``; hours with no mentions are omitted."""
    counts = count_by(
        filter_valid_mentions(mentions),
        [EVENT_ID_COLUMN, truncate_to_hour("mentiontimedate").alias("hora")],
        "menciones_hora",
    )
    return counts.withColumn("hora", parse_timestamp("hora"))


def _with_tick(hourly_counts: DataFrame) -> DataFrame:
    return hourly_counts.withColumn(
        "tick", F.floor(epoch_seconds(F.col("hora")) / HOUR_SECONDS)
    )


def _sum_mentions_between(start_offset: int, end_offset: int) -> Column:
    return F.sum("menciones_hora").over(
        tick_range_window(EVENT_ID_COLUMN, "tick", start_offset, end_offset)
    )


def _with_growth(df: DataFrame, current_col: str) -> DataFrame:
    return df.selectExpr(
        "*",
        f"{current_col} - coalesce(menciones_24h_antes, 0) AS aumento_24h",
        f"try_divide({current_col}, menciones_24h_antes) AS factor_crecimiento_24h",
    )


def with_active_hours_total(hourly_counts: DataFrame) -> DataFrame:
    """Add ``menciones_24h``, the rolling sum over the event's last 24 hours with mentions, ignoring gaps."""
    return hourly_counts.withColumn(
        "menciones_24h",
        F.sum("menciones_hora").over(trailing_rows_window(EVENT_ID_COLUMN, "hora", 24)),
    )


def with_clock_hours_total(hourly_counts: DataFrame) -> DataFrame:
    """Add ``menciones_24h``, the rolling sum over the last 24 clock hours."""
    return (
        _with_tick(hourly_counts)
        .withColumn("menciones_24h", _sum_mentions_between(-23, 0))
        .drop("tick")
    )


def compute_growth_by_window(hourly_counts: DataFrame) -> DataFrame:
    """Compare the last 24 clock hours with the preceding 24, whose total is null if they had no mentions."""
    totals = {
        "menciones_24h": _sum_mentions_between(-23, 0),
        "menciones_24h_antes": _sum_mentions_between(-47, -24),
    }
    return _with_growth(
        _with_tick(hourly_counts).withColumns(totals).drop("tick"), "menciones_24h"
    )


def compute_growth_by_hour(hourly_counts: DataFrame) -> DataFrame:
    """Compare each hour with the same hour of the previous day, whose count is null if it had no mentions."""
    with_prev_day = _with_tick(hourly_counts).withColumn(
        "menciones_24h_antes", _sum_mentions_between(-24, -24)
    )
    return _with_growth(with_prev_day.drop("tick"), "menciones_hora")


def count_sliding_24h_mentions(hourly_counts: DataFrame) -> DataFrame:
    """Count mentions per event in every non-empty 24-hour sliding window that starts on the hour.

    ``hourly_counts`` may contain multiple partial counts for the same hour.
    """
    window_end = (F.col("last_tick") + 1) * HOUR_SECONDS
    return compute_sliding_totals(
        _with_tick(hourly_counts), EVENT_ID_COLUMN, "tick", "menciones_hora", 24
    ).select(
        EVENT_ID_COLUMN,
        from_epoch_seconds(window_end - 24 * HOUR_SECONDS).alias("window_start"),
        from_epoch_seconds(window_end).alias("window_end"),
        F.col("total").alias("menciones_24h"),
    )


def find_accelerating_days(mentions: DataFrame) -> DataFrame:
    """Find days when an event's day-over-day increase in mentions exceeds a positive increase on the previous day."""
    counts = count_by(
        filter_valid_mentions(mentions),
        [EVENT_ID_COLUMN, timestamp_to_date_key("mentiontimedate").alias("dia")],
        "menciones_24h",
    )
    daily_counts = counts.withColumn("dia", parse_date_key("dia"))

    def lag_mentions(days: int) -> Column:
        return F.coalesce(
            F.sum("menciones_24h").over(
                tick_range_window(EVENT_ID_COLUMN, "tick", -days, -days)
            ),
            F.lit(0),
        )

    lag_cols = {
        "menciones_24h_antes": lag_mentions(1),
        "menciones_48h_antes": lag_mentions(2),
    }
    with_lags = (
        daily_counts.withColumn("tick", F.unix_date("dia"))
        .withColumns(lag_cols)
        .drop("tick")
    )
    prev_increase = F.col("menciones_24h_antes") - F.col("menciones_48h_antes")
    return _with_growth(with_lags, "menciones_24h").filter(
        (prev_increase > 0) & (F.col("aumento_24h") > prev_increase)
    )


def compute_event_lifetimes(hourly_counts: DataFrame) -> DataFrame:
    """Return the clock hours from each event's first mention until it reaches 50%, 90% and 100% of its mentions."""
    percentiles = {"half": 50, "nine_tenths": 90, "last": 100}
    percentile_ticks = compute_percentiles(
        _with_tick(hourly_counts),
        EVENT_ID_COLUMN,
        "tick",
        "menciones_hora",
        {"first": 0, **percentiles},
    )
    return percentile_ticks.select(
        EVENT_ID_COLUMN,
        F.col("menciones_hora").alias("mentions"),
        from_epoch_seconds(F.col("first") * HOUR_SECONDS).alias("first_hour"),
        *(
            (F.col(label) - F.col("first")).alias(f"hours_to_{label}")
            for label in percentiles
        ),
    )


def _select_breaking_columns(hourly_counts: DataFrame) -> DataFrame:
    return hourly_counts.selectExpr(
        EVENT_ID_COLUMN,
        "hora",
        "menciones_hora AS menciones_en_hora",
        "0L AS menciones_hora_anterior",
    )


def get_first_hours(hourly_counts: DataFrame) -> DataFrame:
    """Return each event's earliest hour with mentions, using an aggregation to avoid a sort."""
    first_hour_aggs = F.min("hora").alias("hora"), F.min_by(
        "menciones_hora", "hora"
    ).alias("menciones_hora")
    return _select_breaking_columns(
        hourly_counts.groupBy(EVENT_ID_COLUMN).agg(*first_hour_aggs)
    )


def detect_onsets(
    hourly_counts: DataFrame, threshold: int = BREAKING_MIN_MENTIONS
) -> DataFrame:
    """Return hours in which an event has at least ``threshold`` mentions after none in the previous clock hour."""
    with_prev_hour = _with_tick(hourly_counts).withColumn(
        "hour_before", _sum_mentions_between(-1, -1)
    )
    return _select_breaking_columns(
        with_prev_hour.filter(
            F.isnull("hour_before") & (F.col("menciones_hora") >= threshold)
        )
    )


def build_briefings(
    mentions: DataFrame, events: DataFrame, threshold: int = BREAKING_MIN_MENTIONS
) -> DataFrame:
    """Enrich each row of :func:`detect_onsets` with outlet and tone metrics and the event's latest country and score.

    Onsets are rare, so they are detected first and only the matching mentions and events are processed further.
    """
    onsets = detect_onsets(count_hourly_mentions(mentions), threshold)
    onset_hours = materialize(
        onsets.select(
            EVENT_ID_COLUMN, "hora", stamp_number(F.col("hora")).alias("hour")
        ),
        "onsets",
    )
    outlet_totals = (
        filter_valid_mentions(mentions)
        .withColumn("hour", truncate_to_hour("mentiontimedate"))
        .join(onset_hours, [EVENT_ID_COLUMN, "hour"])
        .groupBy(EVENT_ID_COLUMN, "hora", F.col("mentionsourcename").alias("outlet"))
        .agg(
            F.count("*").alias("mentions"),
            F.sum("mentiondoctone").alias("tone"),
            F.count("mentiondoctone").alias("toned"),
        )
    )
    top_outlet = F.min(
        F.when(F.isnotnull("outlet"), F.struct(-F.col("mentions"), "outlet"))
    )
    coverage = outlet_totals.groupBy(EVENT_ID_COLUMN, "hora").agg(
        F.sum("mentions").alias("menciones_en_hora"),
        F.count("outlet").alias("medios_distintos"),
        top_outlet["outlet"].alias("medio_principal"),
        pooled_mean("tone", "toned").alias("tono_promedio"),
    )
    event_versions = events.join(onset_hours, EVENT_ID_COLUMN, "left_semi").selectExpr(
        EVENT_ID_COLUMN, "dateadded", "actiongeo_countrycode AS pais", "goldsteinscale"
    )
    recency_order = [
        F.desc("dateadded"),
        F.asc_nulls_last("goldsteinscale"),
        F.asc_nulls_last("pais"),
    ]
    latest_events = top_k_per_group(
        event_versions, [EVENT_ID_COLUMN], recency_order, 1
    ).drop("dateadded", "ranking")
    return coverage.join(latest_events, EVENT_ID_COLUMN, "left")


def _read_hourly_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_hourly_mentions(read_mentions(spark, data_dir))


def escalation_rows24(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly mentions per event with a rolling sum over its last 24 active hours."""
    return with_active_hours_total(_read_hourly_mentions(spark, data_dir))


def escalation_range24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly mentions per event with a rolling sum over the last 24 clock hours."""
    return with_clock_hours_total(_read_hourly_mentions(spark, data_dir))


def escalation_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's mentions in the last 24 hours with the preceding 24 hours."""
    return compute_growth_by_window(_read_hourly_mentions(spark, data_dir))


def escalation_same_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's hourly mentions with the same hour of the previous day."""
    return compute_growth_by_hour(_read_hourly_mentions(spark, data_dir))


def escalation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an event's mention growth accelerates."""
    return find_accelerating_days(read_mentions(spark, data_dir))


def attention_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly each event's mentions decay, to distinguish short-lived from ongoing stories."""
    return compute_event_lifetimes(_read_hourly_mentions(spark, data_dir))


def breaking_first_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of each event's first mention and the mention count for that hour."""
    return get_first_hours(_read_hourly_mentions(spark, data_dir))


def breaking_news_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which an event's mention count jumps from zero to at least 100."""
    return detect_onsets(_read_hourly_mentions(spark, data_dir))


def breaking_news_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country, severity, tone and top outlet for each breaking news onset."""
    return build_briefings(read_mentions(spark, data_dir), read_events(spark, data_dir))
