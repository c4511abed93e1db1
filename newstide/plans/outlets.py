"""Outlet-level metrics: reporting speed, tone bias and source concentration by country.

Mentions are first aggregated to one row per event and outlet, then joined to per-event totals to avoid a self-join.
The join is skew-aware, so rows for the most widely covered events are not shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.functions.stamps import epoch_seconds, parse_timestamp
from newstide.operators.grouping import filter_not_null, sum_by
from newstide.operators.joins import join_summary
from newstide.plans.coverage import get_event_countries, count_outlet_mentions
from newstide.plans.escalation import EVENT_ID_COLUMN, filter_valid_mentions
from newstide.scratch import materialize
from newstide.sources.tables import read_events, read_mentions


def _aggregate_multi_outlet_reports(
    mentions: DataFrame, outlet_agg: Column, event_agg: Column
) -> DataFrame:
    """For multi-outlet events, return ``outlet_agg`` per event and outlet, joined to ``event_agg`` per event."""
    valid_mentions = filter_not_null(mentions, EVENT_ID_COLUMN, "mentionsourcename")
    reports = materialize(
        valid_mentions.groupBy(
            EVENT_ID_COLUMN, F.col("mentionsourcename").alias("outlet")
        ).agg(outlet_agg),
        "reports",
    )
    event_totals = (
        reports.groupBy(EVENT_ID_COLUMN)
        .agg(F.count("*").alias("outlets"), event_agg)
        .filter("outlets > 1")
    )
    return join_summary(
        reports, materialize(event_totals, "totals"), EVENT_ID_COLUMN, "outlets"
    )


def compute_reporting_speed(mentions: DataFrame) -> DataFrame:
    """Return how often each outlet reported first (including ties) and its mean delay after the first report.

    Single-outlet events are excluded, since their only outlet is trivially first.
    """
    mention_seconds = epoch_seconds(parse_timestamp("mentiontimedate"))
    reports = _aggregate_multi_outlet_reports(
        filter_valid_mentions(mentions),
        F.min(mention_seconds).alias("second"),
        F.min("second").alias("first"),
    )
    return (
        reports.withColumn("delay", F.col("second") - F.col("first"))
        .groupBy("outlet")
        .agg(
            F.count("*").alias("shared_events"),
            F.count_if(F.col("delay") == 0).alias("first_reports"),
            F.avg("delay").alias("mean_delay_seconds"),
        )
    )


def tone_bias(mentions: DataFrame) -> DataFrame:
    """Return how much more positive each outlet's tone is, on average, than other outlets' on the same events.

    Unlike the raw mean tone, this controls for which events an outlet chooses to cover.
    """
    mentions_with_tone = filter_not_null(mentions, "mentiondoctone")
    reports = _aggregate_multi_outlet_reports(
        mentions_with_tone,
        F.avg("mentiondoctone").alias("tone"),
        F.sum("tone").alias("tones"),
    )
    return (
        reports.withColumn("others", F.expr("(tones - tone) / (outlets - 1)"))
        .groupBy("outlet")
        .agg(
            F.count("*").alias("shared_events"),
            F.avg("tone").alias("mean_tone"),
            F.avg(F.col("tone") - F.col("others")).alias("tone_bias"),
        )
    )


def compute_outlet_concentration(mentions: DataFrame, events: DataFrame) -> DataFrame:
    """Return each country's outlet count, effective number of outlets, and largest outlet with its share.

    ``effective_outlets`` is the inverse of the Herfindahl index, the sum of the outlets' squared shares.
    """
    mentions_with_country = count_outlet_mentions(mentions).join(
        get_event_countries(events), EVENT_ID_COLUMN
    )
    outlet_totals = sum_by(
        mentions_with_country, ["pais", "mentionsourcename"], "mentions"
    )
    largest_outlet = F.min(F.struct(-F.col("mentions"), "mentionsourcename"))
    return outlet_totals.groupBy("pais").agg(
        F.count("*").alias("outlets"),
        (F.pow(F.sum("mentions"), 2) / F.sum(F.pow("mentions", 2))).alias(
            "effective_outlets"
        ),
        largest_outlet["mentionsourcename"].alias("largest_outlet"),
        (F.max("mentions") / F.sum("mentions")).alias("largest_share"),
    )


def outlet_first_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's first-report count and mean reporting delay."""
    return compute_reporting_speed(read_mentions(spark, data_dir))


def outlet_tone_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's tone bias relative to other outlets covering the same events."""
    return tone_bias(read_mentions(spark, data_dir))


def source_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlet concentration metrics for each country."""
    return compute_outlet_concentration(
        read_mentions(spark, data_dir), read_events(spark, data_dir)
    )
