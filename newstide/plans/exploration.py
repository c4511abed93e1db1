"""Exploratory queries for newly loaded feeds. Unlike the other analyses, these keep null grouping keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.functions.codes import QUADCLASS_LABELS, translate
from newstide.functions.packed import split_packed_list
from newstide.operators.grouping import count_by, filter_not_null
from newstide.operators.profiling import count_table_rows
from newstide.operators.ranking import filter_min_per_group, top_k
from newstide.sources.tables import (
    read_articles,
    read_events,
    read_feeds,
    read_mentions,
)

EVENT_ACTOR_COLUMNS = ("globaleventid", "actor1countrycode", "actor2countrycode")

# Events with a Goldstein score below this threshold are severe conflicts.
SEVERE_SCORE_THRESHOLD = -5.0


def filter_below_score(
    events: DataFrame, threshold: float = SEVERE_SCORE_THRESHOLD
) -> DataFrame:
    """Return events with a Goldstein score strictly below ``threshold``, including their actor countries."""
    return events.select(*EVENT_ACTOR_COLUMNS, "goldsteinscale").filter(
        F.col("goldsteinscale") < threshold
    )


def get_most_frequent_values(
    df: DataFrame, column: str, count_alias: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent values of ``column`` with counts as ``count_alias``, breaking ties by value."""
    return top_k(
        count_by(df, [column], count_alias),
        [F.desc(count_alias), F.asc_nulls_first(column)],
        k,
    )


def compute_country_means(events: DataFrame) -> DataFrame:
    """Return the mean Goldstein score, mean tone and event count per country."""
    mean_cols = {"avg_goldstein": "goldsteinscale", "avg_tone": "avgtone"}
    return events.groupBy("actiongeo_countrycode").agg(
        *(F.avg(column).alias(name) for name, column in mean_cols.items()),
        F.count("*").alias("n_events")
    )


def count_event_mentions(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count matching (event row, mention) pairs, grouped by event ID and actor countries.

    Both sides are pre-aggregated and their counts multiplied, which avoids join fan-out.
    """
    event_counts = count_by(events, EVENT_ACTOR_COLUMNS, "copies")
    mention_counts = count_by(
        filter_not_null(mentions, "globaleventid"), ["globaleventid"], "mentions"
    )
    return event_counts.join(mention_counts, "globaleventid", "left").selectExpr(
        *EVENT_ACTOR_COLUMNS, "copies * coalesce(mentions, 0) AS total_mentions"
    )


def get_lowest_tone_events(events: DataFrame) -> DataFrame:
    """Return the events with the lowest tone per country, including ties; null tones rank first."""
    tones = events.select("actiongeo_countrycode", "globaleventid", "avgtone")
    return filter_min_per_group(tones, "actiongeo_countrycode", "avgtone").withColumn(
        "rank_tone", F.lit(1)
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each feed."""
    return count_table_rows(read_feeds(spark, data_dir))


def severe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a Goldstein score below -5."""
    return filter_below_score(read_events(spark, data_dir))


def top_actor_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries that appear most often as the first actor."""
    return get_most_frequent_values(
        read_events(spark, data_dir), "actor1countrycode", "total_events"
    )


def country_score_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean Goldstein score and mean tone per country."""
    return compute_country_means(read_events(spark, data_dir))


def mentions_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per event."""
    return count_event_mentions(
        read_events(spark, data_dir), read_mentions(spark, data_dir)
    )


def top_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned organizations in articles."""
    organizations = read_articles(spark, data_dir).select(
        F.explode(split_packed_list("organizations")).alias("org")
    )
    return get_most_frequent_values(organizations, "org", "mentions")


def top_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent article themes."""
    themes = read_articles(spark, data_dir).select(
        F.explode(split_packed_list("themes")).alias("theme")
    )
    return get_most_frequent_values(themes, "theme", "freq")


def quadclass_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per interaction class (``quadclass``)."""
    return count_by(read_events(spark, data_dir), ["quadclass"], "count")


def quadclass_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per interaction class (``quadclass``) and add the class label."""
    label = translate(F.col("quadclass"), QUADCLASS_LABELS).alias("label")
    return quadclass_distribution(spark, data_dir).select("quadclass", label, "count")


def lowest_tone_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events with the lowest average tone in each country."""
    return get_lowest_tone_events(read_events(spark, data_dir))


def distinct_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct country codes of event locations."""
    return read_events(spark, data_dir).select("actiongeo_countrycode").distinct()
