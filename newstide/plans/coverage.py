"""Media coverage analyses: news volume by country and region, and outlet diversity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.functions.stats import distinct_sketch, hash_or_null, pooled_mean
from newstide.operators.grouping import count_by, filter_not_null, sum_by
from newstide.operators.ranking import ranked_top_k, top_k_per_group
from newstide.plans.tallies import filter_contributing_tallies, read_tallies
from newstide.sources.regions import with_region
from newstide.sources.tables import read_events, read_mentions, read_regions


def count_daily_country_events(tallies: DataFrame) -> DataFrame:
    """Count events per day and country."""
    valid_tallies = filter_not_null(tallies, "fecha", "pais")
    return valid_tallies.groupBy("fecha", "pais").agg(
        F.sum("events").alias("total_eventos_noticiosos")
    )


def rank_daily_top_countries(daily_counts: DataFrame, k: int = 10) -> DataFrame:
    """Rank the top ``k`` countries per day from :func:`count_daily_country_events`, breaking ties by country code."""
    return top_k_per_group(
        daily_counts, ["fecha"], [F.desc("total_eventos_noticiosos"), "pais"], k
    )


def rank_least_active_countries(tallies: DataFrame, k: int = 10) -> DataFrame:
    """Rank the ``k`` countries with the lowest nonzero event counts, breaking ties by country code."""
    counts = (
        filter_not_null(tallies, "pais")
        .groupBy("pais")
        .agg(F.sum("events").alias("total_eventos"))
    )
    return ranked_top_k(counts, ["total_eventos", "pais"], k)


def compute_mentions_per_event(tallies: DataFrame) -> DataFrame:
    """Return event count, mention count and mentions per event by country, using source-reported mention counts."""
    return (
        filter_contributing_tallies(tallies, "covered", "pais")
        .groupBy("pais")
        .agg(
            F.sum("covered").alias("total_eventos"),
            F.sum("mentions").alias("total_menciones"),
            pooled_mean("mentions", "covered").alias("razon_menciones_por_evento"),
        )
    )


def count_regional_event_types(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Count events per world region and root code."""
    keys = ("actiongeo_countrycode", "eventrootcode")
    country_counts = count_by(filter_not_null(events, *keys), keys, "total_eventos")
    counts_with_region = with_region(country_counts, regions, "actiongeo_countrycode")
    return sum_by(
        counts_with_region, ["region_mundo", "eventrootcode"], "total_eventos"
    )


def get_event_countries(events: DataFrame) -> DataFrame:
    """Return distinct pairs of event ID and country (``pais``), with each pair's row count as ``copies``."""
    valid_events = filter_not_null(events, "globaleventid", "actiongeo_countrycode")
    return count_by(
        valid_events,
        ["globaleventid", F.col("actiongeo_countrycode").alias("pais")],
        "copies",
    )


def with_hashed_outlets(mentions: DataFrame) -> DataFrame:
    """Replace outlet names with hashes, which are sufficient for sketches and cheaper to shuffle."""
    return filter_not_null(mentions, "mentionsourcename").withColumn(
        "mentionsourcename", hash_or_null("mentionsourcename")
    )


def count_outlet_mentions(mentions: DataFrame) -> DataFrame:
    """Count ``mentions`` per event and outlet, reducing a hot event key to one row per outlet to limit join skew."""
    keys = ("globaleventid", "mentionsourcename")
    return count_by(filter_not_null(mentions, *keys), keys, "mentions")


def _with_diversity_index(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "*", "medios_distintos / total_eventos AS indice_diversidad_fuentes"
    )


def compute_outlet_diversity(mentions: DataFrame, events: DataFrame) -> DataFrame:
    """Return distinct outlets, mentions, distinct events and outlets per event for each country.

    Events are counted from the subtotal rows (null outlet) produced by the grouping sets. A second distinct
    count would make Spark triple all rows, and a window would sort all rows of a hot event key in one task.
    """
    keys = ["globaleventid", "mentionsourcename"]
    with_subtotals = (
        filter_not_null(mentions, *keys)
        .groupingSets([keys, keys[:1]], *keys)
        .agg(F.count("*").alias("mentions"))
    )
    is_subtotal = F.isnull("mentionsourcename")
    counts = (
        with_subtotals.join(get_event_countries(events), "globaleventid")
        .groupBy("pais")
        .agg(
            F.count_distinct("mentionsourcename").alias("medios_distintos"),
            F.sum(F.when(is_subtotal, F.col("mentions") * F.col("copies"))).alias(
                "total_menciones"
            ),
            F.count_if(is_subtotal).alias("total_eventos"),
        )
    )
    return _with_diversity_index(counts)


def build_diversity_sketches(
    mentions: DataFrame, event_countries: DataFrame, *period_cols: str
) -> DataFrame:
    """Return mention counts and mergeable HLL sketches of ``outlets`` and ``events`` by ``period_cols`` and country.

    Outlets are pre-aggregated into sketches, reducing mentions to one row per event and period before the join.
    """
    event_sketches = (
        filter_not_null(with_hashed_outlets(mentions), "globaleventid", *period_cols)
        .groupBy("globaleventid", *period_cols)
        .agg(
            F.count("*").alias("mentions"),
            distinct_sketch("mentionsourcename").alias("outlets"),
        )
    )
    return (
        event_sketches.join(event_countries, "globaleventid")
        .groupBy(*period_cols, "pais")
        .agg(
            F.sum(F.col("mentions") * F.col("copies")).alias("total_menciones"),
            F.hll_union_agg("outlets").alias("outlets"),
            distinct_sketch("globaleventid").alias("events"),
        )
    )


def estimate_diversity(sketches: DataFrame, *period_cols: str) -> DataFrame:
    """Estimate the :func:`compute_outlet_diversity` columns from the output of :func:`build_diversity_sketches`."""
    outlet_count = F.hll_sketch_estimate("outlets").alias("medios_distintos")
    event_count = F.hll_sketch_estimate("events").alias("total_eventos")
    return _with_diversity_index(
        sketches.select(
            *period_cols, "pais", outlet_count, "total_menciones", event_count
        )
    )


def top_countries_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries per day by event count."""
    return rank_daily_top_countries(
        count_daily_country_events(read_tallies(spark, data_dir))
    )


def least_newsworthy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the fewest events."""
    return rank_least_active_countries(read_tallies(spark, data_dir)).drop("ranking")


def least_newsworthy_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the fewest events, ranked by ascending event count."""
    return rank_least_active_countries(read_tallies(spark, data_dir))


def media_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mentions per event for each country."""
    return compute_mentions_per_event(read_tallies(spark, data_dir))


def event_type_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type and world region."""
    return count_regional_event_types(
        read_events(spark, data_dir), read_regions(spark, data_dir)
    )


def source_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of distinct outlets to mentioned events for each country."""
    return compute_outlet_diversity(
        read_mentions(spark, data_dir), read_events(spark, data_dir)
    )


def source_diversity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ratio of distinct outlets to mentioned events for each country using HLL sketches."""
    event_countries = get_event_countries(read_events(spark, data_dir))
    return estimate_diversity(
        build_diversity_sketches(read_mentions(spark, data_dir), event_countries)
    )
