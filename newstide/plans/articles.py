"""Article theme and named entity analyses. Packed list items are compared as is, without normalization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.functions.codes import is_conflict
from newstide.functions.packed import (
    count_occurrences,
    split_packed_list,
    place_countries,
)
from newstide.functions.stamps import parse_date_key, timestamp_to_date_key
from newstide.operators.frequent import find_frequent_pairs, find_heavy_hitters
from newstide.operators.grouping import count_by, filter_not_null, sum_by
from newstide.operators.joins import join_summary
from newstide.operators.ranking import top_k_per_group
from newstide.operators.timeline import tick_range_window
from newstide.plans.coverage import get_event_countries
from newstide.scratch import materialize
from newstide.sources.regions import with_region
from newstide.sources.tables import (
    read_articles,
    read_events,
    read_mentions,
    read_regions,
)


def _extract_period(digits: int) -> Column:
    """Return the year (4 digits) or day (8 digits) prefix of the article timestamp as an unvalidated string."""
    return F.substring(F.col("date").cast("string"), 1, digits)


def rank_regional_themes(
    articles: DataFrame, regions: DataFrame, k: int = 10
) -> DataFrame:
    """Rank the ``k`` most frequent themes per region and year, counting a theme once per article location.

    Locations are first reduced to a weight per country to avoid duplicating themes for every location. Themes are
    exploded last, directly into the partial aggregation, whose size is bounded by regions times themes.
    """
    country_weights = (
        filter_not_null(articles, "themes", "locations")
        .select(
            _extract_period(4).alias("anio"),
            split_packed_list("themes").alias("themes"),
            place_countries("locations").alias("all"),
        )
        .withColumn("country", F.explode(F.array_distinct("all")))
        .select(
            "anio",
            "themes",
            "country",
            count_occurrences("all", F.col("country")).alias("frecuencia"),
        )
    )
    weighted_themes = with_region(country_weights, regions, "country").withColumn(
        "tema", F.explode_outer("themes")
    )
    regional_counts = sum_by(
        filter_not_null(weighted_themes, "tema"),
        ["region_mundo", "anio", "tema"],
        "frecuencia",
    )
    return top_k_per_group(
        regional_counts, ["region_mundo", "anio"], [F.desc("frecuencia"), "tema"], k
    )


def _explode_names(articles: DataFrame, packed_col: str, output_col: str) -> DataFrame:
    dated_articles = filter_not_null(articles, packed_col).withColumn(
        "fecha", _extract_period(8)
    )
    return dated_articles.select(
        "fecha", F.explode(split_packed_list(packed_col)).alias(output_col)
    )


def rank_daily_names(
    articles: DataFrame, packed_col: str, output_col: str, k: int = 10
) -> DataFrame:
    """Rank the ``k`` most frequent items of ``packed_col`` per day as ``output_col``, breaking ties by name."""
    counts = count_by(
        _explode_names(articles, packed_col, output_col),
        ["fecha", output_col],
        "total_menciones",
    )
    return top_k_per_group(
        counts, ["fecha"], [F.desc("total_menciones"), output_col], k
    )


def rank_daily_organizations(articles: DataFrame, k: int = 10) -> DataFrame:
    """Rank the ``k`` most mentioned organizations per day."""
    return rank_daily_names(articles, "organizations", "organizacion", k)


def rank_trending_themes(articles: DataFrame, k: int = 10) -> DataFrame:
    """Rank the top ``k`` themes per valid date by increase in article count over the prior week's daily mean.

    The mean only includes days on which the feed has articles (``days_before``), so neither the start of the feed
    nor an outage looks like an increase. Dates with no such day in the prior week are omitted.
    """
    dated_articles = filter_not_null(
        articles.withColumn("fecha", timestamp_to_date_key("date")), "fecha"
    )
    epoch_day = F.unix_date(parse_date_key("fecha"))
    following_days = (
        dated_articles.select("fecha")
        .distinct()
        .select(F.explode(F.sequence(epoch_day + 1, epoch_day + 7)).alias("day"))
    )
    article_themes = filter_not_null(dated_articles, "themes").select(
        "fecha", F.explode(F.array_distinct(split_packed_list("themes"))).alias("tema")
    )
    daily_counts = count_by(article_themes, ["fecha", "tema"], "articles").withColumn(
        "day", epoch_day
    )
    prev_week_total = F.coalesce(
        F.sum("articles").over(tick_range_window("tema", "day", -7, -1)), F.lit(0)
    )
    baseline_day_counts = count_by(following_days, ["day"], "days_before")
    with_baseline = daily_counts.withColumn(
        "articles_week_before", prev_week_total
    ).join(baseline_day_counts, "day")
    trend_score = F.col("days_before") * F.col("articles") - F.col(
        "articles_week_before"
    )
    return top_k_per_group(
        with_baseline.drop("day").filter(trend_score > 0),
        ["fecha"],
        [trend_score.desc(), "tema"],
        k,
    )


def find_frequent_organizations(
    articles: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Estimate mention counts for organizations with at least ``min_share`` of all organization mentions."""
    heavy_hitters = find_heavy_hitters(
        _explode_names(articles, "organizations", "organizacion"),
        "organizacion",
        min_share,
    )
    return heavy_hitters.toDF("organizacion", "estimated_mentions", "total_pieces")


def build_organization_network(articles: DataFrame, min_records: int = 2) -> DataFrame:
    """Return organization pairs that co-occur in at least ``min_records`` distinct records."""
    records = (
        filter_not_null(articles, "organizations")
        .select("gkgrecordid", "organizations")
        .distinct()
    )
    pairs = find_frequent_pairs(
        records.select(split_packed_list("organizations").alias("names")),
        "names",
        min_records,
    )
    return pairs.withColumnsRenamed({"item_a": "org_a", "item_b": "org_b"})


def _get_article_countries(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return distinct (``url``, ``pais``) pairs mapping articles to the countries of the ``events`` they mention."""
    event_countries = (
        get_event_countries(events)
        .groupBy("globaleventid")
        .agg(F.collect_list("pais").alias("countries"))
    )
    event_summary = materialize(
        event_countries.join(
            count_by(mentions, ["globaleventid"], "size"), "globaleventid"
        ),
        "events",
    )
    event_urls = mentions.selectExpr(
        "globaleventid", "mentionidentifier AS url"
    ).filter("url != ''")
    url_countries = join_summary(event_urls, event_summary, "globaleventid", "size")
    return url_countries.select("url", F.explode("countries").alias("pais")).distinct()


def rank_conflict_themes(
    events: DataFrame, mentions: DataFrame, articles: DataFrame, k: int = 10
) -> DataFrame:
    """Rank the top ``k`` themes per country by the number of distinct articles about its conflicts.

    Countries and themes are each deduplicated per article before the join, so a URL contributes at most one row
    per (country, theme) pair regardless of how many records and mentions it has.
    """
    article_countries = _get_article_countries(events.filter(is_conflict()), mentions)
    article_themes = articles.select(
        F.col("documentidentifier").alias("url"),
        F.explode(split_packed_list("themes")).alias("tema"),
    )
    # Use a sort-merge join: Spark estimates exploded lists at their packed size and could broadcast too much data.
    counts = count_by(
        article_countries.join(article_themes.distinct().hint("merge"), "url"),
        ["pais", "tema"],
        "articles",
    )
    return top_k_per_group(counts, ["pais"], [F.desc("articles"), "tema"], k)


def top_themes_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten themes per world region and year."""
    return rank_regional_themes(
        read_articles(spark, data_dir), read_regions(spark, data_dir)
    )


def top_organizations_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned organizations per day."""
    return rank_daily_organizations(read_articles(spark, data_dir))


def top_persons_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned people per day."""
    return rank_daily_names(read_articles(spark, data_dir), "persons", "persona")


def trending_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten themes per day with the largest increase over the prior week."""
    return rank_trending_themes(read_articles(spark, data_dir))


def frequent_organizations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return organizations with at least 0.2% of all mentions, estimated with a sketch."""
    return find_frequent_organizations(read_articles(spark, data_dir))


def organization_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return organizations that repeatedly co-occur as an undirected edge list."""
    return build_organization_network(read_articles(spark, data_dir))


def conflict_themes_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten themes in articles about each country's conflicts."""
    feeds = (
        reader(spark, data_dir)
        for reader in (read_events, read_mentions, read_articles)
    )
    return rank_conflict_themes(*feeds)
