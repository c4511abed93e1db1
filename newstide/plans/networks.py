"""Graph analyses of countries and events: PageRank, community detection and story clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.operators.communities import detect_communities
from newstide.operators.components import connected_components
from newstide.operators.grouping import filter_not_null
from newstide.operators.joins import join_summary
from newstide.operators.pagerank import pagerank
from newstide.plans.actors import build_country_edges
from newstide.scratch import Scratch
from newstide.sources.tables import read_events, read_mentions


def compute_influence_scores(events: DataFrame) -> DataFrame:
    """Score countries by weighted PageRank, separately for the diplomatic and hostile networks."""
    edges = build_country_edges(events).selectExpr(
        "tipo_relacion AS graph",
        "pais_origen AS source",
        "pais_destino AS target",
        "peso_arista AS weight",
    )
    return pagerank(edges).toDF("tipo_relacion", "pais", "score")


def detect_blocs(events: DataFrame) -> DataFrame:
    """Detect communities (blocs) in the country cooperation graph, labeling each by its smallest country code."""
    cooperation_edges = build_country_edges(events.filter("goldsteinscale >= 0"))
    edges = cooperation_edges.selectExpr(
        "pais_origen AS a", "pais_destino AS b", "peso_arista AS weight"
    )
    return detect_communities(edges).toDF("pais", "strength", "bloc", "bloc_size")


def cluster_events_into_stories(mentions: DataFrame) -> DataFrame:
    """Assign each mentioned event to a story: a connected component of events linked by shared articles.

    An article's events are linked to its minimum event ID instead of pairwise, which yields the same components
    with one edge per mention.
    """
    valid_mentions = filter_not_null(mentions, "globaleventid")
    article_events = valid_mentions.filter("mentionidentifier != ''").selectExpr(
        "mentionidentifier AS url", "globaleventid AS a"
    )
    article_summary = article_events.groupBy("url").agg(
        F.min("a").alias("b"), F.max("a").alias("largest"), F.count("*").alias("size")
    )
    with Scratch(mentions.sparkSession, "stories") as scratch:
        multi_event_articles = scratch.table(
            article_summary.filter("b < largest").drop("largest")
        )
        components = connected_components(
            join_summary(article_events, multi_event_articles, "url", "size")
        )
    return (
        valid_mentions.selectExpr("globaleventid AS node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr(
            "node AS globaleventid",
            "coalesce(component, node) AS story_id",
            "coalesce(size, 1) AS story_size",
        )
    )


def country_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's PageRank centrality in the diplomatic and hostile networks."""
    return compute_influence_scores(read_events(spark, data_dir))


def diplomatic_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocs of countries that cooperate mostly with each other."""
    return detect_blocs(read_events(spark, data_dir))


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events into stories based on co-occurrence in articles."""
    return cluster_events_into_stories(read_mentions(spark, data_dir))
