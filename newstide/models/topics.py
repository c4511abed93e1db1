"""Topic modeling of article themes using latent Dirichlet allocation (LDA)."""

from pyspark.ml.clustering import LDAModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.functions.packed import (
    count_occurrences,
    split_packed_list,
    place_countries,
)
from newstide.models.artifacts import save_model
from newstide.models.lda import fit_lda
from newstide.operators.grouping import repartition_for_parallelism, sum_by
from newstide.scratch import materialize
from newstide.session import create_local_dataframe
from newstide.sources.regions import with_region
from newstide.sources.tables import read_articles, read_regions

TOPIC_MIX_SCHEMA = "region_mundo string, anio string, topic int, top_themes string, articles double, share double"

THEMES_PER_LABEL = 5

# Number of expectation maximization (EM) iterations, each a full pass over the articles.
MAX_ITERATIONS = 30

# Just above EM's lower bound of 1, so that a single topic can dominate an article.
CONCENTRATION = 1.05


def _build_topic_labels(
    spark: SparkSession, model: LDAModel, vocabulary: list[str]
) -> DataFrame:
    """Label each topic with its most probable themes."""
    topics = model.describeTopics(THEMES_PER_LABEL).collect()
    labels = [
        (row.topic, "|".join(vocabulary[index] for index in row.termIndices))
        for row in topics
    ]
    return create_local_dataframe(spark, labels, "topic int, top_themes string")


def compute_regional_topic_shares(
    articles: DataFrame, regions: DataFrame, topics: int = 8, output: str | None = None
) -> DataFrame:
    """Fit an LDA model on all articles and themes and return each topic's ``share`` by region and year.

    Each article is split proportionally across its locations and topics, and the ``articles`` column sums those
    fractions. Shares sum to 1 per region and year. If ``output`` is set, the vocabulary and model are saved there.
    """
    spark = articles.sparkSession
    deduplicated = articles.select(
        "gkgrecordid", "date", "themes", "locations"
    ).distinct()
    documents = deduplicated.select(
        F.substring(F.col("date").cast("string"), 1, 4).alias("anio"),
        F.array_distinct(split_packed_list("themes")).alias("themes"),
        place_countries("locations").alias("places"),
    )
    documents = materialize(
        repartition_for_parallelism(documents.filter("size(themes) > 0")), "articles"
    )
    vocab_size = documents.select(F.explode("themes")).distinct().count()
    if not vocab_size:
        return create_local_dataframe(spark, [], TOPIC_MIX_SCHEMA)

    vectorizer = CountVectorizer(
        inputCol="themes", outputCol="features", vocabSize=vocab_size
    ).fit(documents)
    vectors = vectorizer.transform(documents)
    model = fit_lda(vectors, vocab_size, topics, MAX_ITERATIONS, CONCENTRATION, seed=1)
    if output:
        save_model(vectorizer, output, "theme_vocabulary")
        save_model(model, output, "theme_topics")

    fractions = (
        model.transform(vectors.filter("size(places) > 0"))
        .select("anio", "places", vector_to_array("topicDistribution").alias("mix"))
        .withColumn("country", F.explode(F.array_distinct("places")))
        .withColumn(
            "placed", count_occurrences("places", F.col("country")) / F.size("places")
        )
        .select(
            "anio",
            "country",
            "placed",
            F.posexplode_outer("mix").alias("topic", "weight"),
        )
        .withColumn("articles", F.col("placed") * F.col("weight"))
    )
    country_totals = sum_by(
        fractions, ["country", "anio", "topic"], "placed", "articles"
    )
    enriched = with_region(country_totals, regions, "country")
    region_totals = sum_by(
        enriched, ["region_mundo", "anio", "topic"], "placed", "articles"
    )
    return region_totals.join(
        _build_topic_labels(spark, model, vectorizer.vocabulary), "topic"
    ).selectExpr(
        "region_mundo",
        "anio",
        "topic",
        "top_themes",
        "articles",
        "articles / placed AS share",
    )


def theme_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit eight broad topics and return their distribution by world region and year."""
    return compute_regional_topic_shares(
        read_articles(spark, data_dir), read_regions(spark, data_dir), output=output
    )
