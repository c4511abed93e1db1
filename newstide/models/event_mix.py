"""Cluster countries by their distribution of event types."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.functions.codes import ROOT_CODES
from newstide.operators.grouping import count_by, filter_not_null
from newstide.scratch import materialize
from newstide.sources.tables import read_events

MIXES_PER_TASK = 100_000
MAX_FIT_ATTEMPTS = 50


def event_mixes(events: DataFrame, min_events: int) -> DataFrame:
    """Return the distribution over the 20 root codes (``mix``) for each country with at least ``min_events`` events."""
    valid_events = filter_not_null(events, "actiongeo_countrycode").filter(
        F.col("eventrootcode").isin(*ROOT_CODES)
    )
    counts = count_by(
        valid_events,
        [F.col("actiongeo_countrycode").alias("pais"), "eventrootcode"],
        "events",
    )
    shares = ", ".join(
        f"sum(IF(eventrootcode = '{code}', events, 0)) / sum(events)"
        for code in ROOT_CODES
    )
    mixes = counts.groupBy("pais").agg(
        F.sum("events").alias("total_eventos"), F.expr(f"array({shares}) AS mix")
    )
    return mixes.filter(F.col("total_eventos") >= min_events)


def _to_ml_input(mixes: DataFrame) -> DataFrame:
    return mixes.withColumn("features", array_to_vector("mix"))


def _fit_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Run k-means to convergence, retrying with the next seed if any cluster is empty."""
    for seed in range(MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=k, seed=seed, weightCol="countries", maxIter=1000, tol=1e-12
        ).fit(_to_ml_input(points))
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means left a cluster empty in each of {MAX_FIT_ATTEMPTS} attempts."
    )


def cluster_by_event_mix(
    events: DataFrame, k: int = 5, min_events: int = 20
) -> DataFrame:
    """Group countries into ``k`` clusters by event mix, or one per distinct mix if there are fewer than ``k``.

    Each cluster is labelled with its smallest country code, and ``distance`` is the Euclidean distance to its centroid.
    Mixes are partitioned and sorted by value before the seeded fit, so results don't depend on the input's layout.
    """
    mixes = materialize(event_mixes(events, min_events), "mixes")
    distinct_mixes = count_by(mixes, ["mix"], "countries")
    num_distinct = distinct_mixes.count()
    if num_distinct > k:
        points = distinct_mixes.repartition(
            math.ceil(num_distinct / MIXES_PER_TASK), "mix"
        ).sortWithinPartitions("mix")
        assignments = _fit_kmeans(points, k).transform(_to_ml_input(mixes))
    else:
        assignments = mixes.withColumn("prediction", F.col("mix"))

    centroid = F.expr(
        f"array({', '.join(f'avg(mix[{position}])' for position in range(len(ROOT_CODES)))})"
    )
    clusters = assignments.groupBy("prediction").agg(
        F.min("pais").alias("cluster"), centroid.alias("centre")
    )
    distance = "sqrt(aggregate(zip_with(mix, centre, (x, c) -> (x - c) * (x - c)), 0D, (total, term) -> total + term))"
    labelled = assignments.join(clusters, "prediction")
    return labelled.selectExpr(
        "pais", "total_eventos", "cluster", f"{distance} AS distance"
    )


def country_event_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into up to five clusters with a similar mix of event types."""
    return cluster_by_event_mix(read_events(spark, data_dir))
