"""Actor interaction analyses by role, country and world region."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstide.functions.codes import (
    ACTOR_TYPES,
    DIPLOMATIC,
    HOSTILE,
    actor_region,
    is_conflict,
    is_international,
)
from newstide.functions.stamps import parse_date_key
from newstide.operators.grouping import count_by, filter_not_null
from newstide.session import create_local_dataframe
from newstide.sources.tables import read_events


def count_role_interactions(
    events: DataFrame, roles: Sequence[str] = ACTOR_TYPES
) -> DataFrame:
    """Count events per ordered pair of actor ``roles``; pairs with no events are omitted."""
    role_pairs = events.selectExpr(
        "actor1type1code AS actor_origen", "actor2type1code AS actor_destino"
    )
    filtered_pairs = role_pairs.filter(
        role_pairs.actor_origen.isin(*roles) & role_pairs.actor_destino.isin(*roles)
    )
    return count_by(filtered_pairs, role_pairs.columns, "frecuencia_interaccion")


def build_role_matrix(
    events: DataFrame, roles: Sequence[str] = ACTOR_TYPES
) -> DataFrame:
    """Pivot :func:`count_role_interactions` to one row and one column per role, filling missing pairs with 0."""
    interactions = count_role_interactions(events, roles)
    zero_rows = create_local_dataframe(
        events.sparkSession,
        [(role, role, 0) for role in roles],
        interactions.schema.toDDL(),
    )

    def sum_for_target(role: str) -> Column:
        return F.sum(
            F.when(
                F.col("actor_destino") == role, F.col("frecuencia_interaccion")
            ).otherwise(0)
        )

    pivot_cols = (sum_for_target(role).alias(role.lower()) for role in roles)
    return interactions.unionByName(zero_rows).groupBy("actor_origen").agg(*pivot_cols)


def build_country_edges(events: DataFrame, *period_cols: Column) -> DataFrame:
    """Build directed diplomatic and hostile edges between countries, optionally grouped by ``period_cols``.

    Each edge is weighted by its event count and includes the mean Goldstein score.
    """
    edge_keys = (
        F.col("actor1countrycode").alias("pais_origen"),
        F.col("actor2countrycode").alias("pais_destino"),
        F.when(is_conflict(), HOSTILE).otherwise(DIPLOMATIC).alias("tipo_relacion"),
    )
    scored_events = filter_not_null(events.filter(is_international()), "goldsteinscale")
    return scored_events.groupBy(*period_cols, *edge_keys).agg(
        F.count("*").alias("peso_arista"),
        F.avg("goldsteinscale").alias("goldstein_promedio"),
    )


def classify_weekly_relations(events: DataFrame, min_events: int = 3) -> DataFrame:
    """Classify each country pair per week: hostile if most events are conflicts, otherwise diplomatic.

    Weeks start on Monday. ``turned`` is true if the relation changed from the previous week and both weeks
    have at least ``min_events`` events.
    """
    country_cols = ("actor1countrycode", "actor2countrycode")
    weekly_relations = (
        filter_not_null(events.filter(is_international()), "goldsteinscale")
        .groupBy(
            F.least(*country_cols).alias("pais_a"),
            F.greatest(*country_cols).alias("pais_b"),
            F.trunc(parse_date_key("sqldate"), "week").alias("week_start"),
        )
        .agg(F.count("*").alias("events"), F.count_if(is_conflict()).alias("conflicts"))
        .withColumn(
            "tipo_relacion",
            F.when(2 * F.col("conflicts") > F.col("events"), HOSTILE).otherwise(
                DIPLOMATIC
            ),
        )
    )
    eligible_relation = F.when(F.col("events") >= min_events, F.col("tipo_relacion"))
    prev_week_window = (
        Window.partitionBy("pais_a", "pais_b")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    has_changed = eligible_relation != F.max(eligible_relation).over(prev_week_window)
    return filter_not_null(weekly_relations, "week_start").withColumn(
        "turned", F.coalesce(has_changed, F.lit(False))
    )


def count_events_by_actor_region(events: DataFrame) -> DataFrame:
    """Count events per world region of the first actor."""
    region = actor_region(F.col("actor1countrycode")).alias("region_mundo")
    return count_by(events, [region], "total_eventos")


def actor_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions per ordered pair of the nine actor roles."""
    return count_role_interactions(read_events(spark, data_dir))


def actor_type_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interaction counts between actor roles as a 9x9 matrix."""
    return build_role_matrix(read_events(spark, data_dir))


def interaction_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diplomatic and hostile interactions between countries as a weighted, directed edge list."""
    return build_country_edges(read_events(spark, data_dir))


def relation_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly relations per country pair, flagging changes between cooperation and conflict."""
    return classify_weekly_relations(read_events(spark, data_dir))


def region_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by the world region of their first actor."""
    return count_events_by_actor_region(read_events(spark, data_dir))
