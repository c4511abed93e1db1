"""Conflict analyses by location, actor and intensity. A conflict is an event with a negative Goldstein score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.functions.codes import is_conflict, is_international
from newstide.functions.stats import pooled_mean
from newstide.operators.grouping import filter_not_null, explode_columns, sum_by
from newstide.operators.timeline import tick_range_window
from newstide.plans.tallies import (
    filter_contributing_tallies,
    with_epoch_day,
    read_tallies,
)
from newstide.sources.regions import with_region
from newstide.sources.tables import read_events, read_regions

HEATMAP_SCHEMA = "fecha int, pais string, intensidad_promedio_conflicto double, total_eventos_conflicto bigint"

# Minimum baseline events and same-day conflicts for a surge. Below these, most alerts would be random noise.
SURGE_MIN_HISTORY = 20
SURGE_MIN_CONFLICTS = 3


def aggregate_heatmap_cells(tallies: DataFrame) -> DataFrame:
    """Sum ``conflicts`` and ``conflict_score`` per day and country. The sums can be re-aggregated."""
    keys = ("fecha", "pais")
    return sum_by(
        filter_contributing_tallies(tallies, "conflicts", *keys),
        keys,
        "conflicts",
        "conflict_score",
    )


def build_heatmap(cells: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive the mean score and conflict count from :func:`aggregate_heatmap_cells`, keeping ``extra_cols``."""
    return cells.select(
        "fecha",
        "pais",
        (F.col("conflict_score") / F.col("conflicts")).alias(
            "intensidad_promedio_conflicto"
        ),
        F.col("conflicts").alias("total_eventos_conflicto"),
        *extra_cols,
    )


def aggregate_grid_cells(
    events: DataFrame, cell_sizes: Sequence[int] = (1, 5, 30)
) -> DataFrame:
    """Return the conflict count and mean score per square grid cell, for each of the ``cell_sizes`` in degrees.

    Cells are keyed by their ``south`` and ``west`` edges. Events are aggregated once into 1-degree cells,
    which are then rolled up to the larger sizes.
    """
    latitude = F.col("actiongeo_lat")
    longitude = F.col("actiongeo_long")
    geolocated_conflicts = events.filter(
        is_conflict() & latitude.between(-90, 90) & longitude.between(-180, 180)
    )
    base_cells = geolocated_conflicts.groupBy(
        F.least(F.floor(latitude), F.lit(89)).alias("south"),
        F.least(F.floor(longitude), F.lit(179)).alias("west"),
    ).agg(F.count("*").alias("conflicts"), F.sum("goldsteinscale").alias("score"))
    return (
        base_cells.withColumn("degrees", F.explode(F.lit(list(cell_sizes))))
        .groupBy(
            "degrees",
            *(
                F.expr(f"int({edge} - pmod({edge}, degrees)) AS {edge}")
                for edge in ("south", "west")
            ),
        )
        .agg(
            F.sum("conflicts").alias("conflicts"),
            pooled_mean("score", "conflicts").alias("mean_score"),
        )
    )


def detect_surges(
    tallies: DataFrame, lookback_days: int = 28, min_z_score: float = 2.0
) -> DataFrame:
    """Detect days when a country's conflict rate is anomalously high compared with the previous ``lookback_days``.

    Comparing rates instead of counts avoids false alerts from weekends and outages. The baseline rate uses
    Laplace (add-one) smoothing, so it is never exactly 0 or 1.
    """
    daily_counts = with_epoch_day(
        sum_by(
            filter_contributing_tallies(tallies, "scored", "fecha", "pais"),
            ["fecha", "pais"],
            "scored",
            "conflicts",
        )
    )
    lookback_window = tick_range_window("pais", "day", -lookback_days, -1)
    baseline_count = F.sum("scored").over(lookback_window)
    with_baseline = daily_counts.withColumns(
        {
            "history": baseline_count,
            "usual": (F.sum("conflicts").over(lookback_window) + 1)
            / (baseline_count + 2),
        }
    )
    return (
        with_baseline.filter(
            (F.col("history") >= SURGE_MIN_HISTORY)
            & (F.col("conflicts") >= SURGE_MIN_CONFLICTS)
        )
        .selectExpr(
            "fecha",
            "pais",
            "scored AS events",
            "conflicts",
            "scored * usual AS expected_conflicts",
            "(conflicts - scored * usual) / sqrt(scored * usual * (1 - usual)) AS z_score",
        )
        .filter(F.col("z_score") >= min_z_score)
    )


def _severity_aggregates(
    count_alias: str, mean_alias: str, min_alias: str
) -> list[Column]:
    return [
        F.count("*").alias(count_alias),
        F.avg("goldsteinscale").alias(mean_alias),
        F.min("goldsteinscale").alias(min_alias),
    ]


def aggregate_by_country_pair(events: DataFrame) -> DataFrame:
    """Return the conflict count, mean score and minimum score per unordered pair of actor countries."""
    country_cols = ("actor1countrycode", "actor2countrycode")
    return (
        events.filter(is_conflict() & is_international())
        .groupBy(
            F.least(*country_cols).alias("pais_a"),
            F.greatest(*country_cols).alias("pais_b"),
        )
        .agg(
            *_severity_aggregates(
                "frecuencia_conflicto",
                "intensidad_promedio_goldstein",
                "mayor_intensidad_conflicto",
            )
        )
    )


def aggregate_by_religion(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the conflict count and mean score per world region and religion, counting events once per actor."""
    conflicts_with_country = filter_not_null(
        events.filter(is_conflict()), "actiongeo_countrycode"
    )
    country_totals = (
        explode_columns(
            conflicts_with_country,
            ["actor1religion1code", "actor2religion1code"],
            "religion",
        )
        .groupBy("actiongeo_countrycode", "religion")
        .agg(F.count("*").alias("entries"), F.sum("goldsteinscale").alias("score"))
    )
    return (
        with_region(country_totals, regions, "actiongeo_countrycode")
        .groupBy("region_mundo", "religion")
        .agg(
            F.sum("entries").alias("total_eventos_conflicto"),
            pooled_mean("score", "entries").alias("intensidad_promedio_conflicto"),
        )
    )


def aggregate_by_ethnicity(events: DataFrame) -> DataFrame:
    """Return the conflict count, mean score and minimum score per ethnic code, counting events once per actor."""
    actor_conflicts = explode_columns(
        events.filter(is_conflict()), ["actor1ethniccode", "actor2ethniccode"], "etnia"
    )
    agg_exprs = _severity_aggregates(
        "frecuencia_conflictos",
        "intensidad_promedio_conflicto",
        "maxima_intensidad_conflicto",
    )
    return actor_conflicts.filter("etnia != ''").groupBy("etnia").agg(*agg_exprs)


def count_by_score_sign(tallies: DataFrame) -> DataFrame:
    """Count scored events as ``Cooperacion`` or ``Conflicto``; categories with no events are omitted."""
    unpivot_expr = "stack(2, 'Cooperacion', scored - conflicts, 'Conflicto', conflicts) AS (tipo_evento, count)"
    return (
        sum_by(tallies, [], "scored", "conflicts")
        .selectExpr(unpivot_expr)
        .filter("count > 0")
    )


def conflict_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflict intensity and count per day and country."""
    return build_heatmap(aggregate_heatmap_cells(read_tallies(spark, data_dir)))


def conflict_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflict count and intensity per world map grid cell at three zoom levels."""
    return aggregate_grid_cells(read_events(spark, data_dir))


def conflict_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a country's conflict rate is unusually high relative to its four-week baseline."""
    return detect_surges(read_tallies(spark, data_dir))


def conflict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflict count and intensity per country pair."""
    return aggregate_by_country_pair(read_events(spark, data_dir))


def conflict_by_religion_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conflicts by actor religion and world region."""
    return aggregate_by_religion(
        read_events(spark, data_dir), read_regions(spark, data_dir)
    )


def conflict_by_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conflicts by actor ethnicity."""
    return aggregate_by_ethnicity(read_events(spark, data_dir))


def positive_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cooperation and conflict events."""
    return count_by_score_sign(read_tallies(spark, data_dir))
