"""Coverage tone trends, and same-day and lagged correlations between tone and conflict counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.functions.stats import MEAN_TOLERANCE, pearson, pooled_mean
from newstide.operators.grouping import filter_not_null
from newstide.operators.timeline import tick_range_window, with_next_tick
from newstide.plans.tallies import (
    filter_contributing_tallies,
    with_epoch_day,
    read_tallies,
)
from newstide.sources.tables import read_events


def correlate_tone_with_sources(events: DataFrame) -> DataFrame:
    """Return one row with the correlation between tone and source count, the event count and both means."""
    return filter_not_null(events, "avgtone", "numsources").select(
        pearson("avgtone", "numsources").alias("correlacion_avgtone_fuentes"),
        F.count("*").alias("total_eventos_analizados"),
        F.avg("avgtone").alias("promedio_avgtone"),
        F.avg("numsources").alias("promedio_fuentes"),
    )


def compute_daily_tone(tallies: DataFrame) -> DataFrame:
    """Return the mean tone and the number of events with a non-null tone, per day and country."""
    return (
        filter_contributing_tallies(tallies, "toned", "fecha", "pais")
        .groupBy("fecha", "pais")
        .agg(
            pooled_mean("tone", "toned").alias("avg_tone_ventana"),
            F.sum("toned").alias("total_eventos"),
        )
    )


def compute_rolling_tone(tallies: DataFrame, days: int = 7) -> DataFrame:
    """Return each country's daily tone and its trailing mean over ``days`` calendar days, ignoring missing days."""
    daily_tone = with_epoch_day(compute_daily_tone(tallies)).withColumnRenamed(
        "avg_tone_ventana", "avg_tone_diario"
    )
    rolling_window = tick_range_window("pais", "day", 1 - days, 0)
    return daily_tone.withColumn(
        "avg_tone_movil", F.avg("avg_tone_diario").over(rolling_window)
    ).drop("day")


def aggregate_tone_and_conflicts(tallies: DataFrame, *keys: str) -> DataFrame:
    """Return mean tone, conflict count and event count by day and ``keys``, for events with a tone and a score."""
    return (
        filter_contributing_tallies(tallies, "rated", "fecha", *keys)
        .groupBy("fecha", *keys)
        .agg(
            pooled_mean("rated_tone", "rated").alias("tono_promedio_ventana"),
            F.sum("rated_conflicts").alias("conflictos_ventana"),
            F.sum("rated").alias("total_eventos_ventana"),
        )
    )


def compute_same_day_correlation(tallies: DataFrame) -> DataFrame:
    """Correlate global daily tone with the same day's conflict count."""
    correlation = pearson("tono_promedio_ventana", "conflictos_ventana", MEAN_TOLERANCE)
    return aggregate_tone_and_conflicts(tallies).select(
        correlation.alias("correlacion_tono_conflictos_ventana"),
        F.count("*").alias("total_ventanas_analizadas"),
    )


def pair_with_next_day_conflicts(tallies: DataFrame) -> DataFrame:
    """Return each valid date's tone and conflict count with the next calendar day's conflict count."""
    daily_df = with_epoch_day(aggregate_tone_and_conflicts(tallies)).selectExpr(
        "day",
        "fecha",
        "tono_promedio_ventana AS tono_promedio_hoy",
        "conflictos_ventana AS conflictos_hoy",
    )
    return with_next_tick(daily_df, "day", "conflictos_hoy", "conflictos_manana").drop(
        "day"
    )


def compute_next_day_correlation(tallies: DataFrame) -> DataFrame:
    """Correlate global daily tone with the next day's conflict count."""
    correlation = pearson("tono_promedio_hoy", "conflictos_manana", MEAN_TOLERANCE)
    return filter_not_null(
        pair_with_next_day_conflicts(tallies), "conflictos_manana"
    ).select(
        correlation.alias("correlacion_tono_hoy_conflicto_manana"),
        F.count("*").alias("total_datos_analizados"),
    )


def compute_lagged_correlations(tallies: DataFrame, max_lag: int = 7) -> DataFrame:
    """Correlate each country's daily tone with its conflict count 0 to ``max_lag`` calendar days later."""
    conflicts_by_lag = (
        F.max("conflictos_ventana").over(tick_range_window("pais", "day", lag, lag))
        for lag in range(max_lag + 1)
    )
    lagged_pairs = (
        with_epoch_day(aggregate_tone_and_conflicts(tallies, "pais"))
        .withColumn("later", F.array(*conflicts_by_lag))
        .select(
            "pais",
            "tono_promedio_ventana",
            F.posexplode("later").alias("lag_days", "conflicts"),
        )
    )
    correlation = pearson("tono_promedio_ventana", "conflicts", MEAN_TOLERANCE)
    return (
        filter_not_null(lagged_pairs, "conflicts")
        .groupBy("pais", "lag_days")
        .agg(F.count("*").alias("day_pairs"), correlation.alias("correlation"))
    )


def tone_source_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between event tone and source count."""
    return correlate_tone_with_sources(read_events(spark, data_dir))


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily mean tone."""
    return compute_daily_tone(read_tallies(spark, data_dir))


def sentiment_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily tone with its seven-day moving average."""
    return compute_rolling_tone(read_tallies(spark, data_dir))


def tone_conflict_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global mean tone and conflict count per day."""
    return aggregate_tone_and_conflicts(read_tallies(spark, data_dir))


def tone_conflict_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between daily tone and the same day's conflict count."""
    return compute_same_day_correlation(read_tallies(spark, data_dir))


def tone_conflict_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's tone and conflict count with the next day's conflict count."""
    return pair_with_next_day_conflicts(read_tallies(spark, data_dir))


def tone_predicts_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between daily tone and the next day's conflict count."""
    return compute_next_day_correlation(read_tallies(spark, data_dir))


def tone_conflict_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's correlation between tone and conflict counts up to a week later."""
    return compute_lagged_correlations(read_tallies(spark, data_dir))
