"""Serving layer for published results: the SQL catalog, a dashboard query over it, and key lookups."""

import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.jobs.analytics import RESULT_SPECS, publish_results
from newstide.operators.grouping import sum_by
from newstide.operators.profiling import describe_tables, count_table_rows
from newstide.operators.ranking import top_k
from newstide.plans.escalation import escalation_rows24
from newstide.scratch import create_scratch_folder
from newstide.sinks.catalog import register_tables, get_registered_tables
from newstide.sinks.results import ResultSink

TIMELINES_TABLE = "escalada_eventos_24h"

# Maps the dashboard query's parameter names to result tables.
DASHBOARD_TABLES = {
    "coverage": "cobertura_mediatica_pais",
    "diversity": "diversidad_fuentes_pais",
    "heatmap": "heatmap_conflictos",
    "sentiment": "tendencia_sentimiento_pais",
    "leaders": "top10_paises_eventos_dia",
}

COUNTRY_SUMMARY_SQL = """
WITH conflicts AS (
    SELECT pais, sum(total_eventos_conflicto) AS conflicts FROM IDENTIFIER(:heatmap) GROUP BY pais
), tones AS (
    SELECT pais, sum(avg_tone_ventana * total_eventos) / sum(total_eventos) AS tone
    FROM IDENTIFIER(:sentiment)
    GROUP BY pais
), top_days AS (
    SELECT pais, count(*) AS days FROM IDENTIFIER(:leaders) GROUP BY pais
)
SELECT pais,
       coverage.total_eventos,
       coverage.razon_menciones_por_evento,
       coalesce(diversity.medios_distintos, 0) AS medios_distintos,
       coalesce(conflicts.conflicts, 0) AS total_eventos_conflicto,
       tones.tone AS tono_promedio,
       coalesce(top_days.days, 0) AS dias_en_top10
FROM IDENTIFIER(:coverage) AS coverage
LEFT JOIN IDENTIFIER(:diversity) AS diversity USING (pais)
LEFT JOIN conflicts USING (pais)
LEFT JOIN tones USING (pais)
LEFT JOIN top_days USING (pais)
"""


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """List every column of the tables registered in ``database``, with each table's row count."""
    tables = get_registered_tables(spark, database)
    return describe_tables(tables, count_table_rows(tables)).withColumnRenamed(
        "table_name", "result_table"
    )


def country_summary(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per country from five result tables registered in ``database``, without reading raw data."""
    return spark.sql(
        COUNTRY_SUMMARY_SQL,
        {param: f"{database}.{table}" for param, table in DASHBOARD_TABLES.items()},
    )


def get_event_timelines(timelines: DataFrame, event_ids: Collection[int]) -> DataFrame:
    """Filter the published timelines to ``event_ids``. Predicate pushdown skips non-matching row groups."""
    return timelines.filter(F.col("globaleventid").isin(list(event_ids)))


def _publish_and_register(
    spark: SparkSession, data_dir: str, output: str | None, tables: Iterable[str]
) -> str:
    """Publish ``tables`` and register them in a database whose name is derived from the output location."""
    sink = ResultSink(output or create_scratch_folder(spark, "results"))
    database = f"results_{uuid.uuid5(uuid.NAMESPACE_URL, sink.location).hex[:12]}"
    register_tables(
        spark, sink, publish_results(spark, data_dir, sink, tables), database
    )
    return database


def dashboard_catalog_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and register the twenty result tables, and return their catalog schemas and row counts."""
    return describe_database(
        spark, _publish_and_register(spark, data_dir, output, RESULT_SPECS)
    )


def country_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish five result tables and summarize them by country in SQL."""
    return country_summary(
        spark, _publish_and_register(spark, data_dir, output, DASHBOARD_TABLES.values())
    )


def result_lookup_by_key(
    spark: SparkSession, data_dir: str, output: str | None = None, events: int = 10
) -> DataFrame:
    """Publish hourly timelines clustered by event and hour, and look up the most mentioned events (ten by default)."""
    sink = ResultSink(output or create_scratch_folder(spark, "results"))
    timelines = escalation_rows24(spark, data_dir)
    sink.write(TIMELINES_TABLE, timelines, RESULT_SPECS[TIMELINES_TABLE].lookup_keys)
    published = sink.read(spark, TIMELINES_TABLE, timelines.schema)
    totals = sum_by(published, ["globaleventid"], "menciones_hora")
    top_events = top_k(
        totals, [F.desc("menciones_hora"), "globaleventid"], events
    ).collect()
    return get_event_timelines(published, [row.globaleventid for row in top_events])
