"""Text report of the published results. Tables with a ranking measure are sorted by it in descending order."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from newstide.files import write_text
from newstide.jobs.analytics import RESULT_SPECS, publish_results
from newstide.jobs.report import ROWS_SHOWN
from newstide.scratch import create_scratch_folder
from newstide.session import create_local_dataframe, map_concurrently
from newstide.sinks.results import ResultSink
from newstide.text import format_table

REPORT_FILE = "results_report.txt"
RANKING_SCHEMA = "result_table string, position int, row_key string, measure double"


@dataclass(frozen=True)
class RankingSpec:
    """A table's source ``query``, its ranking ``measure``, and the ``key`` that identifies rows and breaks ties."""

    query: str
    measure: str
    key: tuple[str, ...]


RANKING_SPECS = {
    "cobertura_mediatica_pais": RankingSpec(
        "media_coverage", "razon_menciones_por_evento", ("pais",)
    ),
    "conflictos_pares_paises": RankingSpec(
        "conflict_pairs", "frecuencia_conflicto", ("pais_a", "pais_b")
    ),
    "escalada_eventos_24h": RankingSpec(
        "escalation_rows24", "menciones_24h", ("globaleventid", "hora")
    ),
    "grafo_interacciones_paises": RankingSpec(
        "interaction_graph",
        "peso_arista",
        ("pais_origen", "pais_destino", "tipo_relacion"),
    ),
    "diversidad_fuentes_pais": RankingSpec(
        "source_diversity", "medios_distintos", ("pais",)
    ),
    "frecuencia_conflictos_etnia": RankingSpec(
        "conflict_by_ethnicity", "frecuencia_conflictos", ("etnia",)
    ),
    "breaking_news_ultima_hora": RankingSpec(
        "breaking_first_hour", "menciones_en_hora", ("globaleventid",)
    ),
}


def sort_for_display(df: DataFrame, name: str) -> DataFrame:
    """Order a published table or ranked query for preview. Taking only the top rows avoids a full sort."""
    for table, spec in RANKING_SPECS.items():
        if name in (table, spec.query):
            return df.orderBy(F.desc(spec.measure), *spec.key)
    return df.orderBy(*RESULT_SPECS[name].lookup_keys) if name in RESULT_SPECS else df


def fetch_top_rows(
    spark: SparkSession, sink: ResultSink
) -> dict[str, tuple[list[str], list[Row]]]:
    """Fetch the column names and top rows of each published table."""

    def fetch_preview(table: str) -> tuple[list[str], list[Row]]:
        df = sink.read(spark, table)
        return df.columns, sort_for_display(df, table).take(ROWS_SHOWN)

    return dict(zip(RESULT_SPECS, map_concurrently(spark, fetch_preview, RESULT_SPECS)))


def format_report(previews: dict[str, tuple[list[str], list[Row]]]) -> str:
    """Format the output of :func:`fetch_top_rows` as numbered text tables."""
    return "\n".join(
        f"[{n}] {table}\n\n{format_table(*previews[table])}\n"
        for n, table in enumerate(previews, 1)
    )


def ranked_results_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the twenty result tables, write the report, and return the top rows of the seven ranked tables."""
    sink = ResultSink(output or create_scratch_folder(spark, "results"))
    publish_results(spark, data_dir, sink)
    previews = fetch_top_rows(spark, sink)
    write_text(spark, f"{sink.location}/{REPORT_FILE}", format_report(previews))
    ranked_rows = [
        (
            table,
            position,
            "|".join(_format_key(row[column]) for column in spec.key),
            float(row[spec.measure]),
        )
        for table, spec in RANKING_SPECS.items()
        for position, row in enumerate(previews[table][1], start=1)
    ]
    return create_local_dataframe(spark, ranked_rows, RANKING_SCHEMA)


def _format_key(value: object) -> str:
    return f"{value:%Y%m%d%H%M%S}" if isinstance(value, datetime) else str(value)
