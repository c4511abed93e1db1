"""The analytics job: twenty analyses of the three feeds, each published as its own result table."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from newstide.operators.profiling import compute_control_totals
from newstide.plans import actors, articles, conflict, coverage, escalation, tone
from newstide.plans.tallies import compute_event_tallies, roll_up
from newstide.scratch import Scratch, create_scratch_folder
from newstide.session import map_concurrently
from newstide.sinks.results import ResultSink
from newstide.sources.schemas import EVENTS, GKG, MENTIONS, Feed
from newstide.sources.tables import read_feed, read_regions

log = logging.getLogger(__name__)


def _memoize(compute: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Memoize ``compute`` with a lock so that it runs once while concurrent callers block."""
    lock, cached_compute = Lock(), cache(compute)

    def get_or_compute() -> DataFrame:
        with lock:
            return cached_compute()

    return get_or_compute


class AnalyticsInputs:
    """Input DataFrames shared by the analyses, each loaded or computed on first access.

    Eight analyses share one scan of the events through ``tallies``, and two share the ``hourly`` counts.
    Only those two produce large tables. Their input is range-partitioned by event id, so their output files are too.
    """

    def __init__(
        self,
        feed_reader: Callable[[Feed], DataFrame],
        regions: Callable[[], DataFrame],
        scratch: Scratch,
    ):
        self.events = _memoize(lambda: feed_reader(EVENTS))
        self.mentions = _memoize(lambda: feed_reader(MENTIONS))
        self.articles = _memoize(lambda: feed_reader(GKG))
        self.regions = _memoize(regions)
        self.tallies = _memoize(
            lambda: scratch.table(roll_up(compute_event_tallies(self.events())))
        )
        self.hourly = _memoize(
            lambda: scratch.table(
                escalation.count_hourly_mentions(self.mentions())
            ).repartitionByRange("globaleventid")
        )


@dataclass(frozen=True)
class ResultSpec:
    """Definition of a result table: its compute function and the lookup keys used by dashboards."""

    compute: Callable[[AnalyticsInputs], DataFrame]
    lookup_keys: tuple[str, ...]


# Result table definitions, keyed by the table names that dashboards depend on.
RESULT_SPECS = {
    "heatmap_conflictos": ResultSpec(
        lambda inputs: conflict.build_heatmap(
            conflict.aggregate_heatmap_cells(inputs.tallies())
        ),
        ("fecha", "pais"),
    ),
    "top10_paises_eventos_dia": ResultSpec(
        lambda inputs: coverage.rank_daily_top_countries(
            coverage.count_daily_country_events(inputs.tallies())
        ),
        ("fecha", "ranking"),
    ),
    "correlacion_avgtone_fuentes": ResultSpec(
        lambda inputs: tone.correlate_tone_with_sources(inputs.events()),
        ("total_eventos_analizados",),
    ),
    "cameo_region_mundo": ResultSpec(
        lambda inputs: coverage.count_regional_event_types(
            inputs.events(), inputs.regions()
        ),
        ("region_mundo", "eventrootcode"),
    ),
    "matriz_interaccion_actores": ResultSpec(
        lambda inputs: actors.count_role_interactions(inputs.events()),
        ("actor_origen", "actor_destino"),
    ),
    "cobertura_mediatica_pais": ResultSpec(
        lambda inputs: coverage.compute_mentions_per_event(inputs.tallies()), ("pais",)
    ),
    "tendencia_sentimiento_pais": ResultSpec(
        lambda inputs: tone.compute_daily_tone(inputs.tallies()), ("pais", "fecha")
    ),
    "conflictos_pares_paises": ResultSpec(
        lambda inputs: conflict.aggregate_by_country_pair(inputs.events()),
        ("pais_a", "pais_b"),
    ),
    "escalada_eventos_24h": ResultSpec(
        lambda inputs: escalation.with_active_hours_total(inputs.hourly()),
        ("globaleventid", "hora"),
    ),
    "conflictos_religion_region": ResultSpec(
        lambda inputs: conflict.aggregate_by_religion(
            inputs.events(), inputs.regions()
        ),
        ("region_mundo", "religion"),
    ),
    "top_temas_continente_anio": ResultSpec(
        lambda inputs: articles.rank_regional_themes(
            inputs.articles(), inputs.regions()
        ),
        ("region_mundo", "anio", "ranking"),
    ),
    "top_organizaciones_global_dia": ResultSpec(
        lambda inputs: articles.rank_daily_organizations(inputs.articles()),
        ("fecha", "ranking"),
    ),
    "tono_conflicto_ventana": ResultSpec(
        lambda inputs: tone.aggregate_tone_and_conflicts(inputs.tallies()), ("fecha",)
    ),
    "correlacion_tono_conflicto_ventana": ResultSpec(
        lambda inputs: tone.compute_same_day_correlation(inputs.tallies()),
        ("total_ventanas_analizadas",),
    ),
    "grafo_interacciones_paises": ResultSpec(
        lambda inputs: actors.build_country_edges(inputs.events()),
        ("pais_origen", "pais_destino", "tipo_relacion"),
    ),
    "diversidad_fuentes_pais": ResultSpec(
        lambda inputs: coverage.compute_outlet_diversity(
            inputs.mentions(), inputs.events()
        ),
        ("pais",),
    ),
    "frecuencia_conflictos_etnia": ResultSpec(
        lambda inputs: conflict.aggregate_by_ethnicity(inputs.events()), ("etnia",)
    ),
    "breaking_news_ultima_hora": ResultSpec(
        lambda inputs: escalation.get_first_hours(inputs.hourly()),
        ("globaleventid", "hora"),
    ),
    "eventos_positivos_negativos": ResultSpec(
        lambda inputs: conflict.count_by_score_sign(inputs.tallies()), ("tipo_evento",)
    ),
    "top10_paises_menos_noticiosos": ResultSpec(
        lambda inputs: coverage.rank_least_active_countries(inputs.tallies()).drop(
            "ranking"
        ),
        ("pais",),
    ),
}


def publish_results(
    spark: SparkSession,
    data_dir: str,
    sink: ResultSink,
    tables: Iterable[str] = tuple(RESULT_SPECS),
    regions: DataFrame | None = None,
    since: datetime | None = None,
    before: datetime | None = None,
) -> dict[str, DataFrame]:
    """Compute and overwrite the result ``tables`` and return them as read back from the sink.

    ``regions`` overrides the region lookup table in ``data_dir``. ``since`` and ``before`` filter the input by
    batch timestamp. Each run fully overwrites its tables, so an interrupted run is safe to retry.
    """
    tables = list(tables)
    feed_reader = partial(read_feed, spark, data_dir, since=since, before=before)
    with Scratch(spark, "analytics") as scratch:
        inputs = AnalyticsInputs(
            feed_reader,
            lambda: read_regions(spark, data_dir) if regions is None else regions,
            scratch,
        )

        def publish_table(table: str) -> DataFrame:
            result_df = RESULT_SPECS[table].compute(inputs)
            sink.write(
                table, result_df, RESULT_SPECS[table].lookup_keys, across_files=False
            )
            log.info("Published %s.", table)
            return sink.read(spark, table, result_df.schema)

        return dict(zip(tables, map_concurrently(spark, publish_table, tables)))


def publication_report(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and control total (sum of the count columns) for each published table."""
    return compute_control_totals(published, ["globaleventid"]).withColumnRenamed(
        "table_name", "result_table"
    )


def analytics_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all twenty result tables as Parquet and report their row counts and control totals."""
    sink = ResultSink(output or create_scratch_folder(spark, "results"))
    return publication_report(publish_results(spark, data_dir, sink))
