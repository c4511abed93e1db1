"""Tests for the result publishing, catalog registration and feed reporting jobs."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from newstide.jobs import analytics, chain, report, serving, verify
from newstide.queries import load_reference_sql
from newstide.sinks.catalog import register_tables
from newstide.sinks.results import ResultSink
from newstide.sources.schemas import EVENTS, FEEDS, GKG, MENTIONS
from tests.support import (
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    run_sql,
    settings,
    read_stored_rows,
    write_table,
)

# Maps each published table to the query that produces it.
PUBLISHED_QUERIES = {
    "heatmap_conflictos": "conflict_heatmap",
    "top10_paises_eventos_dia": "top_countries_per_day",
    "correlacion_avgtone_fuentes": "tone_source_correlation",
    "cameo_region_mundo": "event_type_by_region",
    "matriz_interaccion_actores": "actor_type_matrix",
    "cobertura_mediatica_pais": "media_coverage",
    "tendencia_sentimiento_pais": "sentiment_trend",
    "conflictos_pares_paises": "conflict_pairs",
    "escalada_eventos_24h": "escalation_rows24",
    "conflictos_religion_region": "conflict_by_religion_region",
    "top_temas_continente_anio": "top_themes_region_year",
    "top_organizaciones_global_dia": "top_organizations_day",
    "tono_conflicto_ventana": "tone_conflict_daily",
    "correlacion_tono_conflicto_ventana": "tone_conflict_corr",
    "grafo_interacciones_paises": "interaction_graph",
    "diversidad_fuentes_pais": "source_diversity",
    "frecuencia_conflictos_etnia": "conflict_by_ethnicity",
    "breaking_news_ultima_hora": "breaking_first_hour",
    "eventos_positivos_negativos": "positive_negative",
    "top10_paises_menos_noticiosos": "least_newsworthy",
}


def compute_totals(table: pa.Table) -> tuple[int, int]:
    count_columns = [
        name
        for name in table.schema.names
        if table[name].type == pa.int64() and name != "globaleventid"
    ]
    return table.num_rows, sum(
        value or 0 for name in count_columns for value in table[name].to_pylist()
    )


def expected_tables(data_dir) -> dict[str, pa.Table]:
    return {
        table: run_sql(data_dir, load_reference_sql(query))
        for table, query in PUBLISHED_QUERIES.items()
    }


def assert_published(summary_df, output_dir, expected: dict[str, pa.Table]) -> None:
    assert_same_rows(
        summary_df, [(table, *compute_totals(rows)) for table, rows in expected.items()]
    )
    assert {path.name for path in output_dir.iterdir()} == set(expected)
    for table, rows in expected.items():
        actual = pq.read_table(output_dir / table)
        assert (actual.schema.names, actual.schema.types) == (
            rows.schema.names,
            rows.schema.types,
        )
        assert_same_rows(actual, rows)


def test_failed_load_publishes_no_results(spark, tmp_path):
    for table in ("feed_index", "feed_archives", "country_regions"):
        write_table(tmp_path, table, [])
    # The file is corrupted on purpose.
    (tmp_path / "feed_archives.parquet" / "drop-0.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="feed_archives"):
        chain.feed_to_results_job(spark, str(tmp_path), str(tmp_path / "output"))
    assert not (tmp_path / "output" / "results").exists()


def test_sink_applies_format_and_options_and_omits_password_from_repr(
    spark, dirty_dir, tmp_path
):
    # Dummy password for testing only.
    sink = ResultSink(
        str(tmp_path), "csv", {"header": "true", "sep": "|", "password": "made-up"}
    )
    (published_df,) = analytics.publish_results(
        spark, dirty_dir, sink, ["eventos_positivos_negativos"]
    ).values()
    assert_same_rows(
        published_df, run_sql(dirty_dir, load_reference_sql("positive_negative"))
    )
    assert next(tmp_path.rglob("*.csv")).read_text().startswith("tipo_evento|count\n")
    assert "made-up" not in repr(sink)


def test_sink_passes_table_name_and_credentials_to_connector(
    spark, dirty_dir, tmp_path
):
    class JsonFileWriter(DataSourceWriter):
        def __init__(self, table: str):
            self.file = tmp_path / f"{table}.json"

        def write(self, rows) -> WriterCommitMessage:
            self.file.write_text(json.dumps(list(rows)))
            return WriterCommitMessage()

    class GuardedStore(DataSource):
        def schema(self) -> str:
            return "tipo_evento string, count bigint"

        def writer(self, schema, overwrite: bool) -> DataSourceWriter:
            # Dummy password for testing only.
            if not overwrite or self.options["password"] != "made-up":
                raise PermissionError
            return JsonFileWriter(self.options["collection"])

    spark.dataSource.register(GuardedStore)
    sink = ResultSink(
        format="GuardedStore",
        options={"password": "made-up"},
        table_option="collection",
    )

    analytics.publish_results(spark, dirty_dir, sink, ["eventos_positivos_negativos"])

    written_rows = json.loads(
        (tmp_path / "eventos_positivos_negativos.json").read_text()
    )
    assert_same_rows(
        written_rows, run_sql(dirty_dir, load_reference_sql("positive_negative"))
    )


def test_sink_requires_location_or_table_option():
    with pytest.raises(ValueError, match="either a location"):
        ResultSink(format="jdbc")


def test_publish_results_filters_by_batch_time_range(spark, dirty_dir, tmp_path):
    since = datetime(2026, 3, 1)
    before = datetime(2026, 3, 4, 6)
    events = [
        row
        for row in read_stored_rows(dirty_dir, EVENTS.table)
        if since <= row["batch_ts"] < before
    ]
    write_table(tmp_path, EVENTS.table, events)
    sink = ResultSink(str(tmp_path))
    tables = ["heatmap_conflictos"]
    (published_df,) = analytics.publish_results(
        spark, dirty_dir, sink, tables, since=since, before=before
    ).values()
    assert_same_rows(
        published_df, run_sql(tmp_path, load_reference_sql("conflict_heatmap"))
    )


def test_large_tables_are_range_partitioned_and_sorted_by_lookup_key(
    spark, sample_dir, tmp_path
):
    tables = ["escalada_eventos_24h", "breaking_news_ultima_hora"]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        serving.result_lookup_by_key(spark, sample_dir, f"{tmp_path}/lookup")
        analytics.publish_results(spark, sample_dir, ResultSink(str(tmp_path)), tables)
    for table in ("lookup", *tables):
        rows_per_file = sorted(
            list(zip(*pq.read_table(file).to_pydict().values()))
            for file in list_data_files(tmp_path / table)
        )
        rows = [row for file_rows in rows_per_file for row in file_rows]
        assert len(rows_per_file) > 4 and rows == sorted(rows)


def test_registration_keeps_existing_tables_and_continues_after_failure(
    spark, tmp_path, caplog
):
    sink = ResultSink(str(tmp_path / "with space"))
    other_sink = ResultSink(str(tmp_path / "elsewhere"))
    for target_sink in (sink, other_sink):
        target_sink.write("present", spark.range(0))
    tables = ["absent", "present"]
    assert register_tables(spark, sink, tables, "registry") == {
        "absent": "failed",
        "present": "created",
    }
    assert "registry.absent" in caplog.text
    assert collect_sorted_rows(serving.describe_database(spark, "registry")) == [
        ("present", 1, "id", "bigint", 0)
    ]

    for table in tables:
        sink.write(table, spark.range(2))

    assert register_tables(spark, sink, tables, "registry") == {
        "absent": "created",
        "present": "kept",
    }
    assert register_tables(spark, other_sink, ["present"], "registry") == {
        "present": "failed"
    }
    assert collect_sorted_rows(spark.sql("SELECT count(*) FROM registry.present")) == [
        (2,)
    ]


def test_exploration_report_counts_all_rows_and_shows_at_most_twenty(
    spark, data_dir, tmp_path
):
    query_names = """table_counts severe_events top_actor_countries country_score_tone mentions_per_event
               top_organizations top_themes quadclass_distribution lowest_tone_per_country""".split()
    expected = [
        (number, name, *compute_totals(run_sql(data_dir, load_reference_sql(name))))
        for number, name in enumerate(query_names, 1)
    ]

    assert_same_rows(
        report.exploration_report_job(spark, data_dir, str(tmp_path)), expected
    )

    blocks = (
        (tmp_path / report.REPORT_FILE).read_text().removesuffix("\n").split("\n\n")
    )
    assert blocks[::2] == [f"[{number}] {name}" for number, name, _, _ in expected]
    assert [table.count("\n") - 1 for table in blocks[1::2]] == [
        min(row_count, 20) for _, _, row_count, _ in expected
    ]


def test_verification_reports_schema_row_counts_and_country_codes(
    spark, data_dir, tmp_path
):
    rows_by_feed = {feed: read_stored_rows(data_dir, feed.table) for feed in FEEDS}
    expected = [
        (feed.table, position, name, data_type, len(rows))
        for feed, rows in rows_by_feed.items()
        for position, (name, data_type) in enumerate(
            [*feed.fields, ("batch_ts", "timestamp_ntz")], start=1
        )
    ]
    assert_same_rows(verify.verify_tables_job(spark, data_dir, str(tmp_path)), expected)
    country_codes = {
        (event["actiongeo_countrycode"],) for event in rows_by_feed[EVENTS]
    }
    assert_same_rows(
        pq.read_table(tmp_path / verify.COUNTRY_CODES_TABLE), country_codes
    )


def test_verification_error_identifies_missing_or_corrupt_table(spark, tmp_path):
    for feed in (EVENTS, MENTIONS):
        write_table(tmp_path, feed.table, [{}])
    with pytest.raises(verify.UnreadableTableError, match=GKG.table):
        verify.verify_tables_job(spark, str(tmp_path))

    write_table(tmp_path, GKG.table, [{}])
    # The file is corrupted on purpose.
    (tmp_path / "news_mentions.parquet" / "drop-1.parquet").write_text("not Parquet")
    with pytest.raises(verify.UnreadableTableError, match=MENTIONS.table):
        verify.verify_tables_job(spark, str(tmp_path))
