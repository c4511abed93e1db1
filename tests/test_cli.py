"""End-to-end CLI tests, from loading saved downloads to rendering the dashboard."""

from pathlib import Path

import pytest

from newstide.cli import EXIT_EXPIRED_ON_DISK, build_parser, main
from newstide.jobs.analytics import RESULT_SPECS
from newstide.queries import QUERIES, load_reference_sql
from newstide.sources.schemas import EVENTS, MENTIONS
from newstide.sources.tables import read_events
from tests.support import (
    HOUR,
    NOON,
    assert_same_rows,
    add_indexed_download,
    make_feed_line,
    make_feed_url,
    make_mentions_archive,
    collect_sorted_rows,
    run_sql,
    write_table,
    make_zip,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str, status: int = 0) -> list[list[str]]:
        assert main(command_line.split()) == status
        return [line.split() for line in capsys.readouterr().out.splitlines()]

    return run_command


def make_conflict_archive(country: str) -> bytes:
    fields = {
        "globaleventid": 1,
        "sqldate": 20260110,
        "goldsteinscale": -4,
        "nummentions": 6,
        "eventrootcode": "19",
    }
    return make_zip(make_feed_line(EVENTS, actiongeo_countrycode=country, **fields))


def test_pipeline_from_saved_files_to_dashboard(spark, run, tmp_path):
    archives_by_url = {
        make_feed_url(EVENTS, NOON): make_conflict_archive("FR"),
        make_feed_url(EVENTS, NOON - 2 * HOUR): make_conflict_archive("NA"),
        make_feed_url(MENTIONS, NOON): make_mentions_archive(1, "x"),
    }
    for subdir in ("index", "archives"):
        (tmp_path / subdir).mkdir()
    for url, content in archives_by_url.items():
        (tmp_path / "archives" / url.rpartition("/")[2]).write_bytes(content)
    (tmp_path / "index" / "noon.txt").write_text(
        "\n".join(f"1 0 {url}" for url in archives_by_url)
    )
    (tmp_path / "regions.csv").write_text(
        "country_code,region_mundo\nFR,Europa\nFR,Caribe\n"
    )
    raw_dir = tmp_path / "raw"
    results_args = f"--results {tmp_path}/results --format orc"
    input_args = f"--input {raw_dir} --regions-csv {tmp_path}/regions.csv"
    analytics_command = f"analytics {input_args} {results_args}"

    load_output = run(
        f"load --input {tmp_path} --output {raw_dir} --saved-from http://news.example"
    )
    assert "mentions 2026-01-10 12:00:00 1 0 1 1".split() in load_output
    assert ["NA"] in run(f"verify --input {raw_dir}")
    retain_output = run(
        f"retain --store {raw_dir} --horizon 90", status=EXIT_EXPIRED_ON_DISK
    )
    assert "news_events 1 1 1 1 2026-01-10 12:00:00".split() in retain_output
    assert [
        f"{raw_dir}/news_events.parquet/slice=20260110100000",
        "left_on_disk",
    ] in retain_output
    run(f"register {results_args} --database from_files", status=1)
    run(analytics_command, status=1)
    assert "FR 2 Caribe|Europa 1 duplicate".split() in run(f"regions {input_args}")
    assert ["heatmap_conflictos", "1", "1"] in run(
        f"{analytics_command} --region FR=Europa"
    )
    assert ["heatmap_conflictos", "created"] in run(
        f"register {results_args} --database from_files"
    )
    assert "FR 1 6.0 0 1 NULL 1".split() in run(
        f"dashboard {results_args} --database from_files"
    )
    assert "FR 1 6 6.0".split() in run(f"report {results_args}")
    assert collect_sorted_rows(spark.table("from_files.cameo_region_mundo")) == [
        ("Europa", "19", 1)
    ]

    assert ["inserted", "1"] in run(
        f"refresh --input {raw_dir} --output {tmp_path}/lasting --delivery noon"
    )
    run(f"compact --input {raw_dir} --output {tmp_path}/history --day 2026-01-10")
    assert collect_sorted_rows(
        read_events(spark, f"{tmp_path}/history").select("actiongeo_countrycode")
    ) == [("FR",)]


@pytest.mark.parametrize("command", ["chain", "cycle"])
def test_single_command_loads_and_publishes(spark, run, tmp_path, command):
    write_table(tmp_path, "country_regions", [])
    add_indexed_download(
        tmp_path, make_feed_url(EVENTS, NOON - HOUR), make_conflict_archive("NA")
    )
    add_indexed_download(
        tmp_path, make_feed_url(EVENTS, NOON), make_conflict_archive("FR")
    )
    run(
        f"{command} --input {tmp_path} --output {tmp_path}/raw --results {tmp_path}/results --horizon 30"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/results/heatmap_conflictos")
    ) == [(20260110, "FR", -4.0, 1)]


def test_cycle_ingests_new_zip_files_incrementally(spark, run, tmp_path):
    for country, batch_ts in (("NA", NOON - HOUR), ("FR", NOON)):
        archive_dir = tmp_path / "archives" / country
        archive_dir.mkdir(parents=True)
        (archive_dir / make_feed_url(EVENTS, batch_ts).rpartition("/")[2]).write_bytes(
            make_conflict_archive(country)
        )
        run(
            f"cycle --input {tmp_path} --output {tmp_path}/raw --saved-from http://news.example"
        )
    assert collect_sorted_rows(
        read_events(spark, f"{tmp_path}/raw").select("actiongeo_countrycode")
    ) == [("FR",), ("NA",)]


def test_previews_sort_by_measure_descending(run, tiny_dir, tmp_path):
    counts = run_sql(tiny_dir, load_reference_sql("conflict_pairs"))[
        "frecuencia_conflicto"
    ].to_pylist()
    output = run(f"query conflict_pairs --input {tiny_dir} --rows 3")
    assert [int(line[2]) for line in output[2:5]] == sorted(counts, reverse=True)[:3]
    run(f"stream stream_hourly_mentions --input {tiny_dir} --output {tmp_path}")
    max_mentions = max(
        run_sql(tiny_dir, load_reference_sql("stream_sliding_24h"))[
            "menciones_24h"
        ].to_pylist()
    )
    assert run(f"windows --counts {tmp_path}")[2][-1] == str(max_mentions)


def test_query_prints_preview_and_saves_full_result(spark, run, tiny_dir, tmp_path):
    output = run(f"query severe_events --input {tiny_dir} --output {tmp_path} --rows 3")
    assert output[-1] == "Only the first 3 rows are shown.".split()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/severe_events"),
        run_sql(tiny_dir, load_reference_sql("severe_events")),
    )


def test_stream_and_explore_print_result_tables(run, tiny_dir, tmp_path):
    assert run(
        f"stream stream_conflict_heatmap --input {tiny_dir} --output {tmp_path}"
    )[0][:2] == ["fecha", "pais"]
    assert ["[9]", "lowest_tone_per_country"] in run(f"explore --input {tiny_dir}")


def test_score_uses_model_trained_by_query(run, tiny_dir, tmp_path):
    run(f"query next_day_conflict_forecast --input {tiny_dir} --output {tmp_path}")
    header, _, first_row, *_ = run(
        f"score conflicts_tomorrow --input {tiny_dir} --models {tmp_path}"
    )
    assert header[-1] == "conflictos_previstos" and float(first_row[-1]) >= 0


def test_every_query_and_published_table_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name in (*QUERIES, *RESULT_SPECS)
        if f"\n| `{name}` |" not in query_docs
    ] == []


def test_secrets_are_read_from_environment_variables(monkeypatch):
    arguments = "analytics --input raw --format jdbc --table-option dbtable --secret password=SINK_PASSWORD".split()
    monkeypatch.delenv("SINK_PASSWORD", raising=False)
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments)
    # Dummy password, used only in this test.
    monkeypatch.setenv("SINK_PASSWORD", "made-up")
    assert build_parser().parse_args(arguments).secret == [("password", "made-up")]
