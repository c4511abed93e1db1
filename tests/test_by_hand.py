"""Tests for analytics on small inputs with hand-computed results, including cases that should return no rows."""

import math
from datetime import date, timedelta

from newstide.jobs.analytics import RESULT_SPECS
from newstide.jobs.entities import article_entities
from newstide.jobs.ranked_report import REPORT_FILE, ranked_results_report_job
from newstide.plans import actors, articles, conflict, escalation, outlets, quality
from newstide.plans.tallies import compute_event_tallies
from tests.support import (
    DAY,
    HOUR,
    NOON,
    QUARTER_HOUR,
    assert_same_rows,
    make_table_df,
    to_numeric_timestamp,
    write_table,
)


def test_flat_theme_is_not_trending_on_first_day_or_after_outage(spark):
    flat_rows = [
        (to_numeric_timestamp(NOON + day * DAY), "FLAT;") for day in (0, 1, 2, 5, 6, 20)
    ] * 5
    assert articles.rank_trending_themes(
        make_table_df(spark, "news_gkg", "date themes", flat_rows)
    ).isEmpty()
    trending_rows = [
        (to_numeric_timestamp(NOON), "UP"),
        *[(to_numeric_timestamp(NOON + 5 * DAY), "UP;UP;NEW")] * 2,
    ]
    ranked_df = articles.rank_trending_themes(
        make_table_df(spark, "news_gkg", "date themes", flat_rows + trending_rows)
    )
    assert_same_rows(
        ranked_df, [(20260115, "NEW", 2, 0, 3, 1), (20260115, "UP", 2, 1, 3, 2)]
    )


def test_persons_are_ranked_by_mentions_then_name(spark):
    rows = [
        (to_numeric_timestamp(NOON), "c;b;;c"),
        (to_numeric_timestamp(NOON), "a"),
        (to_numeric_timestamp(NOON + DAY), ";"),
        (to_numeric_timestamp(NOON + DAY), None),
    ]
    ranked_df = articles.rank_daily_names(
        make_table_df(spark, "news_gkg", "date persons", rows),
        "persons",
        "persona",
        k=2,
    )
    assert_same_rows(ranked_df, [("20260110", "c", 2, 1), ("20260110", "a", 1, 2)])


def test_grid_cells_are_keyed_by_south_west_corner(spark):
    rows = [
        (-0.5, 4.5, -2.0),
        (-4.0, 0.0, -6.0),
        (90.0, 180.0, -1.0),
        (1.0, 1.0, 0.0),
        (91.0, 0.0, -9.0),
    ]
    events_df = make_table_df(
        spark, "news_events", "actiongeo_lat actiongeo_long goldsteinscale", rows
    )
    assert_same_rows(
        conflict.aggregate_grid_cells(events_df, [5]),
        [(5, -5, 0, 2, -4.0), (5, 85, 175, 1, -1.0)],
    )


def test_surge_detection_uses_conflict_rate_not_count(spark):
    def make_daily_rows(
        country: str, date_key: int, event_count: int, conflict_count: int
    ) -> list[tuple]:
        return [
            (country, date_key, -1.0 if i < conflict_count else 1.0)
            for i in range(event_count)
        ]

    rows = make_daily_rows("UP", 20260101, 98, 9) + make_daily_rows(
        "UP", 20260102, 100, 40
    )
    rows += (
        make_daily_rows("FL", 20260101, 98, 9)
        + make_daily_rows("FL", 20260102, 400, 40)
        + make_daily_rows("NW", 20260102, 50, 50)
    )
    tallies_df = compute_event_tallies(
        make_table_df(
            spark, "news_events", "actiongeo_countrycode sqldate goldsteinscale", rows
        )
    )
    assert_same_rows(
        conflict.detect_surges(tallies_df),
        [(20260102, "UP", 100, 40, 10.0, 30 / math.sqrt(9))],
    )


def test_reversal_requires_established_relation_in_previous_week(spark):
    scores_by_country = {
        "TRN": [(5, 1.0), (12, -1.0)],
        "SAM": [(5, -1.0), (12, -1.0)],
        "GAP": [(5, 1.0), (19, -1.0)],
    }
    rows = [
        ("AAA", country, 20260100 + day, score)
        for country, scores in scores_by_country.items()
        for day, score in scores
    ] * 3
    rows += [("FEW", "AAA", 20260105, 1.0), *[("FEW", "AAA", 20260112, -1.0)] * 3]
    events_df = make_table_df(
        spark,
        "news_events",
        "actor1countrycode actor2countrycode sqldate goldsteinscale",
        rows,
    )
    reversals_df = actors.classify_weekly_relations(events_df).filter("turned")
    assert_same_rows(
        reversals_df, [("AAA", "TRN", date(2026, 1, 12), 3, 3, "conflicto", True)]
    )


def test_event_lifetime_is_measured_in_clock_hours_from_first_mention(spark):
    rows = [
        (1, to_numeric_timestamp(NOON + hours * HOUR))
        for hours in (0, 0, 0, 0, 2, 2, 2, 2, 5, 30)
    ] + [(2, to_numeric_timestamp(NOON + QUARTER_HOUR))]
    hourly_df = escalation.count_hourly_mentions(
        make_table_df(spark, "news_mentions", "globaleventid mentiontimedate", rows)
    )
    assert_same_rows(
        escalation.compute_event_lifetimes(hourly_df),
        [(1, 10, NOON, 2, 5, 30), (2, 1, NOON, 0, 0, 0)],
    )


def test_outlets_are_compared_on_shared_events_only(spark):
    reports = [
        (1, "a", 0, 1.0),
        (1, "a", 3, 3.0),
        (1, "b", 1, -1.0),
        (1, "c", 0, -4.0),
        (2, "a", 2, 0.0),
    ]
    reports += [(2, "b", 0, 1.0), (3, "alone", 0, 9.0), (3, "alone", 1, 9.0)]
    rows = [
        (
            event_id,
            outlet,
            to_numeric_timestamp(NOON + quarter_hours * QUARTER_HOUR),
            tone,
        )
        for event_id, outlet, quarter_hours, tone in reports
    ]
    mentions_df = make_table_df(
        spark,
        "news_mentions",
        "globaleventid mentionsourcename mentiontimedate mentiondoctone",
        rows,
    )
    events_df = make_table_df(
        spark,
        "news_events",
        "globaleventid actiongeo_countrycode",
        [(1, "FR"), (3, "NA")],
    )

    assert_same_rows(
        outlets.compute_reporting_speed(mentions_df),
        [("a", 2, 1, 900.0), ("b", 2, 1, 450.0), ("c", 1, 1, 0.0)],
    )
    assert_same_rows(
        outlets.tone_bias(mentions_df),
        [("a", 2, 1.0, 1.75), ("b", 2, 0.0, 0.5), ("c", 1, -4.0, -4.5)],
    )
    expected_concentration = [("FR", 3, 16 / 6, "a", 0.5), ("NA", 1, 1.0, "alone", 1.0)]
    assert_same_rows(
        outlets.compute_outlet_concentration(mentions_df, events_df),
        expected_concentration,
    )


def test_delay_percentiles_round_up_to_the_minute(spark):
    rows = [
        (to_numeric_timestamp(NOON - timedelta(minutes=minutes, seconds=-30)),)
        for minutes in range(1, 101)
    ] + [(None,), (7,)]
    delays_df = quality.compute_delivery_delays(
        make_table_df(spark, "news_mentions", "mentiontimedate", rows)
    )
    assert_same_rows(delays_df, [(NOON.date(), 100, 50, 95, 99, 100)])


def test_duplicate_event_is_not_a_revision(spark):
    rows = [
        (1, 10, 2, 1.0),
        (1, 20, 5, -0.5),
        (1, 20, 4, 9.0),
        (2, 10, 1, 0.0),
        (2, 10, 1, 0.0),
    ]
    events_df = make_table_df(
        spark, "news_events", "globaleventid dateadded nummentions avgtone", rows
    )
    expected_versions = [
        (1, 1, 10, 20, 2, 1.0, None, None),
        (1, 2, 20, None, 5, -0.5, 3, -1.5),
    ]
    assert_same_rows(quality.find_event_revisions(events_df), expected_versions)


def test_malformed_entity_fields_are_null(spark):
    record = ("r", 7, "x#FR#;; y", "1#A#FR#P#-1.5#2e1#f;1#B#fr#P#NaN#1e999#f", "-3,1")
    entities_df = article_entities(
        make_table_df(
            spark, "news_gkg", "gkgrecordid date themes locations tone", [record] * 2
        )
    )
    expected = [("theme", 1, None, None, None), ("theme", 2, None, None, None)]
    expected += [("location", 1, "FR", -1.5, 20.0), ("location", 2, None, None, None)]
    assert_same_rows(
        entities_df.drop("gkgrecordid", "value"),
        [(*row, None, None, -3.0) for row in expected],
    )


def test_report_ranks_by_measure_then_key_value(spark, tmp_path):
    event_ids = [*range(1, 26), 25]
    write_table(
        tmp_path,
        "news_mentions",
        [
            {"globaleventid": event_id, "mentiontimedate": to_numeric_timestamp(NOON)}
            for event_id in event_ids
        ],
    )
    write_table(
        tmp_path,
        "news_events",
        [{"actor1countrycode": "B", "actor2countrycode": "A", "goldsteinscale": -1.0}],
    )
    write_table(tmp_path, "news_gkg", [])
    write_table(tmp_path, "country_regions", [])

    ranked_df = ranked_results_report_job(spark, str(tmp_path), str(tmp_path / "out"))

    top_events = [
        (rank, event_id, float(event_ids.count(event_id)))
        for rank, event_id in enumerate([25, *range(1, 20)], 1)
    ]
    expected = [
        ("escalada_eventos_24h", rank, f"{event_id}|20260110120000", mention_count)
        for rank, event_id, mention_count in top_events
    ]
    expected += [
        ("breaking_news_ultima_hora", rank, str(event_id), mention_count)
        for rank, event_id, mention_count in top_events
    ]
    expected += [
        ("conflictos_pares_paises", 1, "A|B", 1.0),
        ("grafo_interacciones_paises", 1, "B|A|conflicto", 1.0),
    ]
    assert_same_rows(ranked_df, expected)
    assert all(
        f"] {table}\n" in (tmp_path / "out" / REPORT_FILE).read_text()
        for table in RESULT_SPECS
    )
