"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest

from newstide.models.classifier import escalation_examples
from newstide.plans import outlets
from newstide.queries import QUERIES, load_reference_sql
from newstide.sources.tables import read_mentions
from tests.support import assert_same_rows, run_sql, settings

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

RELATIONAL_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.startswith("newstide.plans.")
    and query.__module__ != "newstide.plans.networks"
]


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(name: str, mode: str = "simple") -> str:
        QUERIES[name](spark, tiny_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", RELATIONAL_QUERIES)
def test_queries_avoid_python_udfs_and_single_partition_bottlenecks(
    spark, plan_of, name
):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = plan_of(name)
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan
    )
    assert all(
        "partial_" in child_plan
        for child_plan in re.findall("Exchange SinglePartition.*\n(.*)", plan)
    )
    assert all(
        "TakeOrdered" in child_plan
        for child_plan in re.findall("BroadcastExchange.*((?:\n.*){1,3})", plan)
    )


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        (
            "conflict_heatmap",
            "LessThan(goldsteinscale,0.0)",
            "sqldate goldsteinscale actiongeo_countrycode",
        ),
        (
            "sentiment_trend",
            "IsNotNull(avgtone)",
            "sqldate avgtone actiongeo_countrycode",
        ),
        (
            "media_coverage",
            "IsNotNull(nummentions)",
            "nummentions actiongeo_countrycode",
        ),
        ("actor_type_matrix", "In(actor1type1code", "actor1type1code actor2type1code"),
        (
            "escalation_growth",
            "IsNotNull(globaleventid)",
            "globaleventid mentiontimedate",
        ),
        (
            "conflict_by_ethnicity",
            "LessThan(goldsteinscale,0.0)",
            "actor1ethniccode actor2ethniccode goldsteinscale",
        ),
        ("top_organizations_day", "IsNotNull(organizations)", "date organizations"),
        (
            "result_lookup_by_key",
            "In(globaleventid",
            "globaleventid hora menciones_hora menciones_24h",
        ),
    ],
)
def test_single_scan_uses_predicate_pushdown_and_column_pruning(
    plan_of, name, pushed, columns
):
    plan = plan_of(name, "formatted")
    (filters,), (schema,) = re.findall("PushedFilters: (.*)", plan), re.findall(
        "ReadSchema: (.*)", plan
    )
    assert pushed in filters
    assert re.findall(r"(\w+):", schema) == columns.split()


@pytest.mark.parametrize(
    "name",
    [
        "source_diversity",
        "mentions_per_event",
        "orphan_mentions_report",
        "escalation_rows24",
        "outlet_tone_bias",
    ],
)
def test_hot_keys_are_preaggregated_before_first_shuffle(
    spark, plan_of, monkeypatch, name
):
    monkeypatch.setattr(outlets, "materialize", lambda df, _: df)
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        stages = [
            stage.partition("FileScan") for stage in plan_of(name).split("Exchange ")
        ]
    assert all("Aggregate" in parent_plan for parent_plan, scan, _ in stages if scan)


@pytest.mark.parametrize(
    "name",
    [
        "conflict_themes_by_country",
        "organization_pairs",
        "story_clusters",
        "outlet_first_reports",
    ],
)
def test_hot_keys_that_cannot_be_preaggregated_bypass_shuffle_join(
    spark, plan_of, name
):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = plan_of(name)
    assert re.search(
        r"Exchange hashpartitioning\((\w+#\d+).*(\n.*){0,1}\n.*BroadcastHashJoin \[\1.*LeftAnti",
        plan,
    )


@pytest.mark.parametrize(
    "name", ["source_diversity", "outlet_first_reports", "outlet_tone_bias"]
)
def test_outlet_queries_avoid_window_functions(plan_of, monkeypatch, name):
    monkeypatch.setattr(outlets, "materialize", lambda df, _: df)
    assert "Window" not in plan_of(name)


def test_escalation_examples_apply_window_group_limit_before_shuffle(
    spark, tiny_dir, capsys
):
    escalation_examples(read_mentions(spark, tiny_dir)).explain()
    assert re.search("WindowGroupLimit.*Partial", capsys.readouterr().out)


def test_rankings_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of("top_organizations_day"))


@pytest.mark.parametrize(
    "name",
    [
        "lowest_tone_per_country",
        "breaking_news_briefing",
        "top_themes_region_year",
        "organization_pairs",
        "conflict_themes_by_country",
    ],
)
def test_results_match_reference_sql_with_auto_broadcast_disabled(
    spark, dirty_dir, name
):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        assert_same_rows(
            QUERIES[name](spark, dirty_dir),
            run_sql(dirty_dir, load_reference_sql(name)),
        )
