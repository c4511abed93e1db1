"""Tests that each query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from newstide.queries import QUERIES, load_reference_sql
from tests.support import assert_same_rows, run_sql, settings

QUERIES_WITH_SQL = [name for name in QUERIES if load_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    actual = QUERIES[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, load_reference_sql(name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_results_are_not_empty(sample_dir, dirty_dir, name):
    assert run_sql(sample_dir, load_reference_sql(name)).num_rows
    assert run_sql(dirty_dir, load_reference_sql(name)).num_rows


@pytest.mark.parametrize(
    "name", ["feed_quality_report", "feed_index_routes", "tone_conflict_lag_profile"]
)
def test_results_do_not_depend_on_ansi_mode(spark, dirty_dir, name):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_same_rows(
            QUERIES[name](spark, dirty_dir),
            run_sql(dirty_dir, load_reference_sql(name)),
        )
