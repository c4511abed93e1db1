"""Test queries that have a reference SQL definition against the result of running that SQL in DuckDB."""

import duckdb
import pytest

from newstide.llm import queries
from tests.support import assert_same_rows

QUERIES_WITH_SQL = [
    queries.embedding_dedup,
    queries.jaccard_components,
    queries.substring_dedup,
    queries.warc_round_trip,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages"):
            conn.sql(
                f"CREATE VIEW {table} AS FROM read_parquet('{sample_dir}/{table}.parquet')"
            )
        expected = conn.sql(queries.load_reference_sql(query)).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
