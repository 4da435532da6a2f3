"""Test corpus queries against their reference SQL, for those that can be expressed in SQL."""

import duckdb
import pytest

from marklake.llm import queries, queries_sql
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.quality_verdicts]
)
def test_query_matches_reference_sql(spark, corpus, query):
    result_df = query(spark, corpus)
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'")
        expected = connection.sql(getattr(queries_sql, query.__name__.upper()))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
