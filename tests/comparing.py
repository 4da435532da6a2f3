"""Helpers for comparing query results against reference SQL run in DuckDB."""

import importlib.util
import math
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from marklake.queries.catalog import QUERIES
from marklake.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
}


def get_reference_sql(query_name: str) -> str | None:
    """Return the query's reference SQL from its sibling ``_sql`` module, or None if absent."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect(config={"memory_limit": "2GB", "temp_directory": ""})
    for name in INPUT_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'")
    return connection


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    """Return rows as a multiset, with NaNs equal and doubles rounded to 12 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.12g}")
        return value

    return Counter(tuple(map(normalize, row)) for row in rows)


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows such as {sorted(unexpected, key=str)[:3]}, "
        f"{len(missing)} missing rows such as {sorted(missing, key=str)[:3]}"
    )


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: str) -> None:
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types)
        ), result_df.dtypes
        assert_same_rows(result_df.collect(), expected.fetchall())
