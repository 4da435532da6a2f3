"""Tests that large groups are detected and that skew handling does not change results."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

from marklake.operators.large_groups import split_large_groups, with_group_aggregates
from marklake.schemas import INPUT_SCHEMAS
from tests.comparing import assert_matches_sql, get_reference_sql
from tests.rows import collect_sorted, make_sheet_row

# Overrides applied to every third row to create skew. In submissions these rows become duplicates.
HOT_KEY_VALUES = {
    "submissions": make_sheet_row(1, semester="2024-2"),
    "students": {"email": "hot@post.example"},
    "student_requests": {"student_id": 1},
    "scores": {"student_id": 1},
    "score_requests": {"student_id": 1},
    "notifications": {"recipient_id": "desk"},
    "read_receipts": {"recipient_id": "desk"},
}


@pytest.fixture(scope="module")
def skewed_tables(tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("skewed")
    for name in INPUT_SCHEMAS:
        table = pq.read_table(f"{tables}/{name}.parquet")
        rows = table.to_pylist()
        for row in rows[::3]:
            row.update(HOT_KEY_VALUES.get(name, {}))
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def test_split_detects_hot_and_null_keys_without_dropping_rows(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 30000 END AS key"
    df = spark.range(450_000).selectExpr(key_expr)
    regular_df, large_df, large_group_count = split_large_groups(df, ["key"])
    assert collect_sorted(large_df.groupBy("key").count(), "*") == [
        (None, 150_000),
        (-1, 150_000),
    ]
    assert (regular_df.count(), large_group_count) == (150_000, 2)


def test_split_returns_input_unchanged_without_large_groups(spark):
    df = spark.range(1_000)
    assert split_large_groups(df, ["id"]) == (df, None, 0)


@pytest.mark.usefixtures("as_if_large")
def test_split_isolates_only_groups_that_would_cause_stragglers(spark):
    sizes_df = spark.sql("SELECT explode(array(20, 30, 40, 50, 260)) AS size")
    df = sizes_df.selectExpr("size", "explode(sequence(1, size)) AS member")
    # Each of five tasks gets 80 rows on average.
    large_df = split_large_groups(df, ["size"]).large
    assert collect_sorted(large_df.select("size").distinct(), "size") == [(50,), (260,)]

    counted_df = with_group_aggregates(df, ["size"], {"members": count("*")})
    assert collect_sorted(counted_df, "members", "member") == collect_sorted(
        df, "size", "member"
    )


@pytest.fixture(scope="module")
def results(start_queries, session_as_if_large, skewed_tables):
    return start_queries(session_as_if_large, skewed_tables)


@pytest.mark.parametrize(
    "name",
    [
        "bronze_load",
        "quarantine_recovery",
        "seed_load",
        "score_store_replay",
        "soft_delete",
        "duplicate_profile_clusters",
        "recipient_inbox",
        "notification_delivery_stats",
        "risk_change_stream",
    ],
)
def test_query_matches_reference_sql_on_skewed_data(name, results, skewed_tables):
    assert_matches_sql(results[name].result(), get_reference_sql(name), skewed_tables)
