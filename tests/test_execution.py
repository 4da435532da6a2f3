"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from marklake.operators.constraints import find_row_violations, score_constraints
from marklake.operators.enquiries import enquire
from marklake.operators.gold import grade_stats
from marklake.operators.keyed import (
    BROADCAST_ROWS,
    BatchKeys,
    broadcast_if_small,
    join_unique,
)
from marklake.operators.ordering import number_rows
from marklake.operators.silver import silver_from_sheets
from marklake.operators.validation import invalid_rows
from marklake.queries import notifications, reports
from marklake.sources.inputs import read_input
from marklake.sources.tables import Table
from tests.rows import NAN, make_arrow_table, collect_sorted, make_submission


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_join_to_own_aggregate_splits_skewed_partition(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    joined_df = join_unique(df, df.groupBy("key").count(), ["key"], how)
    max_hash_df = joined_df.selectExpr("max(hash(*))")
    max_hash_df.collect()
    assert "skew=true" in get_executed_plan(max_hash_df)


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    numbered_df, _ = number_rows(spark.range(0, 5_000, 1, 4), [desc("id")], "place")
    shuffled_df = numbered_df.repartition("id")
    rows_before = sorted(shuffled_df.collect())

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        sorted(shuffled_df.collect())
        == rows_before
        == [(n, 5_000 - n) for n in range(5_000)]
    )


def test_broadcast_if_small_respects_row_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(10)
    for row_count, expected in [(BROADCAST_ROWS, True), (BROADCAST_ROWS + 1, False)]:
        joined_df = join_unique(df, broadcast_if_small(df, row_count), ["id"])
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == expected


def test_silver_deduplicates_before_each_shuffle_and_pushes_down_validation(
    spark, tables
):
    plan = get_executed_plan(
        grade_stats(silver_from_sheets(read_input(spark, tables, "submissions")))
    )
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2
    assert plan.count("Exchange hashpartitioning") == 2
    assert "LessThanOrEqual(final_marks,50.0)" in plan
    assert "source_file" not in plan and "Python" not in plan


def test_predicate_pushdown_does_not_skip_files_with_only_nan_violations(
    spark, tmp_path
):
    rows = [make_submission(1, 1), make_submission(2, 2, final_marks=NAN)]
    pq.write_table(
        make_arrow_table("submissions", rows), tmp_path / "submissions.parquet"
    )
    submissions_df = read_input(spark, str(tmp_path), "submissions")
    assert collect_sorted(invalid_rows(submissions_df), "submission_id") == [(2,)]
    assert collect_sorted(
        find_row_violations(submissions_df, "submission_id", score_constraints()),
        "row_id",
    ) == [(2,)]


def test_class_overview_uses_single_scan_with_column_pruning(spark, tables):
    plan = get_executed_plan(reports.class_overview(spark, tables))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "name" not in re.search(r"ReadSchema: (.*)", plan).group(1)


def test_top_students_avoids_global_sort(spark, tables):
    plan = get_executed_plan(reports.top_students(spark, tables))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_batch_keys_prune_unaffected_semester_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), ("semester",))
    df = spark.range(3).selectExpr("id", "string(id) AS semester")
    table.append(df)
    plan = get_executed_plan(
        BatchKeys(df.filter("id = 1"), df.columns).within(table.read())
    )
    assert re.search(r"PartitionFilters: \[[^]]*semester[^]]* = 1", plan)
    assert "EqualTo(id,1)" in plan


def test_single_student_queries_push_down_id_filter(spark, tables):
    assert "EqualTo(student_id,7)" in get_executed_plan(
        reports.pass_fail_report(spark, tables, 7)
    )
    inbox_df = notifications.recipient_inbox(spark, tables, recipient_id="7")
    assert "EqualTo(recipient_id,7)" in get_executed_plan(inbox_df)
    store_dfs = (
        read_input(spark, tables, name)
        for name in ("students", "scores", "notifications")
    )
    assert (
        len(
            re.findall(
                r"EqualTo\(\w+_id,7\)", get_executed_plan(enquire(7, *store_dfs))
            )
        )
        == 3
    )
