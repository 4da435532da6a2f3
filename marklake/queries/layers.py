"""Queries that load the bronze and silver layers or run the full pipeline."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marklake.functions.clock import utc_timestamp_literal
from marklake.functions.statistics import to_thousandths
from marklake.operators import bronze, silver
from marklake.operators.grading import TEN_POINT_COLUMNS
from marklake.operators.keyed import union_all
from marklake.operators.validation import valid_rows
from marklake.plans.lake import Lake, audit_layers, merge_into_bronze, refresh_silver
from marklake.plans.layered_load import (
    ROW_COUNTS,
    LoadFailedError,
    load_rows,
    run_history,
    run_load,
)
from marklake.queries.datasets import read_submissions
from marklake.schemas import SHEET_COLUMNS
from marklake.sources.inputs import read_input
from marklake.sources.mark_sheets import get_latest_delivery_paths, restore_deliveries
from marklake.sources.scratch import checkpoint, new_workspace_path

# Cutoff that the incremental queries use to separate already stored loads from new ones.
LATER_LOADS_FROM = datetime(2025, 1, 1)


def bronze_load(spark: SparkSession, tables: str) -> DataFrame:
    """Create the bronze history from the first load, then merge all loads, including the first."""
    valid = valid_rows(read_input(spark, tables, "submissions"))
    min_loaded_at = valid.agg(F.min("loaded_at")).first()[0]
    lake = Lake(spark, new_workspace_path(spark))
    merge_into_bronze(
        lake, valid.filter(col("loaded_at") == utc_timestamp_literal(min_loaded_at))
    )
    merge_into_bronze(lake, valid)
    return lake.bronze.read().select(
        "submission_id",
        "student_id",
        "semester",
        "business_key",
        "record_hash",
        "bronze_loaded_at",
        "bronze_loaded_date",
        "bronze_batch_id",
    )


def load_history(spark: SparkSession, tables: str, count: int = 5) -> DataFrame:
    """Return the latest loads that added rows to the bronze history."""
    return bronze.load_history(_build_bronze_history(spark, tables), count)


def rows_per_semester(spark: SparkSession, tables: str) -> DataFrame:
    """Report the total and superseded rows in the bronze history by semester."""
    return bronze.rows_per_semester(_build_bronze_history(spark, tables))


def dedup_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize rows removed per semester by validation, deduplication and version selection."""
    return bronze.dedup_summary(
        read_input(spark, tables, "submissions"), _build_bronze_history(spark, tables)
    )


def mark_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each record's successive versions with their validity intervals."""
    versions = bronze.with_version_hashes(valid_rows(read_submissions(spark, tables)))
    return silver.version_history(bronze.deduplicate_versions(versions))


def silver_build(spark: SparkSession, tables: str) -> DataFrame:
    """Load bronze, then build silver with one graded record per student and semester."""
    lake = Lake(spark, new_workspace_path(spark))
    _load_to_silver(lake, read_input(spark, tables, "submissions"))
    return lake.silver.read().select("semester", *SHEET_COLUMNS, *TEN_POINT_COLUMNS)


def silver_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Build silver from the earlier loads, upsert the later ones and return the changes."""
    initial_batch, incremental_batch = _split_loads(
        read_input(spark, tables, "submissions")
    )
    lake = Lake(spark, new_workspace_path(spark))
    _load_to_silver(lake, initial_batch)
    before = checkpoint(
        lake.silver.read().select(*bronze.VERSION_KEY, "grade_10", "letter_grade")
    )
    _load_to_silver(lake, incremental_batch)
    return silver.silver_changes(before, lake.silver.read())


def etl_full_run(spark: SparkSession, tables: str) -> DataFrame:
    """Load all archived CSV files through every layer, and return the published student summary."""
    lake = _load_archive(spark, tables)
    version_counts = (
        lake.bronze.read()
        .groupBy(*bronze.RECORD_KEY)
        .agg(F.count("*").alias("bronze_rows"))
    )
    summary = lake.gold["student_summary"].read()
    return summary.join(version_counts, list(bronze.RECORD_KEY)).select(
        *bronze.RECORD_KEY,
        "name",
        "gender",
        "avg_total_score",
        "avg_grade_10",
        "avg_attendance_ratio",
        "overall_grade",
        "rank_in_semester",
        "bronze_rows",
    )


def table_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Load all archived CSV files, then confirm that every layer exists and count its rows."""
    return audit_layers(_load_archive(spark, tables))


def etl_run_modes(spark: SparkSession, tables: str) -> DataFrame:
    """Execute the requested runs in order, and return the run log with row counts after each run.

    Failed runs are also logged and do not block subsequent runs.
    """
    lake = Lake(spark, new_workspace_path(spark))
    landing_dir = f"{lake.root}/landing"
    restore_deliveries(read_input(spark, tables, "csv_lines"), landing_dir)
    paths = get_latest_delivery_paths(spark, landing_dir)
    for request in (
        read_input(spark, tables, "run_requests").orderBy("run_id").collect()
    ):
        path = paths.get(request.source_file, f"{landing_dir}/undelivered")
        with suppress(LoadFailedError):
            run_load(
                lake,
                path,
                request.semester,
                request.run_mode,
                run_id=str(request.run_id),
                now=request.requested_at,
            )
    return run_history(lake).select(
        col("run_id").cast("bigint"),
        "run_mode",
        "status",
        "stages_done",
        *ROW_COUNTS,
        "total_duration",
    )


def etl_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Stop a load between bronze and silver, rerun it and count each layer's rows by semester."""
    initial_batch, incremental_batch = _split_loads(
        read_input(spark, tables, "submissions")
    )
    lake = Lake(spark, new_workspace_path(spark))
    load_rows(lake, initial_batch)
    with suppress(LoadFailedError):
        load_rows(lake, incremental_batch, stop_before=lambda stage: stage == "silver")
    lake = Lake(spark, lake.root)
    load_rows(lake, incremental_batch)

    count_columns = {
        "bronze_rows": "bronze",
        "silver_rows": "silver",
        "summary_rows": "student_summary",
        "cohort_rows": "cohort_analytics",
        "attendance_rows": "attendance_analytics",
    }
    layers = [
        lake.layers[name].read().select("semester", lit(1).alias(column))
        for column, name in count_columns.items()
    ]
    features = (
        lake.gold["ml_features"].read().select("semester", "label_at_risk", "grade_10")
    )
    return (
        union_all([*layers, features])
        .groupBy("semester")
        .agg(
            *(F.count(column).alias(column) for column in count_columns),
            F.sum("label_at_risk").alias("at_risk_rows"),
            (F.sum(to_thousandths(col("grade_10"))) / 1000).alias("grade_10_sum"),
        )
    )


def _build_bronze_history(spark: SparkSession, tables: str) -> DataFrame:
    valid = valid_rows(read_input(spark, tables, "submissions"))
    return bronze.select_new_versions(bronze.with_version_hashes(valid))


def _split_loads(submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_incremental = col("loaded_at") >= utc_timestamp_literal(LATER_LOADS_FROM)
    return submissions.filter(~is_incremental), submissions.filter(is_incremental)


def _load_to_silver(lake: Lake, submissions: DataFrame) -> None:
    merge_into_bronze(lake, valid_rows(submissions))
    refresh_silver(lake)


def _load_archive(spark: SparkSession, tables: str) -> Lake:
    lake = Lake(spark, new_workspace_path(spark))
    restore_deliveries(read_input(spark, tables, "csv_lines"), f"{lake.root}/landing")
    run_load(lake, f"{lake.root}/landing")
    return lake
