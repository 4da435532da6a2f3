"""Queries for mark sheet validation and ingestion."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull

from marklake.operators import roster, validation
from marklake.operators.keyed import union_all
from marklake.plans.lake import Lake, stage_sheets
from marklake.plans.steps import run_concurrently
from marklake.queries.datasets import read_archived_lines
from marklake.schemas import ATTENDANCE_COLUMNS, MARK_COLUMNS, SHEET_COLUMNS
from marklake.sources.inputs import read_input
from marklake.sources.mark_sheets import (
    read_landing_folder,
    restore_deliveries,
    split_lines,
)
from marklake.sources.scratch import checkpoint, new_workspace_path

log = logging.getLogger(__name__)


def validate_marks(spark: SparkSession, tables: str) -> DataFrame:
    """Stage valid submissions, quarantine invalid ones and return each with its errors."""
    submissions = read_input(spark, tables, "submissions")
    lake = Lake(spark, new_workspace_path(spark))
    run_concurrently(
        spark,
        lambda: lake.staging.replace(validation.valid_rows(submissions)),
        lambda: lake.quarantine.append(validation.invalid_rows(submissions)),
    )
    return union_all([lake.staging.read(), lake.quarantine.read()]).select(
        "submission_id",
        "student_id",
        isnull("errors").alias("is_valid"),
        concat_ws("; ", "errors").alias("errors"),
    )


def validation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count valid and invalid rows per source file."""
    return validation.validation_summary(
        read_input(spark, tables, "submissions"), ["source_file"]
    )


def validation_error_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count validation errors by source file and rule, so senders know what to fix."""
    invalid = validation.invalid_rows(read_input(spark, tables, "submissions"))
    return validation.error_profile(invalid, ["source_file"])


def grade_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Count provisional letter grades per source file, including duplicate and superseded rows."""
    valid = validation.valid_rows(read_input(spark, tables, "submissions"))
    return validation.grade_preview(valid, ["source_file"])


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count nulls per column in each source file's valid rows."""
    valid = validation.valid_rows(read_input(spark, tables, "submissions"))
    return validation.null_profile(valid, ["source_file"])


def clean_marks(spark: SparkSession, tables: str) -> DataFrame:
    """Normalise text and clamp numeric values in all submissions, including invalid ones."""
    sheets = read_input(spark, tables, "submissions").select(
        "submission_id", *SHEET_COLUMNS
    )
    return validation.clamp_numbers(validation.normalise_text(sheets))


def quarantine_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Report which rejected submissions were corrected and which leave a student ungraded."""
    return validation.quarantine_recovery(read_input(spark, tables, "submissions"))


def csv_scan_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Restore the archived CSV files and read them with the declared schema, without validation."""
    landing_path = new_workspace_path(spark)
    restore_deliveries(read_input(spark, tables, "csv_lines"), landing_path)
    sheets = read_landing_folder(spark, landing_path)
    return sheets.select("source_file", "semester", "loaded_at", *SHEET_COLUMNS)


def ingest_marks_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Stage valid archived CSV rows, quarantine invalid ones and return the staging table."""
    lake = Lake(spark, new_workspace_path(spark))
    stage_sheets(lake, csv_scan_typed(spark, tables))
    return lake.staging.read().drop("stage")


def csv_scan_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """Parse archived marks as store seeding does, defaulting unparseable values to zero."""
    return roster.lenient_marks(
        roster.parse_cells(split_lines(read_archived_lines(spark, tables)))
    )


def roster_from_csv(
    spark: SparkSession, tables: str, domain: str = roster.EMAIL_DOMAIN
) -> DataFrame:
    """Build a student profile with a generated email address for each parseable archived line."""
    lines = roster.parse_cells(split_lines(read_archived_lines(spark, tables)))
    lines = checkpoint(lines.drop(*MARK_COLUMNS, *ATTENDANCE_COLUMNS))
    log.info("%d lines give no profile", lines.filter(~col("gives_profile")).count())
    return roster.build_roster(lines, domain)
