"""Analytics queries over exam results by subject and major."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marklake.operators import subjects
from marklake.plans.lake import publish
from marklake.plans.publishing import read_snapshots, refresh_snapshots
from marklake.queries.datasets import read_graded_sittings
from marklake.sources.inputs import read_input
from marklake.sources.scratch import new_workspace_path
from marklake.sources.tables import Table

log = logging.getLogger(__name__)

# The initial snapshots cover exams before this cutoff date; the refresh then covers all exams.
FIRST_SNAPSHOTS_BEFORE = date(2025, 1, 1)


def subject_gpa(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the attendance-weighted grade of each valid exam sitting."""
    sittings = read_input(spark, tables, "subject_scores")
    log.info("%d exam rows are unusable", subjects.invalid_sittings(sittings).count())
    return subjects.grade_sittings(sittings)


def major_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the student count, mean grade and pass rate of each major."""
    stats = subjects.major_stats(read_graded_sittings(spark, tables))
    return publish(Table(spark, new_workspace_path(spark)), stats)


def subject_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the enrollment count, mean marks, fail rate and difficulty of each subject."""
    stats = subjects.subject_stats(read_graded_sittings(spark, tables))
    return publish(Table(spark, new_workspace_path(spark)), stats)


def student_risk_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Identify at-risk students from their grades and attendance across all subjects."""
    return subjects.student_risk_profile(read_graded_sittings(spark, tables))


def semester_overview(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise each semester's exam results, including its top major and hardest subject."""
    return subjects.semester_overview(read_graded_sittings(spark, tables))


def analytics_snapshot_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Write JSON snapshots of pre-cutoff exams, refresh from all exams, and return the table."""
    sittings = read_graded_sittings(spark, tables)
    snapshot_table = Table(spark, new_workspace_path(spark))
    refresh_snapshots(
        snapshot_table, sittings.filter(sittings["exam_date"] < FIRST_SNAPSHOTS_BEFORE)
    )
    refresh_snapshots(snapshot_table, sittings)
    return read_snapshots(snapshot_table).drop("computed_at", "updated_at")
