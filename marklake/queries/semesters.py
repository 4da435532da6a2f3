"""Gold table and analytics queries over the semester records."""

from pyspark.sql import DataFrame, SparkSession

from marklake.operators import gold, grading, progress, reconciliation
from marklake.plans.lake import GOLD_VIEWS, Lake, publish, refresh_gold
from marklake.queries.datasets import read_semester_records
from marklake.sources.inputs import read_input
from marklake.sources.scratch import checkpoint, new_workspace_path


def gold_student_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each student's metrics and rank per semester."""
    records = read_semester_records(spark, tables).select(*gold.FEATURE_COLUMNS)
    return _publish_gold_view(checkpoint(records), "student_summary")


def gold_cohort_analytics(spark: SparkSession, tables: str) -> DataFrame:
    """Publish grade statistics and ranks by semester, gender and age band."""
    return _publish_gold_view(read_semester_records(spark, tables), "cohort_analytics")


def gold_attendance_analytics(spark: SparkSession, tables: str) -> DataFrame:
    """Publish grade statistics and fail rates by semester and attendance bin."""
    return _publish_gold_view(
        read_semester_records(spark, tables), "attendance_analytics"
    )


def gold_ml_features(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the feature table with its at-risk label."""
    return _publish_gold_view(read_semester_records(spark, tables), "ml_features")


def gold_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild and verify all gold tables from the silver table, and return the grade dashboard."""
    lake = Lake(spark, new_workspace_path(spark))
    lake.silver.replace(read_semester_records(spark, tables))
    refresh_gold(lake)
    return gold.grade_dashboard(lake.gold["student_summary"].read())


def tier_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count the records in each performance tier, ranked by descending count."""
    return gold.tier_distribution(read_semester_records(spark, tables))


def grade_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the min, mean, max and standard deviation of the ten-point grade."""
    return gold.grade_stats(read_semester_records(spark, tables))


def at_risk_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the percentage of records labelled at risk."""
    return gold.at_risk_rate(gold.ml_features(read_semester_records(spark, tables)))


def top_cohorts(spark: SparkSession, tables: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` cohorts by mean grade across all semesters."""
    return gold.top_cohorts(
        gold.compute_cohort_stats(read_semester_records(spark, tables)), count
    )


def grading_scheme_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the letter grades that the two grading schemes assign to the same marks."""
    return grading.compare_schemes(read_semester_records(spark, tables))


def student_transcript(spark: SparkSession, tables: str) -> DataFrame:
    """Build transcripts with running mean, grade change, improvement count and at-risk streak."""
    return progress.student_transcript(read_semester_records(spark, tables))


def grade_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Count letter grade transitions between semesters, including students with no next record."""
    return progress.grade_transitions(read_semester_records(spark, tables))


def store_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each student's latest record with the score store, and check for a profile."""
    return reconciliation.reconcile_stores(
        read_semester_records(spark, tables),
        read_input(spark, tables, "students"),
        read_input(spark, tables, "scores"),
    )


def _publish_gold_view(records: DataFrame, name: str) -> DataFrame:
    lake = Lake(records.sparkSession, new_workspace_path(records.sparkSession))
    return publish(lake.gold[name], GOLD_VIEWS[name](records))
