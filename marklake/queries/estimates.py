"""Queries using sketches and fitted models. Results are estimates and have no SQL equivalent."""

from pyspark.sql import DataFrame, SparkSession

from marklake.models.difficulty import fit_subject_difficulty
from marklake.models.outcomes import forecast_finals, predict_at_risk, predict_dropout
from marklake.models.segments import segment_records
from marklake.operators import sketches
from marklake.operators.gold import ml_features
from marklake.queries.datasets import read_graded_sittings, read_semester_records
from marklake.sources.inputs import read_input
from marklake.sources.scratch import new_workspace_path
from marklake.sources.tables import Table


def approx_grade_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate total score percentiles for each semester and overall."""
    return sketches.score_quantiles(read_semester_records(spark, tables))


def approx_notification_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate weekly and cumulative distinct recipient counts per notification type."""
    return sketches.notification_reach(read_input(spark, tables, "notifications"))


def approx_overused_student_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Find student IDs that account for an unusually large share of a semester's rows."""
    return sketches.find_frequent_student_ids(read_input(spark, tables, "submissions"))


def subject_difficulty_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each subject's mean grade, adjusted for the ability of the students who take it."""
    return fit_subject_difficulty(read_graded_sittings(spark, tables))


def at_risk_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train an at-risk model on past semesters and score the latest without final exam marks."""
    return predict_at_risk(
        ml_features(read_semester_records(spark, tables)), _model_table(spark)
    ).rows


def dropout_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Train a dropout model on first semesters and score every student whose status is known."""
    students = read_input(spark, tables, "students")
    return predict_dropout(
        read_semester_records(spark, tables), students, _model_table(spark)
    ).rows


def final_mark_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast the latest semester's final exam marks from features available before the exam."""
    return forecast_finals(
        read_semester_records(spark, tables), _model_table(spark)
    ).rows


def student_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the semester records into five segments by marks and attendance."""
    return segment_records(read_semester_records(spark, tables), _model_table(spark))


def _model_table(spark: SparkSession) -> Table:
    return Table(spark, new_workspace_path(spark))
