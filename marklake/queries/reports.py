"""Class report queries over active (non-deleted) scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marklake.functions.text import format_map
from marklake.operators import reconciliation, reports, search
from marklake.operators.grading import HUNDRED_POINT_COLUMNS
from marklake.operators.scores import graded_live_scores
from marklake.plans.publishing import publish_class_reports, publish_documents
from marklake.sources.inputs import read_input
from marklake.sources.scratch import new_workspace_path


def score_grading(spark: SparkSession, tables: str) -> DataFrame:
    """Return weighted components, total, grade, result and attendance rate per active score."""
    return _graded(spark, tables).select(
        "score_id", "student_id", "name", *HUNDRED_POINT_COLUMNS
    )


def class_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return pass, fail and letter grade counts, and the mean of the non-zero totals."""
    return reports.class_summary(_graded(spark, tables))


def class_overview(spark: SparkSession, tables: str) -> DataFrame:
    """Return summary metrics, with grade and tier counts formatted as ``A=3,B=10``."""
    map_columns = ("grade_distribution", "performance_distribution")
    overview = reports.class_overview(_graded(spark, tables))
    return overview.withColumns({name: format_map(col(name)) for name in map_columns})


def grade_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count and percentage of each letter grade."""
    return reports.grade_distribution(_graded(spark, tables))


def score_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Return a histogram of total scores in eight fixed bands."""
    return reports.score_bands(_graded(spark, tables))


def gender_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mean total score and pass rate by recorded gender."""
    return reports.gender_breakdown(_graded(spark, tables))


def attendance_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mean total score and pass rate by attendance bucket."""
    return reports.attendance_impact(_graded(spark, tables))


def at_risk_students(spark: SparkSession, tables: str) -> DataFrame:
    """Return students below the total score or attendance threshold, lowest total first."""
    return reports.at_risk_students(_graded(spark, tables))


def top_students(spark: SparkSession, tables: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` active scores by total."""
    return reports.top_students(_graded(spark, tables), count)


def pass_fail_report(
    spark: SparkSession, tables: str, student_id: int | None = None
) -> DataFrame:
    """Return pass/fail statements, optionally filtered by ``student_id``."""
    return reports.pass_fail_statements(_graded(spark, tables, student_id))


def student_report(
    spark: SparkSession, tables: str, student_id: int | None = None
) -> DataFrame:
    """Export a nested JSON report card per active score, then read it back and flatten it."""
    report_cards = reports.report_cards(_graded(spark, tables, student_id))
    return publish_documents(report_cards, new_workspace_path(spark)).select(
        "score_id",
        "student_id",
        "name",
        "score_breakdown.*",
        "result.*",
        "attendance.*",
        "previous_gpa",
        "message",
    )


def filter_scores_page(
    spark: SparkSession,
    tables: str,
    pass_fail: str = "pass",
    grade: str = "",
    gender: str = "MALE",
    page: int = 2,
    page_size: int = search.PAGE_SIZE,
) -> DataFrame:
    """Filter active scores by result, grade and gender; return a page with the total count."""
    matches = search.filter_scores(_graded(spark, tables), pass_fail, grade, gender)
    projected = matches.select(
        "score_id", "student_id", "name", "gender", "total_score", "grade", "pass_fail"
    )
    return search.get_page(projected, "score_id", page, page_size)


def class_reports_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish all dashboard reports as JSON, and return how many scores each one covers."""
    return publish_class_reports(
        read_input(spark, tables, "scores"), new_workspace_path(spark)
    )


def advisor_worklist(spark: SparkSession, tables: str) -> DataFrame:
    """Return at-risk students with their contact details and alert status."""
    return reconciliation.advisor_worklist(
        reports.at_risk_scores(_graded(spark, tables)),
        read_input(spark, tables, "students"),
        read_input(spark, tables, "notifications"),
    )


def _graded(
    spark: SparkSession, tables: str, student_id: int | None = None
) -> DataFrame:
    graded = graded_live_scores(read_input(spark, tables, "scores"))
    return (
        graded if student_id is None else graded.filter(col("student_id") == student_id)
    )
