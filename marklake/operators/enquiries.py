"""Per-student lookups across the profile, score and notification stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from marklake.functions.conditions import is_not_deleted
from marklake.operators.grading import hundred_point_grades
from marklake.operators.reconciliation import advisor_worklist
from marklake.operators.reports import at_risk_scores, pass_fail_message
from marklake.operators.scores import current_scores


def enquire(
    student_ids: int | DataFrame,
    students: DataFrame,
    scores: DataFrame,
    notifications: DataFrame,
) -> DataFrame:
    """Look up the profile, current score and inbox stats for one id or a ``student_id`` table.

    Unknown students also get a row. A single id is pushed down to all three scans.
    """
    if isinstance(student_ids, int):
        matches_id = col("student_id") == student_ids
        students = students.filter(matches_id)
        scores = scores.filter(matches_id)
        notifications = notifications.filter(col("recipient_id") == str(student_ids))
        student_ids = students.sparkSession.range(1).select(
            lit(student_ids).cast("bigint").alias("student_id")
        )
    profiles = students.filter(is_not_deleted()).select(
        "student_id", lit(True).alias("has_profile"), "name", "email", "status"
    )
    graded_scores = hundred_point_grades(current_scores(scores)).select(
        "student_id",
        lit(True).alias("has_score"),
        "total_score",
        "grade",
        "attendance_rate",
        pass_fail_message(),
    )
    return (
        student_ids.select("student_id")
        .dropna()
        .distinct()
        .join(profiles, "student_id", "left")
        .join(graded_scores, "student_id", "left")
        .join(_inbox_stats(notifications), "student_id", "left")
        .fillna({"has_profile": False, "has_score": False})
        .fillna({"notification_count": 0, "unread_count": 0})
    )


def build_follow_up_report(
    students: DataFrame, scores: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Return each student's current score, email and unread count, plus alert status if at risk."""
    graded_scores = hundred_point_grades(current_scores(scores))
    worklist = advisor_worklist(
        at_risk_scores(graded_scores), students, notifications
    ).select("student_id", "risk_level", "alerts_sent", "alerts_read", "follow_up")
    unread_counts = _inbox_stats(notifications).select("student_id", "unread_count")
    return (
        graded_scores.select("student_id", "score_id", "total_score", "grade")
        .join(
            students.filter(is_not_deleted()).select("student_id", "email"),
            "student_id",
            "left",
        )
        .join(unread_counts, "student_id", "left")
        .join(worklist, "student_id", "left")
        .fillna({"unread_count": 0})
    )


def _inbox_stats(notifications: DataFrame) -> DataFrame:
    """Return counts and the latest notification for recipients with a canonical decimal id."""
    student_id = col("recipient_id").try_cast("bigint")
    latest_id = F.max(struct("created_at", "notification_id"))["notification_id"]
    return (
        notifications.filter(student_id.cast("string") == col("recipient_id"))
        .groupBy(student_id.alias("student_id"))
        .agg(
            count("*").alias("notification_count"),
            count_if(~col("is_read")).alias("unread_count"),
            latest_id.alias("latest_notification_id"),
        )
    )
