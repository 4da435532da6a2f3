"""Views across the lake and the stores, which are loaded independently and can get out of sync."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when

from marklake.functions.conditions import is_true, is_not_deleted
from marklake.operators.keyed import first_per_key, join_unique
from marklake.operators.scores import current_scores
from marklake.schemas import MARK_COLUMNS


def reconcile_stores(
    silver_df: DataFrame, students_df: DataFrame, scores_df: DataFrame
) -> DataFrame:
    """Compare each student's latest semester record with their current score and their profile.

    Each input is reduced to one row per student before the joins.
    """
    latest_df = first_per_key(silver_df, ["student_id"], desc("semester")).select(
        "student_id",
        "semester",
        *(col(name).alias(f"silver_{name}") for name in MARK_COLUMNS),
    )
    current_df = current_scores(scores_df).select(
        "student_id", "score_id", *MARK_COLUMNS
    )
    profiles_df = students_df.filter(is_not_deleted()).select(
        "student_id", lit(True).alias("has_profile")
    )

    diff_count = sum(
        (col(name) != col(f"silver_{name}")).cast("int") for name in MARK_COLUMNS
    )
    state = (
        when(diff_count == 0, "match")
        .when(diff_count > 0, "mismatch")
        .when(col("semester").isNotNull(), "silver_only")
        .when(col("score_id").isNotNull(), "score_only")
        .otherwise("profile_only")
    )
    return (
        latest_df.join(current_df, "student_id", "full")
        .join(profiles_df, "student_id", "full")
        .select(
            "student_id",
            is_true(col("has_profile")).alias("has_profile"),
            "semester",
            "score_id",
            diff_count.alias("marks_differing"),
            state.alias("state"),
        )
    )


def advisor_worklist(
    at_risk_df: DataFrame, students_df: DataFrame, notifications_df: DataFrame
) -> DataFrame:
    """Enrich ``reports.at_risk_scores`` with contact details and alert sent/read status."""
    profiles_df = students_df.filter(is_not_deleted()).select(
        "student_id", "email", col("status").alias("profile_status")
    )
    alerts_df = (
        notifications_df.filter(
            (col("event_type") == "at_risk_alert") & (col("status") == "sent")
        )
        .groupBy("recipient_id")
        .agg(
            count("*").alias("alerts_sent"),
            count_if("is_read").alias("alerts_read"),
            F.max("created_at").alias("last_alert_at"),
        )
    )
    worklist_df = at_risk_df.select(
        "score_id", "student_id", "total_score", "risk_level"
    )
    worklist_df = join_unique(worklist_df, profiles_df, ["student_id"])
    worklist_df = worklist_df.withColumn(
        "recipient_id", col("student_id").cast("string")
    )
    follow_up = (
        when(col("alerts_sent") == 0, "not_alerted")
        .when(col("alerts_read") == 0, "unread")
        .otherwise("read")
    )
    return (
        join_unique(worklist_df, alerts_df, ["recipient_id"])
        .drop("recipient_id")
        .fillna(0, subset=["alerts_sent", "alerts_read"])
        .withColumn("follow_up", follow_up)
    )
