"""Build notifications from the score store and mark notifications as sent."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from marklake.functions import messages
from marklake.functions.clock import utc_timestamp_literal

MESSAGE_COLUMNS = (
    "recipient_id",
    "recipient_email",
    "channel",
    "event_type",
    "title",
    "body",
)


def render_result_text(template: str) -> Column:
    """Render the title or body of a student's result notification."""
    return messages.render_result(
        template,
        col("pass_fail"),
        student=col("student_id"),
        total=col("total_score"),
        grade=col("grade"),
    )


def build_result_notifications(graded_scores: DataFrame) -> DataFrame:
    """Build an in-app result notification for each graded score."""
    title = render_result_text(messages.RESULT_TITLE)
    body = render_result_text(messages.RESULT_BODY)
    return _build_in_app_notifications(graded_scores, "score_posted", title, body)


def build_risk_alerts(at_risk_scores: DataFrame) -> DataFrame:
    """Build an in-app alert for each row of ``reports.at_risk_scores``."""
    student_id = col("student_id")
    title = messages.render(messages.ALERT_TITLE, student=student_id)
    body = messages.render(
        messages.ALERT_BODY,
        student=student_id,
        level=col("risk_level"),
        total=col("total_score"),
    )
    return _build_in_app_notifications(at_risk_scores, "at_risk_alert", title, body)


def mark_as_sent(notifications: DataFrame, now: datetime | None = None) -> DataFrame:
    """Mark new notifications as sent and unread. Writing them to the store delivers them."""
    sent_at = utc_timestamp_literal(now)
    return notifications.withColumns(
        {
            "status": lit("sent"),
            "error_msg": lit(None).cast("string"),
            "sent_at": sent_at,
            "created_at": sent_at,
            "is_read": lit(False),
        }
    )


def _build_in_app_notifications(
    scores: DataFrame, event_type: str, title: Column, body: Column
) -> DataFrame:
    return scores.select(
        "score_id",
        col("student_id").cast("string").alias("recipient_id"),
        lit(None).cast("string").alias("recipient_email"),
        lit("in_app").alias("channel"),
        lit(event_type).alias("event_type"),
        title.alias("title"),
        body.alias("body"),
    )
