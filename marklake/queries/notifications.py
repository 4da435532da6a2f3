"""Queries for notification dispatch, read receipts and delivery metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marklake.operators import events, inbox
from marklake.operators.announcements import MESSAGE_COLUMNS
from marklake.plans import notifications
from marklake.plans.stores import Store
from marklake.queries.datasets import open_store
from marklake.sources.inputs import read_input
from marklake.sources.scratch import new_workspace_path

_SENT = (*MESSAGE_COLUMNS, "status", "is_read")


def notification_dispatch(spark: SparkSession, tables: str) -> DataFrame:
    """Dispatch all logged events to the notification store and return each event's outcome."""
    notify_events = read_input(spark, tables, "notify_events")
    outcomes = notifications.dispatch_events(
        open_store(spark, tables, "notifications"), notify_events
    )
    return outcomes.select("event_id", "kind", "outcome", "sent")


def notification_call_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Count events by kind, outcome and rejection reason without sending notifications."""
    notify_events = read_input(spark, tables, "notify_events").distinct()
    return events.count_outcomes(events.parse_events(notify_events))


def record_notifications(spark: SparkSession, tables: str) -> DataFrame:
    """Store a sent notification for each valid single-recipient request."""
    return _send(spark, tables, "send").drop("entry_no")


def fan_out_notifications(spark: SparkSession, tables: str) -> DataFrame:
    """Store one notification per listed recipient of each valid bulk request."""
    return _send(spark, tables, "bulk")


def score_posted_notifications(spark: SparkSession, tables: str) -> DataFrame:
    """Notify students of posted results, by email if the event includes an address."""
    return _send(spark, tables, "score_posted").drop("entry_no")


def at_risk_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Store one in-app alert per student listed in each valid at-risk event."""
    return _send(spark, tables, "at_risk")


def at_risk_alert_run(spark: SparkSession, tables: str) -> DataFrame:
    """Store an alert for each non-deleted score that meets the at-risk criteria."""
    store = Store(spark, new_workspace_path(spark), "notifications")
    notifications.send_risk_alerts(store, read_input(spark, tables, "scores"))
    return store.read().select("score_id", *_SENT)


def mark_read(spark: SparkSession, tables: str) -> DataFrame:
    """Mark notifications as read when a receipt matches on notification and recipient ID."""
    return _apply_read_receipts(spark, tables, "read")


def unmatched_read_receipts(spark: SparkSession, tables: str) -> DataFrame:
    """Return read receipts whose notification is unknown or belongs to another recipient."""
    return inbox.unmatched_receipts(
        read_input(spark, tables, "notifications"),
        read_input(spark, tables, "read_receipts"),
    )


def mark_all_read(spark: SparkSession, tables: str) -> DataFrame:
    """Mark notifications created up to each recipient's latest ``read_all`` receipt as read."""
    return _apply_read_receipts(spark, tables, "read_all")


def recipient_inbox(
    spark: SparkSession,
    tables: str,
    unread_only: bool = True,
    recipient_id: str | None = None,
) -> DataFrame:
    """Return notifications for one or all recipients, newest first, with a count per inbox."""
    return inbox.inboxes(
        read_input(spark, tables, "notifications"), unread_only, recipient_id
    )


def notification_delivery_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return sent counts, read counts and median time to read by channel and event type."""
    return inbox.delivery_stats(
        read_input(spark, tables, "notifications"),
        read_input(spark, tables, "read_receipts"),
    )


def _apply_read_receipts(spark: SparkSession, tables: str, action: str) -> DataFrame:
    store = open_store(spark, tables, "notifications")
    previous_state = store.read().select(
        "notification_id", col("is_read").alias("was_read")
    )
    receipts = read_input(spark, tables, "read_receipts").filter(
        col("action") == action
    )
    notifications.apply_receipts(store, receipts)
    has_changed = ~col("is_read").eqNullSafe(col("was_read"))
    joined = store.read().join(previous_state, "notification_id")
    return joined.select(
        *inbox.RECEIPT_JOIN_KEYS, "is_read", has_changed.alias("changed")
    )


def _send(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    outbox = notifications.Outbox(spark, new_workspace_path(spark))
    notify_events = (
        read_input(spark, tables, "notify_events")
        .filter(col("kind") == kind)
        .distinct()
    )
    notifications.write_to_outbox(outbox, notify_events, [kind])
    return outbox.sent.read().select("event_id", "entry_no", *_SENT)
