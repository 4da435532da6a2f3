"""Streaming jobs that backfill from full input tables, stopping the stream after each batch."""

from pyspark.sql import DataFrame, SparkSession

from marklake.operators.announcements import MESSAGE_COLUMNS
from marklake.operators.inbox import get_inboxes_with_lineage
from marklake.plans.lake import Lake
from marklake.plans.notifications import Outbox, highest_id
from marklake.queries.datasets import open_store
from marklake.schemas import to_ddl
from marklake.sources.inputs import create_local_df, read_input
from marklake.sources.mark_sheets import restore_deliveries
from marklake.sources.scratch import new_workspace_path
from marklake.sources.tables import Table
from marklake.streaming.backfill import (
    BackfillFeed,
    backfill,
    stage_unordered_batches,
    stage_ordered_batches,
)
from marklake.streaming.inboxes import stream_into_inboxes, stream_unread_counts
from marklake.streaming.marks import stream_into_bronze, stream_into_silver
from marklake.streaming.notifications import stream_event_counts, stream_notifications
from marklake.streaming.risk import stream_risk_changes

_HISTORY_TYPES = {
    "source_file": "string",
    "student_id": "bigint",
    "semester": "string",
    "business_key": "string",
    "record_hash": "string",
    "bronze_loaded_at": "timestamp_ntz",
}


def csv_drop_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream archived CSVs via a landing directory, oldest first, and return the bronze history."""
    lake = Lake(spark, new_workspace_path(spark))
    feed = BackfillFeed(lake.root)
    restore_deliveries(read_input(spark, tables, "csv_lines"), feed.waiting)
    backfill(
        spark,
        [feed],
        lambda: stream_into_bronze(lake, feed.inbox, f"{lake.root}/progress"),
    )
    if not lake.bronze.exists():
        return create_local_df(spark, [], to_ddl(_HISTORY_TYPES))
    return lake.bronze.read().select(*_HISTORY_TYPES)


def silver_stream_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert a stream of out-of-order submissions into silver, and return the current records."""
    lake = Lake(spark, new_workspace_path(spark))
    feed = stage_unordered_batches(read_input(spark, tables, "submissions"), lake.root)
    backfill(
        spark,
        [feed],
        lambda: stream_into_silver(lake, feed.inbox, f"{lake.root}/progress"),
    )
    return lake.silver.read().select(
        "student_id",
        "semester",
        "record_hash",
        "bronze_loaded_at",
        "name",
        "grade_10",
        "letter_grade",
        "attendance_category",
    )


def risk_change_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the score request log in order, and return every change in a student's risk level."""
    root = new_workspace_path(spark)
    scores = read_input(spark, tables, "scores")
    changes_table = Table(spark, f"{root}/changes")
    state_table = Table(spark, f"{root}/standing", sort_by=("student_id",))
    feed = stage_ordered_batches(
        read_input(spark, tables, "score_requests"), "request_id", root
    )
    backfill(
        spark,
        [feed],
        lambda: stream_risk_changes(
            scores, feed.inbox, changes_table, state_table, f"{root}/progress"
        ),
    )
    return changes_table.read()


def notification_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream deduplicated score-posted and at-risk events into the outbox, and return its rows."""
    outbox = Outbox(spark, new_workspace_path(spark))
    feed = stage_unordered_batches(
        read_input(spark, tables, "notify_events"), outbox.root
    )
    checkpoint_dir = f"{outbox.root}/progress"
    backfill(
        spark, [feed], lambda: stream_notifications(outbox, feed.inbox, checkpoint_dir)
    )
    sent_notifications = outbox.sent.read()
    return sent_notifications.select(
        "event_id", "entry_no", *MESSAGE_COLUMNS, "status", "is_read"
    )


def event_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the notification events, and return their final counts per hour and kind."""
    root = new_workspace_path(spark)
    counts_table = Table(spark, f"{root}/counts")
    feed = stage_unordered_batches(read_input(spark, tables, "notify_events"), root)
    backfill(
        spark,
        [feed],
        lambda: stream_event_counts(counts_table, feed.inbox, f"{root}/progress"),
    )
    return counts_table.read()


def unread_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream notifications and read receipts, and return total and unread counts per recipient."""
    root = new_workspace_path(spark)
    counts_table = Table(spark, f"{root}/counts")
    notification_feed, receipt_feed = (
        stage_unordered_batches(read_input(spark, tables, name), f"{root}/{name}")
        for name in ("notifications", "read_receipts")
    )
    backfill(
        spark,
        [notification_feed, receipt_feed],
        lambda: stream_unread_counts(
            counts_table,
            notification_feed.inbox,
            receipt_feed.inbox,
            f"{root}/progress",
        ),
    )
    return counts_table.read()


def inbox_stream(
    spark: SparkSession,
    tables: str,
    unread_only: bool = False,
    recipient_id: str | None = None,
) -> DataFrame:
    """Stream events and read receipts into the notification store, and return the inboxes."""
    store = open_store(spark, tables, "notifications")
    receipts = read_input(spark, tables, "read_receipts")
    event_feed = stage_unordered_batches(
        read_input(spark, tables, "notify_events"), f"{store.root}/calls"
    )
    receipt_feed = stage_unordered_batches(receipts, f"{store.root}/receipts")
    checkpoint_dir = f"{store.root}/progress"
    max_referenced_id = highest_id(receipts)
    backfill(
        spark,
        [event_feed, receipt_feed],
        lambda: stream_into_inboxes(
            store,
            event_feed.inbox,
            receipt_feed.inbox,
            checkpoint_dir,
            ids_above=max_referenced_id,
        ),
    )
    return get_inboxes_with_lineage(store.read(), unread_only, recipient_id)
