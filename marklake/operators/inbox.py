"""Stored notifications and the receipts that mark them as read.

A ``read`` receipt references one notification and must come from its recipient. A ``read_all``
receipt covers the unread notifications that its recipient had when it was received. Receipts are
deduplicated to one per notification or recipient before ``is_read`` is updated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    try_divide,
    when,
)

from marklake.functions.conditions import is_true
from marklake.operators.keyed import join_unique
from marklake.operators.running import (
    exact_median,
    group_size,
    group_sum,
    ordered_groups,
    rows_before,
)
from marklake.sources.scratch import checkpoint

RECEIPT_JOIN_KEYS = ["notification_id", "recipient_id"]


def mark_read(notifications: DataFrame, receipts: DataFrame) -> DataFrame:
    """Apply the ``read`` receipts; ``changed`` flags the rows newly marked as read."""
    read_keys = (
        filter_single_read_receipts(receipts)
        .select(*RECEIPT_JOIN_KEYS, lit(True).alias("opened"))
        .distinct()
    )
    changed = is_true(col("opened")) & ~is_true(col("is_read"))
    return (
        notifications.join(read_keys, RECEIPT_JOIN_KEYS, "left")
        .withColumns({"is_read": coalesce("opened", "is_read"), "changed": changed})
        .drop("opened")
    )


def unmatched_receipts(notifications: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the distinct ``read`` receipts with no matching notification for their recipient."""
    notification_keys = notifications.select(*RECEIPT_JOIN_KEYS)
    return join_unique(
        filter_single_read_receipts(receipts),
        notification_keys,
        RECEIPT_JOIN_KEYS,
        "anti",
    ).distinct()


def mark_all_read(notifications: DataFrame, receipts: DataFrame) -> DataFrame:
    """Apply ``read_all`` receipts; ``changed`` flags updated rows. A null ``is_read`` stays null."""
    latest_receipts = (
        receipts.filter(col("action") == "read_all")
        .groupBy("recipient_id")
        .agg(F.max("received_at").alias("read_until"))
    )
    is_read = col("is_read")
    read_until = col("read_until")
    changed = is_true(~is_read & (coalesce("created_at", read_until) <= read_until))
    return (
        join_unique(notifications, latest_receipts, ["recipient_id"])
        .withColumns({"is_read": is_read | changed, "changed": changed})
        .drop("read_until")
    )


def apply_receipts(notifications: DataFrame, receipts: DataFrame) -> DataFrame:
    """Apply both kinds of receipt; their order and any duplicates do not affect the result."""
    return mark_all_read(mark_read(notifications, receipts), receipts).drop("changed")


def inboxes(
    notifications: DataFrame, unread_only: bool = False, recipient_id: str | None = None
) -> DataFrame:
    """Number notifications newest first and add the inbox total, for one recipient or for all."""
    filtered = _filter_inbox(notifications, unread_only, recipient_id)
    filtered = filtered.select(
        "notification_id", "recipient_id", "event_type", "title", "created_at"
    )
    newest_first = [desc("created_at"), desc("notification_id")]
    numbered = ordered_groups(filtered, ["recipient_id"], newest_first).scan(
        newer=rows_before(), inbox_total=group_size()
    )
    inbox_order = (col("newer") + 1).alias("inbox_order")
    return numbered.rows.select(*filtered.columns, inbox_order, "inbox_total")


def get_inboxes_with_lineage(
    notifications: DataFrame, unread_only: bool = False, recipient_id: str | None = None
) -> DataFrame:
    """Return inboxes from the notification store, with row lineage and the ``unread_count``.

    ``is_new`` is true for rows created by an event. ``source_id`` is the event id for those rows and
    the notification id otherwise. Timestamp ties are broken by lineage, since the ids of new rows
    depend on event arrival order.
    """
    filtered = _filter_inbox(notifications, unread_only, recipient_id).select(
        isnotnull("event_id").alias("is_new"),
        coalesce("event_id", "notification_id").alias("source_id"),
        coalesce("entry_no", lit(0)).alias("entry_no"),
        *RECEIPT_JOIN_KEYS,
        "event_type",
        "title",
        "created_at",
        "is_read",
    )
    newest_first = [
        desc(name) for name in ("created_at", "is_new", "source_id", "entry_no")
    ]
    numbered = ordered_groups(filtered, ["recipient_id"], newest_first).scan(
        newer=rows_before(),
        unread_count=group_sum(is_true(~col("is_read")).cast("int")),
    )
    inbox_order = (col("newer") + 1).alias("inbox_order")
    return numbered.rows.select(*filtered.columns, inbox_order, "unread_count")


def _filter_inbox(
    notifications: DataFrame, unread_only: bool, recipient_id: str | None
) -> DataFrame:
    if recipient_id is not None:
        notifications = notifications.filter(col("recipient_id") == recipient_id)
    return notifications.filter(~col("is_read")) if unread_only else notifications


def delivery_stats(notifications: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute delivery counts, read rate and median read latency by channel and event type.

    A sent notification's latency (``wait``) is the time from its creation to the first ``read``
    receipt received at or after that time.
    """
    group_columns = ["channel", "event_type"]
    status = col("status")
    created_at = col("created_at")
    received_at = col("received_at")
    was_sent = status == "sent"
    sent = notifications.filter(was_sent).select(
        *RECEIPT_JOIN_KEYS, *group_columns, created_at
    )
    latency_seconds = when(
        received_at >= created_at, (received_at - created_at).cast("decimal(18, 6)")
    )
    read_latencies = checkpoint(
        join_unique(
            filter_single_read_receipts(receipts), sent, RECEIPT_JOIN_KEYS, "inner"
        )
        .groupBy("notification_id", *group_columns)
        .agg(F.min(latency_seconds).alias("wait"), lit(True).alias("opened"))
    )
    return (
        mark_all_read(notifications, receipts)
        .join(
            read_latencies.select("notification_id", "opened"),
            "notification_id",
            "left",
        )
        .groupBy(*group_columns)
        .agg(
            count("*").alias("total_count"),
            count_if(was_sent).alias("sent_count"),
            count_if(status == "failed").alias("failed_count"),
            count_if(was_sent & (col("is_read") | col("opened"))).alias("read_count"),
        )
        .withColumn("read_rate", try_divide("read_count", "sent_count"))
        .join(
            exact_median(read_latencies, group_columns, "wait", "median_wait_seconds"),
            group_columns,
            "left",
        )
    )


def filter_single_read_receipts(receipts: DataFrame) -> DataFrame:
    """Return the receipts that reference a single notification."""
    return receipts.filter(col("action") == "read")
