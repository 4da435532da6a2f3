"""Incrementally update inboxes and unread counts; receipts may arrive before their notifications.

State is aggregated rather than kept as a log: one ``read_all`` timestamp per recipient and one read
flag per notification. Each micro-batch reads and rewrites the state of the keys that it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from marklake.functions.conditions import is_true
from marklake.operators import inbox
from marklake.operators.announcements import mark_as_sent
from marklake.operators.events import (
    parse_events,
    explode_notifications,
    get_rejected_events,
)
from marklake.operators.keyed import BatchKeys, union_all
from marklake.operators.ordering import (
    number_partitioned_rows,
    with_partition_positions,
)
from marklake.plans.notifications import highest_id
from marklake.plans.steps import run_concurrently
from marklake.plans.stores import Store
from marklake.sources.inputs import read_input_stream
from marklake.sources.scratch import checkpoint
from marklake.sources.tables import Table
from marklake.streaming.batches import for_each_batch
from marklake.streaming.notifications import read_call_stream

_NOTIFICATION_COLUMNS = (*inbox.RECEIPT_JOIN_KEYS, "created_at", "is_read")
_RECEIPT_COLUMNS = (*inbox.RECEIPT_JOIN_KEYS, "action", "received_at")


def stream_into_inboxes(
    store: Store,
    events_dir: str,
    receipts_dir: str,
    checkpoint_dir: str,
    ids_above: int = 0,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Insert notifications from incoming events into the store, and apply incoming read receipts.

    A new row's ``created_at`` is its event time. Its ID is greater than all stored IDs and
    ``ids_above``, which avoids collisions with IDs referenced by known orphan receipts.
    """
    spark = store.spark
    read_all_table = _get_read_all_table(store.table)
    if not store.table.exists():
        store.replace(store.read())
    existing_df = store.read()
    if ids_above > 0:
        # Lower IDs cannot affect the result, so let the scan skip row groups with only those.
        existing_df = existing_df.filter(col("notification_id") > ids_above)
    last_id = max(ids_above, highest_id(existing_df))

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        nonlocal last_id
        # Consume even an already committed batch, so its events reach the deduplication state.
        batch_df = checkpoint(batch_df)
        if store.table.has_batch(tag):
            return
        receipts_df = batch_df.dropna(subset="action").select(*_RECEIPT_COLUMNS)
        events_df = batch_df.dropna(subset="event_id").drop(*_RECEIPT_COLUMNS)
        parsed_df = checkpoint(parse_events(events_df))
        notifications_df = with_partition_positions(
            explode_notifications(parsed_df, "occurred_at")
        )
        numbered_df, num_inserts = number_partitioned_rows(notifications_df, "place")
        inserts_df = mark_as_sent(numbered_df).withColumns(
            {
                "notification_id": col("place") + last_id,
                "created_at": col("occurred_at"),
            }
        )

        read_all_keys, single_read_keys, recipient_keys = run_concurrently(
            spark,
            lambda: _upsert_read_all_receipts(read_all_table, receipts_df, tag),
            lambda: BatchKeys(
                inbox.filter_single_read_receipts(receipts_df), inbox.RECEIPT_JOIN_KEYS
            ),
            lambda: BatchKeys(inserts_df, ["recipient_id"]),
        )
        affected_df = _get_affected_notifications(
            store.read().filter(~is_true(col("is_read"))),
            single_read_keys,
            read_all_keys,
        )
        newly_read_df = inbox.apply_receipts(affected_df, receipts_df).filter("is_read")
        inserts_df = inbox.mark_all_read(
            inserts_df, recipient_keys.within(read_all_table.read())
        )
        changes_df = checkpoint(store.as_stored(union_all([newly_read_df, inserts_df])))
        store.quarantine.append(get_rejected_events(parsed_df), tag)
        # New IDs cannot be in the store yet, so look up only the updated rows.
        updates_df = changes_df.filter(~is_true(col("notification_id") > last_id))
        store.table.upsert(BatchKeys(updates_df, ["notification_id"]), changes_df, tag)
        last_id += num_inserts

    receipt_stream = read_input_stream(
        spark, receipts_dir, "read_receipts", files_per_batch
    )
    event_stream = read_call_stream(spark, events_dir, files_per_batch)
    stream_df = union_all([event_stream, receipt_stream.select(*_RECEIPT_COLUMNS)])
    return for_each_batch(stream_df, checkpoint_dir, process_batch, every)


def stream_unread_counts(
    counts_table: Table,
    notifications_dir: str,
    receipts_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain each recipient's total and unread notification counts in ``counts_table``.

    Each micro-batch updates the affected read flags and applies the deltas to the counts. Flags
    are keyed by notification, so a very large inbox is neither rescanned nor shuffled to one task.
    """
    spark = counts_table.spark
    read_all_table = _get_read_all_table(counts_table)
    flags_table = Table(
        spark, f"{counts_table.path}_flags", ("is_read",), sort_by=("notification_id",)
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # Flags are committed last, so a retried partial batch still sees their previous state.
        if flags_table.has_batch(tag):
            return
        batch_df = checkpoint(batch_df)
        notifications_df = batch_df.filter(isnull("action")).withColumn(
            "is_new", lit(True)
        )
        single_reads_df = inbox.filter_single_read_receipts(batch_df).withColumn(
            "is_read", lit(True)
        )
        changes_df = union_all(
            [notifications_df.fillna(True, subset="is_read"), single_reads_df]
        )
        read_all_keys, notification_keys, recipient_keys = run_concurrently(
            spark,
            lambda: _upsert_read_all_receipts(read_all_table, batch_df, tag),
            lambda: BatchKeys(changes_df, inbox.RECEIPT_JOIN_KEYS),
            lambda: BatchKeys(batch_df, ["recipient_id"]),
        )
        existing_flags_df = (
            _get_affected_notifications(
                flags_table.read(), notification_keys, read_all_keys
            )
            if flags_table.exists()
            else single_reads_df.limit(0)
        )
        merged_df = (
            union_all(
                [
                    changes_df,
                    existing_flags_df.withColumn("was_unread", ~col("is_read")),
                ]
            )
            .groupBy(*inbox.RECEIPT_JOIN_KEYS)
            .agg(
                *(
                    F.max(c).alias(c)
                    for c in ("created_at", "is_read", "is_new", "was_unread")
                )
            )
        )
        updated_flags_df = checkpoint(
            inbox.mark_all_read(merged_df, recipient_keys.within(read_all_table.read()))
        )
        existing_counts = (
            [recipient_keys.within(counts_table.read())]
            if counts_table.exists()
            else []
        )
        counts_table.upsert(
            recipient_keys, _apply_count_deltas(updated_flags_df, existing_counts), tag
        )
        affected_keys = BatchKeys(updated_flags_df, inbox.RECEIPT_JOIN_KEYS)
        flags_table.upsert(
            affected_keys, updated_flags_df.select(*_NOTIFICATION_COLUMNS), tag
        )

    notification_stream = read_input_stream(
        spark, notifications_dir, "notifications", files_per_batch
    )
    receipt_stream = read_input_stream(
        spark, receipts_dir, "read_receipts", files_per_batch
    )
    stream_df = union_all(
        [
            notification_stream.select(*_NOTIFICATION_COLUMNS),
            receipt_stream.select(*_RECEIPT_COLUMNS),
        ]
    )
    return for_each_batch(stream_df, checkpoint_dir, process_batch, every)


def _get_read_all_table(table: Table) -> Table:
    """Return the state table holding each recipient's latest ``read_all`` receipt."""
    return Table(table.spark, f"{table.path}_read_all", sort_by=("recipient_id",))


def _upsert_read_all_receipts(
    read_all_table: Table, receipts_df: DataFrame, tag: str
) -> BatchKeys:
    """Upsert the latest ``read_all`` receipt per recipient, and return those recipients' keys."""
    key_cols = ["recipient_id", "action"]
    new_df = receipts_df.filter(col("action") == "read_all").select(
        *key_cols, "received_at"
    )
    recipient_keys = BatchKeys(new_df, ["recipient_id"])
    combined_df = (
        new_df.union(recipient_keys.within(read_all_table.read()))
        if read_all_table.exists()
        else new_df
    )
    latest_df = combined_df.groupBy(key_cols).agg(
        F.max("received_at").alias("received_at")
    )
    read_all_table.upsert(recipient_keys, latest_df, tag)
    return recipient_keys


def _get_affected_notifications(
    existing_df: DataFrame, notification_keys: BatchKeys, read_all_keys: BatchKeys
) -> DataFrame:
    """Return rows matching ``notification_keys``, plus unread rows matching ``read_all_keys``."""
    is_unread = ~col("is_read")
    is_referenced = col("_is_named")
    pruned_df = existing_df.filter(
        notification_keys.may_match() | (is_unread & read_all_keys.may_match())
    )
    candidates_df = notification_keys.flagged(pruned_df, "_is_named").filter(
        is_referenced | is_unread
    )
    affected_df = read_all_keys.flagged(candidates_df, "_is_swept").filter(
        is_referenced | col("_is_swept")
    )
    return affected_df.select(*existing_df.columns)


def _apply_count_deltas(
    updated_flags_df: DataFrame, existing_counts: list[DataFrame]
) -> DataFrame:
    deltas_df = updated_flags_df.groupBy("recipient_id").agg(
        count_if("is_new").alias("total_count"),
        (count_if(~col("is_read")) - count_if("was_unread")).alias("unread_count"),
    )
    return (
        union_all([deltas_df, *existing_counts])
        .groupBy("recipient_id")
        .agg(*(F.sum(name).alias(name) for name in ("total_count", "unread_count")))
        .filter(col("total_count") > 0)
    )
