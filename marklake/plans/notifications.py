"""Jobs that send notifications and apply read receipts.

Sending only writes to a table; this module does not deliver emails or push notifications.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marklake.operators import inbox
from marklake.operators.announcements import mark_as_sent, build_risk_alerts
from marklake.operators.events import (
    parse_events,
    explode_notifications,
    get_rejected_events,
)
from marklake.operators.ordering import (
    number_partitioned_rows,
    with_partition_positions,
)
from marklake.operators.reports import at_risk_scores
from marklake.operators.scores import graded_live_scores
from marklake.plans.steps import run_concurrently, report_outcomes
from marklake.plans.stores import Store
from marklake.sources.scratch import checkpoint
from marklake.sources.tables import Table

log = logging.getLogger(__name__)


class Outbox:
    """Tables for sent notifications, keyed by source event and entry, and for rejected events."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.sent = Table(spark, f"{root}/outbox")
        self.quarantine = Table(spark, f"{root}/outbox_quarantine")


def write_to_outbox(
    outbox: Outbox,
    events: DataFrame,
    kinds: Sequence[str],
    now: datetime | None = None,
    batch_tag: str | None = None,
) -> None:
    """Append notifications for events of the given ``kinds`` and quarantine rejected events.

    ``events`` must already be deduplicated.
    """
    events = checkpoint(parse_events(events, kinds))
    run_concurrently(
        outbox.spark,
        lambda: outbox.sent.append(
            mark_as_sent(explode_notifications(events), now), batch_tag
        ),
        lambda: outbox.quarantine.append(get_rejected_events(events), batch_tag),
    )


def highest_id(rows: DataFrame) -> int:
    """Return the maximum ``notification_id`` in notifications or receipts, or 0 if none exists."""
    return rows.agg(F.max("notification_id")).first()[0] or 0


def append_notifications(
    store: Store,
    messages: DataFrame,
    step: str,
    now: datetime | None = None,
    ids_above: int = 0,
) -> int:
    """Append messages to the notification store as sent and unread, and return their count.

    IDs are assigned in row order, starting above both the stored IDs and ``ids_above``.
    ``messages`` must therefore come from a checkpoint, with no subsequent shuffle.
    """
    (numbered, count), max_id = run_concurrently(
        store.spark,
        lambda: number_partitioned_rows(with_partition_positions(messages), "place"),
        lambda: max(ids_above, highest_id(store.read())),
    )
    new_rows = mark_as_sent(numbered, now).withColumn(
        "notification_id", col("place") + max_id
    )
    store.append(new_rows, step)
    return count


def dispatch_events(
    store: Store, events: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Deduplicate events, store their notifications and return the events with their outcomes.

    New IDs are assigned in event and entry order. A single shuffle handles both sorting and
    deduplication, before the events are exploded to one row per recipient.
    """
    ordered = (
        events.repartitionByRange("event_id")
        .distinct()
        .sortWithinPartitions("event_id")
    )
    parsed_events = checkpoint(parse_events(ordered))
    run_concurrently(
        store.spark,
        lambda: append_notifications(
            store, explode_notifications(parsed_events), "calls", now
        ),
        lambda: store.refuse(get_rejected_events(parsed_events)),
        lambda: report_outcomes("notification calls", parsed_events),
    )
    return parsed_events


def send_risk_alerts(
    store: Store, scores: DataFrame, now: datetime | None = None, ids_above: int = 0
) -> int:
    """Append an alert to the store for each active at-risk score, and return the number sent."""
    alerts = checkpoint(build_risk_alerts(at_risk_scores(graded_live_scores(scores))))
    sent_count = append_notifications(store, alerts, "alerts", now, ids_above)
    log.info("sent %d at-risk alerts", sent_count)
    return sent_count


def apply_receipts(store: Store, receipts: DataFrame) -> int:
    """Mark notifications as read based on ``read`` and ``read_all`` receipts.

    Appends unmatched ``read`` receipts to ``unmatched_receipts`` and returns their count.
    """
    unmatched = checkpoint(inbox.unmatched_receipts(store.read(), receipts))
    unmatched_count, *_ = run_concurrently(
        store.spark,
        unmatched.count,
        lambda: unmatched_receipts(store).append(unmatched, store.batch_tag),
        lambda: store.replace(inbox.apply_receipts(store.read(), receipts), "receipts"),
    )
    log.info("%d read receipts matched no notification", unmatched_count)
    return unmatched_count


def unmatched_receipts(store: Store) -> Table:
    """Return the table of receipts that matched none of their recipient's notifications."""
    return Table(store.spark, f"{store.root}/unmatched_receipts")
