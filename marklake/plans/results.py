"""Jobs that release results to students using the profile, score and notification stores."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marklake.operators import score_sync
from marklake.operators.announcements import build_result_notifications
from marklake.operators.roster import EMAIL_DOMAIN
from marklake.plans.notifications import (
    apply_receipts,
    highest_id,
    append_notifications,
    send_risk_alerts,
)
from marklake.plans.seeding import SeedResult, seed_stores
from marklake.plans.steps import report_outcomes
from marklake.plans.stores import ChangeResult, Stores
from marklake.sources.scratch import checkpoint

log = logging.getLogger(__name__)


def release_results(
    lines: DataFrame,
    stores: Stores,
    receipts: DataFrame,
    domain: str = EMAIL_DOMAIN,
    now: datetime | None = None,
) -> SeedResult:
    """Seed the stores from mark-sheet lines, send at-risk alerts, then apply the read receipts.

    The receipts predate this run, so new notification IDs start above any ID they reference.
    """
    max_receipt_id = highest_id(receipts)
    seed_result = seed_stores(lines, stores, domain, now, ids_above=max_receipt_id)
    send_risk_alerts(
        stores.notifications, stores.scores.read(), now, ids_above=max_receipt_id
    )
    apply_receipts(stores.notifications, receipts)
    return seed_result


def sync_scores(
    silver: DataFrame, stores: Stores, now: datetime | None = None
) -> ChangeResult:
    """Sync each student's latest record to the score store and notify students of new totals.

    The job is idempotent: a rerun changes no scores and sends no notifications.
    """
    scores = stores.scores
    resolved = scores.settle(
        lambda existing: score_sync.compare_marks(silver, existing)
    )
    scores.replace(score_sync.apply_marks(scores.read(), resolved, now))
    notifications = checkpoint(
        build_result_notifications(resolved.filter(col("is_news")))
    )
    sent_count = append_notifications(
        stores.notifications, notifications, "results", now
    )
    log.info("notified %d students of a new total", sent_count)
    return ChangeResult(
        resolved, {**report_outcomes("synced scores", resolved), "notified": sent_count}
    )
