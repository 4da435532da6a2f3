"""Tests for the tables written by the notification and publishing jobs."""

import json

import pytest

from marklake.operators.subjects import grade_sittings
from marklake.plans import notifications
from marklake.plans.publishing import (
    publish_class_reports,
    read_snapshots,
    refresh_snapshots,
)
from marklake.plans.stores import Store
from marklake.sources.tables import Table
from tests.rows import (
    day,
    make_event,
    make_df,
    collect_sorted,
    marks,
    notification,
    make_receipt,
    score,
    make_exam_record,
)

NOTIFICATION_CONTENT = {"event_type": "notice", "title": "Hello", "body": "Text"}


@pytest.mark.usefixtures("as_if_large")
def test_dispatch_appends_notifications_and_quarantines_invalid_events(spark, tmp_path):
    # The payloads are synthetic, and some are deliberately malformed.
    bulk_event = make_event(
        2, "bulk", {**NOTIFICATION_CONTENT, "recipient_ids": ["b", "a", "b"]}
    )
    events = [
        make_event(3, "at_risk", {"students": [{"student_id": 7}]}),
        bulk_event,
        bulk_event,
        make_event(1, "send", {**NOTIFICATION_CONTENT, "recipient_id": "c"}),
        make_event(
            4, "send", {**NOTIFICATION_CONTENT, "recipient_id": "c", "channel": "sms"}
        ),
        make_event(
            5, "bulk", {**NOTIFICATION_CONTENT, "recipient_ids": ["a", "x" * 21]}
        ),
        make_event(6, "score_posted", '{"student_id": "7", "total_s'),
        make_event(7, "ping", {}),
    ]
    initial_df = make_df(spark, "notifications", [notification(40, "z")])
    store = Store(spark, str(tmp_path), "notifications", initial_df)
    notifications.dispatch_events(
        store, make_df(spark, "notify_events", events), day(1)
    )

    new_rows = [
        (41 + offset, recipient, day(1)) for offset, recipient in enumerate("cbab7")
    ]
    rows = collect_sorted(store.read(), "notification_id", "recipient_id", "sent_at")
    assert rows == [(40, "z", None), *new_rows]
    assert collect_sorted(
        store.quarantine.read(), "event_id", "reason", "payload IS NOT NULL"
    ) == [
        (4, "unknown channel", True),
        (5, "recipient too long", True),
        (6, "payload is not a JSON object", True),
        (7, "unsupported kind", True),
    ]


def test_receipts_with_unknown_notification_or_wrong_recipient_are_reported(
    spark, tmp_path
):
    initial_df = make_df(
        spark, "notifications", [notification(1, "a"), notification(2, "b")]
    )
    receipts = [
        make_receipt(1, "a", 1, 0),
        *[make_receipt(2, "a", 2, 0)] * 2,
        make_receipt(3, "a", 9, 0),
    ]
    store = Store(spark, str(tmp_path), "notifications", initial_df)
    assert (
        notifications.apply_receipts(store, make_df(spark, "read_receipts", receipts))
        == 2
    )
    assert "changed" not in store.read().columns
    assert collect_sorted(
        notifications.unmatched_receipts(store).read(), "receipt_id"
    ) == [(2,), (3,)]
    assert collect_sorted(store.read(), "notification_id", "is_read") == [
        (1, True),
        (2, False),
    ]


def test_republishing_overwrites_all_reports(spark, tmp_path):
    def read_report(report_name):
        return [
            json.loads(row.value)
            for row in spark.read.text(str(tmp_path / report_name)).collect()
        ]

    rows = [
        score(1, 1),
        score(2, 2, **marks(0, 0, 0, 0, 0)),
        score(3, 3, is_deleted=True),
    ]
    for _ in range(2):
        publish_class_reports(make_df(spark, "scores", rows), str(tmp_path))
    assert spark.read.json(str(tmp_path / "class_overview")).count() == 1
    assert read_report("class_overview")[0]["performance_distribution"] == {
        "Good": 1,
        "Fail": 1,
    }
    assert sorted(
        report["result"]["grade"] for report in read_report("student_report")
    ) == ["B", "F"]

    empty_run_df = publish_class_reports(
        make_df(spark, "scores", rows[2:]), str(tmp_path)
    )
    assert [row for row in collect_sorted(empty_run_df, "*") if row[1:] != (0, 0)] == [
        ("score_bands", 8, 0)
    ]


def test_snapshot_upsert_preserves_computed_at_and_matches_null_dimension(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    first_batch = [make_exam_record("S1", "Knots", 2, 2, major=None)]
    second_batch = [make_exam_record("S1", "Tides", 9, 9, major=None)] * 2
    for day_offset, rows in enumerate([first_batch, second_batch]):
        refresh_snapshots(
            table,
            grade_sittings(make_df(spark, "subject_scores", rows)),
            day(day_offset),
        )
    columns = ("snapshot_type", "dimension", "row_count", "computed_at", "updated_at")
    assert collect_sorted(read_snapshots(table), *columns) == [
        ("at_risk", None, 1, day(0), day(0)),
        ("gpa_distribution", "A", 2, day(1), day(1)),
        ("gpa_distribution", "F", 1, day(0), day(0)),
        ("major_summary", None, 2, day(0), day(1)),
        ("subject_summary", "Knots", 1, day(0), day(0)),
        ("subject_summary", "Tides", 2, day(1), day(1)),
    ]
