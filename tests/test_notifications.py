"""Hand-computed event and receipt tests. Payloads are synthetic, some deliberately malformed."""

import json

import pyarrow.parquet as pq

from marklake.operators import inbox
from marklake.operators.events import parse_events, explode_notifications
from marklake.queries.notifications import notification_call_outcomes
from marklake.sources.scratch import checkpoint
from tests.rows import (
    make_arrow_table,
    make_event,
    make_df,
    collect_sorted,
    notification,
    make_receipt,
)

SEND = {"recipient_id": "7", "event_type": "notice", "title": "Hello", "body": "Text"}


def test_calls_are_counted_by_first_validation_error(spark, tmp_path):
    valid_json = json.dumps(SEND)
    calls = [
        *(
            ("send", payload)
            for payload in (
                valid_json[:-1],
                valid_json + "}",
                f"{valid_json},{valid_json}",
                "7",
                None,
            )
        ),
        ("send", {**SEND, "recipient_id": 7, "channel": "sms"}),
        ("send", {**SEND, "title": None}),
        ("send", {**SEND, "recipient_email": ["ila@post.example"]}),
        ("send", {**SEND, "channel": "sms", "title": "t" * 201}),
        ("send", {**SEND, "recipient_id": "7" * 21}),
        ("send", {**SEND, "title": "t" * 201}),
        ("send", {**SEND, "students": 3}),
        ("bulk", {**SEND, "recipient_ids": ["7", "8", "7"]}),
        ("ping", None),
    ]
    duplicated_events = [
        make_event(event_id, *call) for event_id, call in enumerate(calls)
    ] * 2
    pq.write_table(
        make_arrow_table("notify_events", duplicated_events),
        tmp_path / "notify_events.parquet",
    )
    assert collect_sorted(notification_call_outcomes(spark, str(tmp_path)), "*") == [
        ("bulk", "accepted", None, 1, 3),
        ("ping", "unsupported", "unsupported kind", 1, 0),
        ("send", "accepted", None, 1, 1),
        ("send", "rejected", "field too long", 1, 0),
        ("send", "rejected", "missing or mistyped field", 1, 0),
        ("send", "rejected", "missing or mistyped recipient", 1, 0),
        ("send", "rejected", "mistyped address", 1, 0),
        ("send", "rejected", "payload is not a JSON object", 5, 0),
        ("send", "rejected", "recipient too long", 1, 0),
        ("send", "rejected", "unknown channel", 1, 0),
    ]


def test_result_and_alert_messages_are_rendered_from_payload(spark):
    result = {"student_id": "7", "total_score": 45, "grade": "F", "pass_fail": "FAIL"}
    students = [
        {"student_id": 8},
        {"student_id": "9", "total_score": 38.6, "risk_level": "HIGH"},
    ]
    events = [
        make_event(1, "score_posted", {**result, "student_email": "ila@post.example"}),
        make_event(2, "at_risk", {"students": students}),
    ]
    notifications_df = explode_notifications(
        checkpoint(parse_events(make_df(spark, "notify_events", events)))
    )
    assert collect_sorted(notifications_df, "recipient_id", "channel", "title") == [
        ("7", "email", "❌ Result: FAIL — 45.0/100"),
        ("8", "in_app", "⚠️ At-Risk Alert — Student 8"),
        ("9", "in_app", "⚠️ At-Risk Alert — Student 9"),
    ]
    assert collect_sorted(notifications_df, "body") == [
        ("Student 7: total_score=45.0, grade=F, result=FAIL.",),
        ("Student 8 is MEDIUM risk. Total score: ?. Please contact for support.",),
        ("Student 9 is HIGH risk. Total score: 38.6. Please contact for support.",),
    ]


def test_numeric_ids_are_preserved_verbatim_and_unknown_keys_are_ignored(spark):
    entries = [
        f'{{"student_id" : {number} }}' for number in ("7.50", "1e3", "1E25", "-0")
    ]
    entries.append(
        '{"x": 1, "x": "\\"student_id\\": 5,", "student_id": "9", "total_score": "1.0"}'
    )
    mistyped = ['[{"student_id": 1}, 2]', '{"student_id": 1}', '"[]"', "[null]"]
    student_lists = [f"[{','.join(entries)}]", *mistyped]
    events = [
        make_event(n, "at_risk", f'{{"students": {text}}}')
        for n, text in enumerate(student_lists)
    ]
    parsed_df = checkpoint(parse_events(make_df(spark, "notify_events", events)))
    assert collect_sorted(parsed_df, "outcome") == [("accepted",), *[("rejected",)] * 4]
    recipients = collect_sorted(
        explode_notifications(parsed_df), "entry_no", "recipient_id"
    )
    assert recipients == list(enumerate(["7.50", "1e3", "1E25", "-0", "9"]))


def test_mark_all_read_updates_unread_notifications_existing_at_receipt_time(spark):
    notifications = [
        notification(1, "a", created=2),
        notification(2, "a", created=None),
        notification(3, "a", created=3),
        notification(4, "a", is_read=None),
        notification(5, "a", is_read=True),
        notification(6, "b"),
    ]
    receipts_df = make_df(
        spark,
        "read_receipts",
        [make_receipt(1, "a", None, 2), make_receipt(2, "a", None, 1)],
    )
    marked_df = inbox.mark_all_read(
        make_df(spark, "notifications", notifications), receipts_df
    )
    assert collect_sorted(marked_df, "notification_id", "is_read", "changed") == [
        (1, True, True),
        (2, True, True),
        (3, False, False),
        (4, None, False),
        (5, True, False),
        (6, False, False),
    ]


def test_read_latency_uses_first_receipt_since_creation(spark):
    notifications_df = make_df(
        spark, "notifications", [notification(n, "a") for n in range(5)]
    )
    reads = [(0, -1), (0, 1), (0, 9), (1, 2), (2, -1)]
    receipts = [make_receipt(n, "a", *read) for n, read in enumerate(reads)] + [
        make_receipt(9, "b", 3, 1)
    ]
    stats_df = inbox.delivery_stats(
        notifications_df, make_df(spark, "read_receipts", receipts)
    )
    assert collect_sorted(stats_df, "*") == [
        ("push", "reminder", 5, 5, 0, 3, 0.6, 1.5 * 86_400)
    ]
