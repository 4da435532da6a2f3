"""DuckDB SQL equivalents of the queries in ``notifications``."""

from marklake.queries.reports_sql import AT_RISK_STUDENTS
from marklake.queries.sql_dialect import count_if


def _is_text(field: str, max_length: int | None = None) -> str:
    length_check = f" AND length(j ->> '{field}') <= {max_length}" if max_length else ""
    return f"(json_type(j, '{field}') = 'VARCHAR'{length_check})"


def _is_optional_text(field: str, max_length: int) -> str:
    return f"((j ->> '{field}') IS NULL OR {_is_text(field, max_length)})"


def _array_entries(field: str) -> str:
    return f"json_extract(j, '$.{field}[*]')"


def _all_entries_match(field: str, condition: str) -> str:
    invalid_entries = f"list_filter({_array_entries(field)}, lambda e: NOT coalesce({condition}, false))"
    return f"json_type(j, '{field}') = 'ARRAY' AND len({invalid_entries}) = 0"


def _explode_entries(field: str, relation: str) -> str:
    return f"""(
    SELECT event_id, j, unnest({_array_entries(field)}) AS e,
        (generate_subscripts({_array_entries(field)}, 1) - 1)::INT AS entry_no
    FROM {relation})"""


_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_CHANNEL = "coalesce(j ->> 'channel', 'in_app')"
_HAS_VALID_CONTENT = f"""{_is_text("event_type", 50)} AND {_is_text("title", 200)} AND {_is_text("body")}
    AND {_CHANNEL} IN ('email', 'push', 'in_app')"""
_CONTENT_COLUMNS = f"""{_CHANNEL} AS channel, j ->> 'event_type' AS event_type, j ->> 'title' AS title,
    j ->> 'body' AS body"""
_SENT_COLUMNS = "'sent' AS status, false AS is_read"

CALLS = r"""(
    SELECT *,
        if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL)::JSON AS j
    FROM (SELECT DISTINCT * FROM notify_events))"""

RECORD_NOTIFICATIONS = f"""
SELECT event_id, j ->> 'recipient_id' AS recipient_id, j ->> 'recipient_email' AS recipient_email,
    {_CONTENT_COLUMNS}, {_SENT_COLUMNS}
FROM {CALLS} WHERE kind = 'send' AND {_is_text("recipient_id", 20)}
    AND {_is_optional_text("recipient_email", 120)} AND {_HAS_VALID_CONTENT}"""

_IS_VALID_RECIPIENT = "json_type(e) = 'VARCHAR' AND length(e ->> '$') <= 20"
_BULK_CALLS = f"""(
    FROM {CALLS}
    WHERE kind = 'bulk' AND {_HAS_VALID_CONTENT} AND {_all_entries_match("recipient_ids", _IS_VALID_RECIPIENT)})"""

FAN_OUT_NOTIFICATIONS = f"""
SELECT event_id, entry_no, e ->> '$' AS recipient_id, NULL::VARCHAR AS recipient_email, {_CONTENT_COLUMNS},
    {_SENT_COLUMNS}
FROM {_explode_entries("recipient_ids", _BULK_CALLS)}"""

SCORE_POSTED_NOTIFICATIONS = f"""
SELECT event_id, j ->> 'student_id' AS recipient_id, j ->> 'student_email' AS recipient_email,
    if(recipient_email != '', 'email', 'in_app') AS channel, 'score_posted' AS event_type,
    concat(if(verdict = 'PASS', '✅', '❌'), ' Result: ', verdict, ' — ', total, '/100') AS title,
    concat('Student ', recipient_id, ': total_score=', total, ', grade=', j ->> 'grade',
        ', result=', verdict, '.') AS body, {_SENT_COLUMNS}
FROM (SELECT *, j ->> 'pass_fail' AS verdict, TRY_CAST(j ->> 'total_score' AS DOUBLE) AS total
      FROM {CALLS})
WHERE kind = 'score_posted' AND {_is_text("student_id", 20)} AND {_is_text("grade")}
    AND {_is_text("pass_fail")} AND json_type(j, 'total_score') IN {_NUMERIC_TYPES}
    AND {_is_optional_text("student_email", 120)} AND length(title) <= 200"""

_IS_VALID_STUDENT = "length(e ->> 'student_id') <= 20"
_AT_RISK_CALLS = f"""(
    FROM {CALLS} WHERE kind = 'at_risk' AND {_all_entries_match("students", _IS_VALID_STUDENT)})"""

AT_RISK_ALERTS = f"""
SELECT event_id, entry_no, e ->> 'student_id' AS recipient_id, NULL::VARCHAR AS recipient_email,
    'in_app' AS channel, 'at_risk_alert' AS event_type,
    '⚠️ At-Risk Alert — Student ' || recipient_id AS title,
    concat('Student ', recipient_id, ' is ', coalesce(e ->> 'risk_level', 'MEDIUM'),
        ' risk. Total score: ',
        if(json_type(e, 'total_score') IN {_NUMERIC_TYPES},
           TRY_CAST(e ->> 'total_score' AS DOUBLE)::VARCHAR, coalesce(e ->> 'total_score', '?')),
        '. Please contact for support.') AS body, {_SENT_COLUMNS}
FROM {_explode_entries("students", _AT_RISK_CALLS)}"""

NOTIFICATION_DISPATCH = f"""
WITH accepted AS (
    SELECT event_id, 1 AS made FROM ({RECORD_NOTIFICATIONS})
    UNION ALL SELECT event_id, 1 FROM ({SCORE_POSTED_NOTIFICATIONS})
    UNION ALL SELECT event_id, len({_array_entries("recipient_ids")}) FROM {_BULK_CALLS}
    UNION ALL SELECT event_id, len({_array_entries("students")}) FROM {_AT_RISK_CALLS}
)
SELECT event_id, kind,
    CASE WHEN kind NOT IN ('send', 'bulk', 'score_posted', 'at_risk') THEN 'unsupported'
         WHEN made IS NULL THEN 'rejected' ELSE 'accepted' END AS outcome, coalesce(made, 0) AS sent
FROM {CALLS} LEFT JOIN accepted USING (event_id)"""

AT_RISK_ALERT_RUN = f"""
SELECT score_id, student_id::VARCHAR AS recipient_id, NULL::VARCHAR AS recipient_email,
    'in_app' AS channel, 'at_risk_alert' AS event_type,
    '⚠️ At-Risk Alert — Student ' || student_id AS title,
    concat('Student ', student_id, ' is ', risk_level, ' risk. Total score: ', total_score,
        '. Please contact for support.') AS body, {_SENT_COLUMNS}
FROM ({AT_RISK_STUDENTS})"""


def with_receipt_flags(relation: str) -> str:
    """Return a subquery that adds read receipt columns to the notifications in ``relation``.

    ``opened`` flags a matching ``read`` receipt, ``swept`` flags an unread notification covered by
    a ``read_all`` receipt, and ``wait`` is the seconds from creation to the next ``read`` receipt.
    """
    return f"""(
    SELECT *,
        EXISTS (FROM read_receipts r WHERE action = 'read' AND r.recipient_id = n.recipient_id
                AND r.notification_id = n.notification_id) AS opened,
        is_read IS FALSE AND coalesce(coalesce(created_at, '-infinity') <= (
            SELECT max(received_at) FROM read_receipts r
            WHERE action = 'read_all' AND r.recipient_id = n.recipient_id), false) AS swept,
        (SELECT min(epoch_us(received_at) - epoch_us(created_at)) / 1e6 FROM read_receipts r
         WHERE action = 'read' AND r.recipient_id = n.recipient_id
             AND r.notification_id = n.notification_id AND received_at >= created_at) AS wait
    FROM {relation} n)"""


NOTIFICATIONS_WITH_RECEIPTS = with_receipt_flags("notifications")

MARK_READ = f"""
SELECT notification_id, recipient_id, opened OR is_read AS is_read,
    opened AND r.is_read IS NOT TRUE AS changed
FROM {NOTIFICATIONS_WITH_RECEIPTS} r"""

UNMATCHED_READ_RECEIPTS = """
SELECT DISTINCT r.* FROM read_receipts r
ANTI JOIN notifications USING (notification_id, recipient_id) WHERE action = 'read'"""

MARK_ALL_READ = f"""
SELECT notification_id, recipient_id, swept OR is_read AS is_read, swept AS changed
FROM {NOTIFICATIONS_WITH_RECEIPTS}"""

RECIPIENT_INBOX = """
SELECT notification_id, recipient_id, event_type, title, created_at,
    row_number() OVER (PARTITION BY recipient_id
                       ORDER BY created_at DESC NULLS LAST, notification_id DESC) AS inbox_order,
    count(*) OVER (PARTITION BY recipient_id) AS inbox_total
FROM notifications WHERE NOT is_read"""

NOTIFICATION_DELIVERY_STATS = f"""
SELECT channel, event_type, count(*) AS total_count, {count_if("was_sent")} AS sent_count,
    count(*) FILTER (WHERE status = 'failed') AS failed_count,
    {count_if("was_sent AND (is_read OR opened OR swept)")} AS read_count,
    read_count / nullif(sent_count, 0) AS read_rate,
    median(wait) FILTER (WHERE was_sent) AS median_wait_seconds
FROM (SELECT *, status = 'sent' AS was_sent FROM {NOTIFICATIONS_WITH_RECEIPTS}) GROUP BY channel, event_type"""
