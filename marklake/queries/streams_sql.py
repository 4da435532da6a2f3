"""DuckDB SQL reference queries for ``streams``, computed as a single batch over all rows."""

from marklake.queries.layers_sql import CSV_BRONZE, SILVER
from marklake.queries.notifications_sql import (
    AT_RISK_ALERTS,
    CALLS,
    FAN_OUT_NOTIFICATIONS,
    NOTIFICATIONS_WITH_RECEIPTS,
    RECORD_NOTIFICATIONS,
    SCORE_POSTED_NOTIFICATIONS,
    with_receipt_flags,
)
from marklake.queries.reports_sql import with_grades
from marklake.queries.sql_dialect import count_if
from marklake.queries.stores_sql import SCORE_STEPS

CSV_DROP_STREAM = f"""
SELECT source_file, student_id, semester, business_key, record_hash, bronze_loaded_at
FROM {CSV_BRONZE}"""

SILVER_STREAM_UPSERT = f"""
SELECT student_id, semester, record_hash, bronze_loaded_at, name, grade_10, letter_grade,
    attendance_category
FROM {SILVER}"""

RISK_CHANGE_STREAM = f"""
WITH levels AS (
    SELECT *, CASE WHEN NOT has_score THEN 'NONE' WHEN total_score < 40 THEN 'HIGH'
        WHEN total_score < 50 OR attendance_rate < 0.5 THEN 'MEDIUM' ELSE 'OK' END AS new_level
    FROM {with_grades(SCORE_STEPS)}
)
SELECT request_id, student_id,
    lag(new_level) OVER (PARTITION BY student_id ORDER BY step) AS old_level, new_level, total_score
FROM levels QUALIFY old_level != new_level"""

NOTIFICATION_STREAM = f"""
FROM ({AT_RISK_ALERTS})
UNION ALL BY NAME SELECT *, 0 AS entry_no FROM ({SCORE_POSTED_NOTIFICATIONS})"""

EVENT_COUNTS_STREAM = f"""
SELECT date_trunc('hour', occurred_at) AS hour_start, kind, count(*) AS event_count,
    {count_if("j IS NULL")} AS malformed_count
FROM {CALLS} GROUP BY 1, 2"""

UNREAD_COUNTS_STREAM = f"""
SELECT recipient_id, count(*) AS total_count,
    {count_if("NOT (is_read OR opened OR swept)")} AS unread_count
FROM {NOTIFICATIONS_WITH_RECEIPTS} GROUP BY recipient_id"""

# The result of `inbox_stream`, excluding `notification_id` because it depends on arrival order.
TRACED_INBOXES = f"""
WITH made AS (
    FROM ({NOTIFICATION_STREAM}) UNION ALL BY NAME FROM ({RECORD_NOTIFICATIONS})
    UNION ALL BY NAME FROM ({FAN_OUT_NOTIFICATIONS})
), everything AS (
    FROM notifications UNION ALL BY NAME
    SELECT made.*, occurred_at AS created_at FROM made JOIN {CALLS} USING (event_id)
)
SELECT *, row_number() OVER (PARTITION BY recipient_id ORDER BY created_at DESC NULLS LAST,
        is_new DESC, source_id DESC, entry_no DESC) AS inbox_order,
    {count_if("NOT is_read")} OVER (PARTITION BY recipient_id) AS unread_count
FROM (
    SELECT event_id IS NOT NULL AS is_new, coalesce(event_id, notification_id) AS source_id,
        coalesce(entry_no, 0) AS entry_no, recipient_id, event_type, title, created_at,
        is_read OR opened OR swept AS is_read
    FROM {with_receipt_flags("everything")})"""
