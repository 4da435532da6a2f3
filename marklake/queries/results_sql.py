"""DuckDB SQL equivalents of the queries in ``results``.

Queries that need sequential processing to enforce email uniqueness are omitted.
"""

from marklake.queries.layers_sql import SILVER
from marklake.queries.marks_sql import ROSTER_FROM_CSV
from marklake.queries.notifications_sql import with_receipt_flags
from marklake.queries.reports_sql import CURRENT_SCORES, with_grades
from marklake.queries.sql_dialect import MARKS, count_if
from marklake.queries.stores_sql import RESULT_TITLE, SEEDED_SCORES

_SCORE_COLUMNS = f"{MARKS}, lectures_attended, labs_attended"

_RELEASED_SCORES = f"""(
    SELECT student_id, score_id, false AS seeded, {_SCORE_COLUMNS} FROM scores WHERE NOT is_deleted
    UNION ALL SELECT student_id, NULL, true, {_SCORE_COLUMNS}
    FROM {SEEDED_SCORES} ANTI JOIN {CURRENT_SCORES} USING (student_id))"""

RESULTS_RELEASE = f"""
WITH live AS (
    SELECT *, student_id::VARCHAR AS recipient_id, CASE WHEN total_score < 40 THEN 'HIGH'
        WHEN total_score < 50 OR attendance_rate < 0.5 THEN 'MEDIUM' END AS risk_level
    FROM {with_grades(_RELEASED_SCORES)}
), profiles AS (
    SELECT student_id, email FROM students WHERE NOT is_deleted
    UNION SELECT student_id, email FROM ({ROSTER_FROM_CSV})
    ANTI JOIN students a USING (student_id) ANTI JOIN students b USING (email)
    WHERE NOT coalesce(length(name) > 100 OR length(gender) > 10, false)
), everything AS (
    FROM notifications UNION ALL BY NAME
    SELECT *, 'sent' AS status, false AS is_read, TIMESTAMP '2025-12-01' AS created_at FROM (
        SELECT recipient_id, 'score_posted' AS event_type FROM live WHERE seeded
        UNION ALL SELECT recipient_id, 'at_risk_alert' FROM live WHERE risk_level IS NOT NULL)
), inboxes AS (
    SELECT recipient_id, {count_if("NOT seen")} AS unread, {count_if("is_alert")} AS alerts,
        {count_if("is_alert AND seen")} AS alerts_seen
    FROM (SELECT *, is_read OR opened OR swept AS seen,
              event_type = 'at_risk_alert' AND status = 'sent' AS is_alert
          FROM {with_receipt_flags("everything")})
    GROUP BY recipient_id
)
SELECT student_id, seeded, total_score, grade, email, coalesce(unread, 0) AS unread_count,
    risk_level, if(risk_level IS NULL, NULL, alerts) AS alerts_sent,
    if(risk_level IS NULL, NULL, alerts_seen) AS alerts_read,
    CASE WHEN alerts_read = 0 THEN 'unread' WHEN alerts_read > 0 THEN 'read' END AS follow_up
FROM live LEFT JOIN profiles USING (student_id) LEFT JOIN inboxes USING (recipient_id)
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY score_id DESC) = 1"""

_LATEST_MARKS = f"""(
    SELECT student_id, semester, {_SCORE_COLUMNS} FROM {SILVER}
    QUALIFY semester = max(semester) OVER (PARTITION BY student_id))"""

SCORE_STORE_SYNC = f"""
SELECT student_id, semester, CASE WHEN old_values IS NULL THEN 'created'
        WHEN old_values IS DISTINCT FROM [{_SCORE_COLUMNS}] THEN 'updated' ELSE 'unchanged' END AS outcome,
    old_total_score, old_grade, total_score, grade, attendance_rate,
    if(total_score IS DISTINCT FROM old_total_score, {RESULT_TITLE}, NULL) AS notification_title
FROM {with_grades(_LATEST_MARKS)} LEFT JOIN (
    SELECT student_id, [{_SCORE_COLUMNS}] AS old_values, total_score AS old_total_score, grade AS old_grade
    FROM {with_grades(CURRENT_SCORES)}
) USING (student_id)"""
