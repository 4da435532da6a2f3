"""DuckDB SQL reference queries for ``stores``.

Profile changes have no reference query: the unique email constraint makes each request depend on
all earlier requests.
"""

from marklake.queries.marks_sql import CSV_SCAN_LENIENT, ROSTER_FROM_CSV
from marklake.queries.reports_sql import CURRENT_SCORES, with_grades
from marklake.queries.sql_dialect import MARK_RANGES, round_half_even, within

_IN_RANGE = {name: within(name, max_value) for name, max_value in MARK_RANGES.items()}
_ALL_IN_RANGE = " AND ".join(_IN_RANGE.values())
_ATTENDANCE_COLUMNS = ("lectures_attended", "labs_attended")
_STATE_COLUMNS = (*MARK_RANGES, *_ATTENDANCE_COLUMNS)
_GRADED_STATE_COLUMNS = (
    f"{', '.join(_STATE_COLUMNS)}, total_score, grade, attendance_rate"
)
_INSERT_EXPRESSIONS = {
    **{name: round_half_even(name, 1) for name in MARK_RANGES},
    **{name: f"coalesce({name}, 0)" for name in _ATTENDANCE_COLUMNS},
}
_IS_VALID = f"coalesce(student_id IS NOT NULL AND {_ALL_IN_RANGE}, false)"
_EXCEEDS_MAX_LENGTH = "coalesce(length(name) > 100 OR length(gender) > 10, false)"
_IS_VALID_PATCH = f"coalesce({_ALL_IN_RANGE}, true)"


def _format_columns(template: str, columns: dict | tuple) -> str:
    expressions = columns if isinstance(columns, dict) else dict.fromkeys(columns)
    return ", ".join(
        template.format(c=name, v=expr) for name, expr in expressions.items()
    )


VALIDATE_SCORE_INPUT = f"""
SELECT request_id, student_id, {_IS_VALID} AS accepted,
    concat_ws('; ', if(student_id IS NULL, 'missing student_id', NULL),
        {_format_columns("if({v}, NULL, 'invalid {c}')", _IN_RANGE)}) AS errors,
    {_format_columns("if(accepted, {v}, NULL) AS {c}", _INSERT_EXPRESSIONS)}
FROM score_requests WHERE op = 'create'"""

INSERT_SCORES = f"""
WITH settled AS (
    SELECT request_id, student_id, CASE WHEN NOT {_IS_VALID} THEN 'invalid'
        WHEN student_id IN (SELECT student_id FROM scores WHERE NOT is_deleted) THEN 'duplicate'
        WHEN request_id > min(if({_IS_VALID} AND NOT {_EXCEEDS_MAX_LENGTH}, request_id, NULL))
            OVER (PARTITION BY student_id) THEN 'duplicate'
        WHEN {_EXCEEDS_MAX_LENGTH} THEN 'too_long' ELSE 'created' END AS outcome
    FROM score_requests WHERE op = 'create'
)
SELECT s.*, total_score, grade, attendance_rate FROM settled s
LEFT JOIN {with_grades(f"({VALIDATE_SCORE_INPUT})")} g
    ON g.request_id = if(outcome = 'created', s.request_id, NULL)"""

_PATCHED_SCORES = f"""(
    SELECT score_id, s.student_id, {_format_columns("coalesce(p.{c}, s.{c}) AS {c}", _STATE_COLUMNS)},
        coalesce(patches, 0) AS patches_applied
    FROM scores s LEFT JOIN (
        FROM (SELECT student_id, count(*) AS patches,
                  {_format_columns("arg_max({c}, request_id) AS {c}", _STATE_COLUMNS)}
              FROM score_requests WHERE op = 'patch' AND {_IS_VALID_PATCH} GROUP BY student_id)
        JOIN (SELECT student_id, score_id FROM {CURRENT_SCORES}) USING (student_id)
    ) p USING (score_id))"""

PATCH_SCORES = f"""
SELECT score_id, student_id, {_GRADED_STATE_COLUMNS}, patches_applied FROM {with_grades(_PATCHED_SCORES)}"""

# Recursive CTE that replays each student's requests in order; `score` is the state after each step.
SCORE_STEPS = f"""(
    WITH RECURSIVE queue AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY request_id) AS turn,
            {_IS_VALID} AS valid, {_EXCEEDS_MAX_LENGTH} AS too_long, {_IS_VALID_PATCH} AS good_patch
        FROM score_requests
    ), steps(student, step, request, step_op, outcome, score) AS (
        SELECT student_id, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR,
            if(score_id IS NULL, NULL, struct_pack(name, {", ".join(_STATE_COLUMNS)}))
        FROM {CURRENT_SCORES} FULL JOIN (SELECT DISTINCT student_id FROM queue) USING (student_id)
        UNION ALL
        SELECT student, turn, request_id, op,
            CASE WHEN op NOT IN ('create', 'patch', 'delete', 'get') THEN 'unsupported'
                WHEN op = 'create' THEN CASE WHEN NOT valid THEN 'invalid'
                    WHEN score IS NOT NULL THEN 'duplicate'
                    WHEN too_long THEN 'too_long' ELSE 'created' END
                WHEN score IS NULL THEN 'not_found'
                WHEN op = 'patch' THEN if(good_patch, 'updated', 'invalid')
                ELSE if(op = 'delete', 'deleted', 'found') END AS verdict,
            CASE verdict WHEN 'created' THEN struct_pack(name, {_format_columns("{c} := {v}", _INSERT_EXPRESSIONS)})
                WHEN 'updated' THEN struct_pack(
                    name := score.name, {_format_columns("{c} := coalesce({c}, score.{c})", _STATE_COLUMNS)})
                WHEN 'deleted' THEN NULL ELSE score END
        FROM steps JOIN queue ON student IS NOT DISTINCT FROM student_id AND turn = step + 1
    )
    SELECT student AS student_id, step, request AS request_id, step_op AS op, outcome,
        score IS NOT NULL AS has_score, score.*
    FROM steps)"""

SCORE_STORE_REPLAY = f"""
SELECT student_id, name, {_GRADED_STATE_COLUMNS} FROM {with_grades(SCORE_STEPS)}
QUALIFY step = max(step) OVER (PARTITION BY student_id) AND has_score"""

SCORE_REQUEST_OUTCOMES = f"""
SELECT op, outcome, count(*) AS request_count FROM {SCORE_STEPS} WHERE step > 0 GROUP BY ALL"""

RESULT_TITLE = "if(is_pass, '✅', '❌') || ' Result: ' || pass_fail || ' — ' || total_score || '/100'"

SEEDED_SCORES = f"""(
    SELECT student_id, {_format_columns("{v} AS {c}", _INSERT_EXPRESSIONS)} FROM (
        FROM ({CSV_SCAN_LENIENT}) WHERE {_IS_VALID}
        QUALIFY line_id = min(line_id) OVER (PARTITION BY student_id)))"""

SEED_LOAD = f"""
WITH profiles AS (
    SELECT line_id, CASE
        WHEN line_id > min(if({_EXCEEDS_MAX_LENGTH}, NULL, line_id)) OVER (PARTITION BY student_id)
        THEN 'skipped' WHEN {_EXCEEDS_MAX_LENGTH} THEN 'failed' ELSE 'created' END AS student_outcome
    FROM ({ROSTER_FROM_CSV})
), lines AS (
    SELECT *, CASE WHEN NOT {_IS_VALID} THEN 'failed'
        WHEN line_id > min(if({_IS_VALID}, line_id, NULL)) OVER (PARTITION BY student_id)
        THEN 'skipped' ELSE 'created' END AS score_outcome
    FROM ({CSV_SCAN_LENIENT})
), created AS (
    SELECT line_id, {_format_columns("{v} AS {c}", _INSERT_EXPRESSIONS)} FROM lines WHERE score_outcome = 'created'
)
SELECT line_id, student_id, coalesce(student_outcome, 'failed') AS student_outcome, score_outcome,
    total_score, grade, {RESULT_TITLE} AS notification_title
FROM lines LEFT JOIN profiles USING (line_id) LEFT JOIN {with_grades("created")} USING (line_id)"""

LOOKUP_SCORES = f"""
SELECT request_id, student_id, score_id IS NOT NULL AS found, score_id, s.name, total_score, grade,
    pass_fail, attendance_rate
FROM score_requests LEFT JOIN {with_grades(CURRENT_SCORES)} s USING (student_id) WHERE op = 'get'"""

LOOKUP_STUDENTS = """
SELECT request_id, s.student_id IS NOT NULL AS found, r.student_id, s.name, s.age, s.gender,
    s.email, s.previous_gpa, s.role, s.status
FROM student_requests r LEFT JOIN students s ON s.student_id = r.student_id AND NOT is_deleted
WHERE op = 'get'"""

SEARCH_STUDENTS = """
SELECT student_id, name, gender, email, status,
    (row_number() OVER (ORDER BY student_id) + 19) // 20 AS page, count(*) OVER () AS total_matches
FROM students WHERE NOT is_deleted AND gender ILIKE '%male%' AND name ILIKE '%O_V%'"""


def _soft_delete_sql(store_name: str, log_name: str, id_column: str) -> str:
    return f"""
    SELECT '{store_name}' AS store, request_id, student_id,
        if(row_id IS NULL, 'not_found', 'deleted') AS outcome, row_id
    FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY request_id) AS turn
          FROM {log_name} WHERE op = 'delete')
    LEFT JOIN (SELECT student_id, {id_column} AS row_id,
                   row_number() OVER (PARTITION BY student_id ORDER BY {id_column} DESC) AS turn
               FROM {store_name} WHERE NOT is_deleted) USING (student_id, turn)"""


SOFT_DELETE = f"""
{_soft_delete_sql("students", "student_requests", "student_id")}
UNION ALL {_soft_delete_sql("scores", "score_requests", "score_id")}"""


def _max_length_checks(**limits: int) -> list[tuple[str, str, str]]:
    return [
        (name, "length", f"length({name}) > {limit}") for name, limit in limits.items()
    ]


def _not_null_checks(*columns: str) -> list[tuple[str, str, str]]:
    return [(name, "null", f"{name} IS NULL") for name in columns]


_PROFILE_CHECKS = [
    *_not_null_checks("student_id", "name"),
    *_max_length_checks(name=100, gender=10, email=120, role=20, status=20),
]
_SCORE_CHECKS = [
    *_not_null_checks("student_id", *MARK_RANGES),
    *_max_length_checks(name=100, gender=10),
    *((name, "range", f"NOT {in_range}") for name, in_range in _IN_RANGE.items()),
]
_NOTIFICATION_CHECKS = [
    *_max_length_checks(
        recipient_id=20, recipient_email=120, event_type=50, title=200, error_msg=500
    ),
    ("channel", "domain", "channel NOT IN ('email', 'push', 'sms', 'in_app')"),
    ("status", "domain", "status NOT IN ('pending', 'sent', 'failed', 'cancelled')"),
]
_DUPLICATE_EMAIL = (
    "email IN (SELECT email FROM students GROUP BY 1 HAVING count(*) > 1)"
)
_DUPLICATE_STUDENT_ID = """NOT is_deleted AND student_id IN (
    SELECT student_id FROM scores WHERE NOT is_deleted GROUP BY 1 HAVING count(*) > 1)"""

CONSTRAINT_AUDIT = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {id_column} AS row_id, '{column}' AS column_name, "
    f"'{violation}' AS violation FROM {table} WHERE {row_filter} AND {violation_condition}"
    for table, id_column, row_filter, checks in [
        (
            "students",
            "student_id",
            "true",
            [*_PROFILE_CHECKS, ("email", "unique", _DUPLICATE_EMAIL)],
        ),
        (
            "scores",
            "score_id",
            "true",
            [*_SCORE_CHECKS, ("student_id", "unique", _DUPLICATE_STUDENT_ID)],
        ),
        ("notifications", "notification_id", "true", _NOTIFICATION_CHECKS),
        ("student_requests", "request_id", "op = 'create'", _PROFILE_CHECKS),
        ("score_requests", "request_id", "op = 'create'", _SCORE_CHECKS),
    ]
    for column, violation, violation_condition in checks
)

DUPLICATE_PROFILE_CLUSTERS = """
WITH RECURSIVE claims AS (
    SELECT student_id, lower(trim(email, ' ')) AS email FROM students
    UNION SELECT student_id, lower(trim(email, ' ')) FROM student_requests
), spokes AS (
    SELECT student_id AS a, min(student_id) OVER (PARTITION BY email) AS b
    FROM claims WHERE email != '' QUALIFY a != b
), links AS MATERIALIZED (
    FROM spokes UNION SELECT b, a FROM spokes
), reach(origin, student_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION SELECT origin, b FROM reach JOIN links ON a = student_id
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT student_id, min(origin) AS cluster_id FROM reach GROUP BY student_id)"""
