"""DuckDB SQL equivalents of the queries in ``layers``."""

from marklake.queries.marks_sql import CSV_SCAN_TYPED, with_validation
from marklake.queries.sql_dialect import (
    SHEET_COLUMNS_SQL,
    attendance_bin,
    round_half_up,
    count_if,
    ten_point_letter,
    performance_tier,
    title_case,
)

AGE_BAND = (
    "CASE WHEN age <= 19 THEN '≤19' WHEN age <= 21 THEN '20-21' WHEN age <= 23 THEN '22-23' "
    "ELSE '24+' END"
)


def _bronze(sheets: str) -> str:
    return f"""(
    FROM (SELECT *, md5(concat_ws('|', student_id, semester)) AS business_key,
              md5(concat_ws('|', {SHEET_COLUMNS_SQL}, semester)) AS record_hash, loaded_at AS bronze_loaded_at
          FROM {with_validation(sheets)} WHERE is_valid)
    QUALIFY rank() OVER (PARTITION BY business_key, record_hash ORDER BY loaded_at) = 1)"""


def _graded(versions: str) -> str:
    return f"""(
    SELECT * REPLACE ({title_case("name")} AS name, {title_case("gender")} AS gender),
        {round_half_up("quiz1_marks + quiz2_marks + quiz3_marks")} AS quiz_total_30,
        {round_half_up("midterm_marks / 30 * 20")} AS midterm_component_20,
        {round_half_up("final_marks / 50 * 50")} AS final_component_50,
        {round_half_up("quiz_total_30 + midterm_component_20 + final_component_50")} AS total_score_100,
        {round_half_up("total_score_100 / 10")} AS grade_10,
        {round_half_up("grade_10 / 10 * 4")} AS gpa_est_4,
        {round_half_up("gpa_est_4 - previous_gpa")} AS gpa_delta, gpa_delta > 0 AS is_improved,
        lectures_attended::BIGINT + labs_attended AS attendance_total,
        {round_half_up("attendance_total / 20", 3)} AS attendance_ratio,
        {ten_point_letter("grade_10")} AS letter_grade, {performance_tier("letter_grade")} AS performance_tier,
        CASE WHEN attendance_ratio >= 0.9 THEN 'Full' WHEN attendance_ratio >= 0.75 THEN 'Regular'
             WHEN attendance_ratio >= 0.5 THEN 'Irregular' ELSE 'Absent Risk'
        END AS attendance_category
    FROM {versions})"""


def _silver(bronze: str) -> str:
    return _graded(
        f"""(
    SELECT semester, {SHEET_COLUMNS_SQL}, record_hash, bronze_loaded_at FROM {bronze}
    QUALIFY row_number() OVER (
        PARTITION BY student_id, semester ORDER BY bronze_loaded_at DESC, record_hash DESC) = 1)"""
    )


BRONZE = _bronze("submissions")
SILVER = _silver(BRONZE)
CSV_BRONZE = _bronze(f"({CSV_SCAN_TYPED})")

BRONZE_LOAD = f"""
SELECT submission_id, student_id, semester, business_key, record_hash, bronze_loaded_at,
    loaded_at::DATE AS bronze_loaded_date, strftime(loaded_at, '%Y%m%d_%H%M%S') AS bronze_batch_id
FROM {BRONZE}"""

LOAD_HISTORY = f"""
SELECT row_number() OVER (ORDER BY max(bronze_loaded_at) DESC) AS recency, bronze_batch_id,
    max(bronze_loaded_at) AS loaded_at, count(*) AS rows_added
FROM ({BRONZE_LOAD}) GROUP BY bronze_batch_id QUALIFY recency <= 5"""

ROWS_PER_SEMESTER = f"""
SELECT semester, count(*) AS bronze_rows,
    count(*) - count(DISTINCT student_id) AS duplicates_removed,
    count(DISTINCT student_id) AS silver_rows
FROM {BRONZE} GROUP BY semester"""

DEDUP_SUMMARY = f"""
SELECT semester, received_rows, valid_rows, valid_rows - coalesce(bronze_rows, 0) AS resent_rows,
    coalesce(bronze_rows, 0) AS bronze_rows, coalesce(duplicates_removed, 0) AS duplicates_removed,
    coalesce(silver_rows, 0) AS silver_rows
FROM (SELECT semester, count(*) AS received_rows, {count_if("is_valid")} AS valid_rows
      FROM {with_validation("submissions")} GROUP BY semester)
LEFT JOIN ({ROWS_PER_SEMESTER}) USING (semester)"""

_VERSIONS = _graded(
    f"""(
    SELECT * FROM {BRONZE} QUALIFY row_number() OVER (
        PARTITION BY student_id, semester, bronze_loaded_at ORDER BY record_hash DESC) = 1)"""
)

MARK_VERSION_HISTORY = f"""
SELECT student_id, semester, row_number() OVER record AS version_no, record_hash,
    bronze_loaded_at AS valid_from, lead(bronze_loaded_at) OVER record AS valid_to, grade_10,
    letter_grade, coalesce(letter_grade != lag(letter_grade) OVER record, false) AS letter_changed
FROM {_VERSIONS} WINDOW record AS (PARTITION BY student_id, semester ORDER BY bronze_loaded_at)"""

SILVER_BUILD = f"SELECT * EXCLUDE (record_hash, bronze_loaded_at) FROM {SILVER}"

_EARLIER_SILVER = _silver(
    _bronze("(FROM submissions WHERE loaded_at < TIMESTAMP '2025-01-01')")
)

SILVER_UPSERT = f"""
SELECT student_id, semester, n.record_hash, n.grade_10, n.letter_grade,
    o.grade_10 AS previous_grade_10, o.letter_grade AS previous_letter_grade,
    CASE WHEN o.record_hash IS NULL THEN 'inserted'
         WHEN o.record_hash = n.record_hash THEN 'unchanged' ELSE 'updated' END AS change
FROM {SILVER} n LEFT JOIN {_EARLIER_SILVER} o USING (student_id, semester)"""

ETL_FULL_RUN = f"""
WITH bronze AS {CSV_BRONZE}
SELECT student_id, semester, name, gender, total_score_100 AS avg_total_score,
    grade_10 AS avg_grade_10, {round_half_up("attendance_ratio")} AS avg_attendance_ratio,
    letter_grade AS overall_grade,
    rank() OVER (PARTITION BY semester ORDER BY grade_10 DESC) AS rank_in_semester, bronze_rows
FROM {_silver("bronze")}
JOIN (SELECT student_id, semester, count(*) AS bronze_rows FROM bronze GROUP BY ALL)
    USING (student_id, semester)"""

TABLE_AUDIT = f"""
WITH lines AS {with_validation(f"({CSV_SCAN_TYPED})")}, bronze AS {CSV_BRONZE},
    silver AS {_silver("bronze")}
SELECT 'staging' AS table_name, true AS written, count(*) AS row_count FROM lines WHERE is_valid
UNION ALL SELECT 'quarantine', true, count(*) FROM lines WHERE NOT is_valid
UNION ALL SELECT 'bronze', true, count(*) FROM bronze
UNION ALL SELECT unnest(['silver', 'student_summary', 'ml_features']), true, count(*) FROM silver
UNION ALL SELECT 'cohort_analytics', true, count(DISTINCT (semester, gender, {AGE_BAND}))
    FROM silver
UNION ALL SELECT 'attendance_analytics', true,
    count(DISTINCT (semester, {attendance_bin("attendance_ratio")})) FROM silver"""

ETL_RESTART = f"""
SELECT semester, bronze_rows, silver_rows, count(*) AS summary_rows,
    count(DISTINCT (gender, {AGE_BAND})) AS cohort_rows,
    count(DISTINCT {attendance_bin("attendance_ratio")}) AS attendance_rows,
    {count_if("grade_10 < 5.5")} AS at_risk_rows,
    sum(round(grade_10 * 100)::BIGINT) / 100 AS grade_10_sum
FROM {SILVER} JOIN ({ROWS_PER_SEMESTER}) USING (semester) GROUP BY ALL"""
