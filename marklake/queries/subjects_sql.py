"""DuckDB SQL reference queries for ``subjects``."""

from marklake.queries.sql_dialect import (
    difficulty,
    exact_mean,
    count_if,
    ratio,
    ten_point_letter,
    within,
)


def _percentage(condition: str) -> str:
    return ratio(f"100 * {count_if(condition)}", "count(*)")


def _to_decimal(column: str) -> str:
    return f"{column}::VARCHAR::DECIMAL(19, 12)"


_FAIL_COUNT = count_if("grade = 'F'")
_FAIL_RATE = _percentage("grade = 'F'")
_PASS_RATE = _percentage("grade != 'F'")
_EXCELLENT_RATE = _percentage("grade = 'A'")

SUBJECT_GPA = f"""
SELECT student_id, semester, major, subject,
    if(exam_date SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}', TRY_CAST(exam_date AS DATE), NULL)
        AS exam_date,
    midterm_score, final_score, attendance_rate,
    round(({_to_decimal("midterm_score")} * 0.3 + {_to_decimal("final_score")} * 0.7)
        * {_to_decimal("attendance_rate")}, 3)::VARCHAR::DOUBLE AS gpa,
    {ten_point_letter("gpa")} AS grade
FROM subject_scores
WHERE student_id IS NOT NULL AND subject IS NOT NULL AND semester IS NOT NULL
    AND {within("midterm_score", 10)} AND {within("final_score", 10)}
    AND {within("attendance_rate", 1)}"""

MAJOR_STATS = f"""
SELECT major, count(DISTINCT student_id) AS student_count, {exact_mean("gpa")} AS avg_gpa,
    {_PASS_RATE} AS pass_rate, {_FAIL_RATE} AS fail_rate
FROM ({SUBJECT_GPA}) GROUP BY major"""

SUBJECT_STATS = f"""
SELECT subject, count(*) AS enrollments, {exact_mean("gpa")} AS avg_gpa,
    {exact_mean("midterm_score")} AS avg_midterm, {exact_mean("final_score")} AS avg_final,
    {_FAIL_RATE} AS fail_rate, {difficulty("fail_rate")} AS difficulty
FROM ({SUBJECT_GPA}) GROUP BY subject"""

STUDENT_RISK_PROFILE = f"""
SELECT student_id, {exact_mean("gpa")} AS avg_gpa, {_FAIL_COUNT} AS fail_count,
    {exact_mean("attendance_rate")} AS attendance_avg,
    if(avg_gpa < 4, 'HIGH', 'MEDIUM') AS risk_level
FROM ({SUBJECT_GPA}) GROUP BY student_id HAVING avg_gpa < 5 OR attendance_avg < 0.5"""

SEMESTER_OVERVIEW = f"""
WITH graded AS ({SUBJECT_GPA}), at_risk AS (
    SELECT semester FROM graded GROUP BY semester, student_id
    HAVING {exact_mean("gpa")} < 5 OR {exact_mean("attendance_rate")} < 0.5
)
SELECT semester, count(DISTINCT student_id) AS total_students, count(*) AS total_scores,
    {exact_mean("gpa")} AS avg_gpa, {_PASS_RATE} AS pass_rate, {_EXCELLENT_RATE} AS excellent_rate,
    (SELECT count(*) FROM at_risk WHERE semester = g.semester) AS at_risk_count,
    (SELECT major FROM graded WHERE semester = g.semester AND major IS NOT NULL GROUP BY major
     ORDER BY sum(round(gpa * 1000)::BIGINT) / count(*) DESC, major LIMIT 1) AS top_major,
    (SELECT subject FROM graded WHERE semester = g.semester GROUP BY subject
     ORDER BY {_FAIL_COUNT} / count(*) DESC, subject LIMIT 1) AS hardest_subject
FROM graded g GROUP BY semester"""

ANALYTICS_SNAPSHOT_REFRESH = f"""
WITH graded AS ({SUBJECT_GPA}), members AS (
    SELECT 'major_summary' AS snapshot_type, major AS dimension, * FROM graded
    UNION ALL SELECT 'subject_summary', subject, * FROM graded
    UNION ALL SELECT 'gpa_distribution', grade, * FROM graded
    UNION ALL SELECT 'at_risk', NULL, * FROM graded WHERE gpa < 5 OR attendance_rate < 0.5
), figures AS (
    SELECT snapshot_type, dimension, semester, count(*) AS row_count, {_FAIL_COUNT} AS fail_count,
        {exact_mean("gpa")} AS avg_gpa
    FROM members GROUP BY 1, 2, 3
)
SELECT snapshot_type, dimension, semester,
    to_json(struct_pack(row_count, fail_count, avg_gpa))::VARCHAR AS data,
    row_count, fail_count, avg_gpa
FROM figures"""
