"""DuckDB SQL equivalents of the queries in ``reports``."""

from marklake.queries.sql_dialect import (
    attendance_bin,
    round_half_even,
    count_if,
    performance_tier,
)


def with_grades(relation: str) -> str:
    """Return a subquery that adds the 100-point grading columns to ``relation``."""
    sessions = "coalesce(lectures_attended, 0)::BIGINT + coalesce(labs_attended, 0)"
    return f"""(
    SELECT *, {round_half_even("(quiz1_marks + quiz2_marks + quiz3_marks) / 3 / 10 * 20")} AS quiz_score,
        {round_half_even("midterm_marks / 30 * 30")} AS midterm_score,
        {round_half_even("final_marks / 50 * 50")} AS final_score,
        {round_half_even("quiz_score + midterm_score + final_score")} AS total_score,
        CASE WHEN total_score >= 85 THEN 'A' WHEN total_score >= 70 THEN 'B'
             WHEN total_score >= 55 THEN 'C' WHEN total_score >= 50 THEN 'D' ELSE 'F' END AS grade,
        (strpos('FDCBA', grade) - 1)::DOUBLE AS grade_point, {performance_tier("grade")} AS performance_tier,
        total_score >= 50 AS is_pass, if(is_pass, 'PASS', 'FAIL') AS pass_fail,
        {round_half_even(f"({sessions}) / 18", 3)} AS attendance_rate
    FROM {relation})"""


def _format_value_counts(column: str) -> str:
    return f"""(
    SELECT string_agg({column} || '=' || n, ',' ORDER BY {column})
    FROM (SELECT {column}, count(*) AS n FROM {_LIVE_SCORES} GROUP BY 1))"""


CURRENT_SCORES = """(
    FROM scores WHERE NOT is_deleted
    QUALIFY score_id = max(score_id) OVER (PARTITION BY student_id))"""

_LIVE_SCORES = with_grades("(FROM scores WHERE NOT is_deleted)")
_SUM_HUNDREDTHS = "sum(round(total_score * 100)::BIGINT)"
_MEAN = round_half_even(f"{_SUM_HUNDREDTHS} / (100 * count(*))")
_NON_ZERO_MEAN = round_half_even(
    f"{_SUM_HUNDREDTHS} / (100 * greatest({count_if('total_score != 0')}, 1))"
)
_PASS_RATE = round_half_even(f"{count_if('is_pass')} / count(*) * 100", 1)
_SUMMARY_AGGREGATES = f"""count(*) AS total_students, {count_if("is_pass")} AS pass_count,
    {count_if("NOT is_pass")} AS fail_count,
    {round_half_even("pass_count / total_students * 100")} AS pass_rate_pct,
    {round_half_even("fail_count / total_students * 100")} AS fail_rate_pct"""

SCORE_GRADING = f"""
SELECT score_id, student_id, name, quiz_score, midterm_score, final_score, total_score, grade,
    grade_point, performance_tier, is_pass, pass_fail, attendance_rate
FROM {_LIVE_SCORES}"""

CLASS_SUMMARY = f"""
SELECT {_SUMMARY_AGGREGATES}, {_NON_ZERO_MEAN} AS avg_total_score,
    count(*) FILTER (grade = 'A') AS grade_a, count(*) FILTER (grade = 'B') AS grade_b,
    count(*) FILTER (grade = 'C') AS grade_c, count(*) FILTER (grade = 'D') AS grade_d,
    count(*) FILTER (grade = 'F') AS grade_f
FROM {_LIVE_SCORES} HAVING count(*) > 0"""

CLASS_OVERVIEW = f"""
SELECT {_SUMMARY_AGGREGATES}, {_MEAN} AS avg_total_score, max(total_score) AS max_total_score,
    min(total_score) AS min_total_score, {_format_value_counts("grade")} AS grade_distribution,
    {_format_value_counts("performance_tier")} AS performance_distribution
FROM {_LIVE_SCORES} HAVING count(*) > 0"""

GRADE_DISTRIBUTION = f"""
SELECT grade, count(*) AS student_count,
    {round_half_even("count(*) / sum(count(*)) OVER () * 100")} AS percentage
FROM {_LIVE_SCORES} GROUP BY grade"""

SCORE_BANDS = f"""
WITH bands(band, sort_order, low, high) AS (VALUES
    ('90-100', 1, 90, 101), ('80-89', 2, 80, 90), ('70-79', 3, 70, 80), ('60-69', 4, 60, 70),
    ('50-59', 5, 50, 60), ('40-49', 6, 40, 50), ('30-39', 7, 30, 40), ('0-29', 8, 0, 30))
SELECT band, sort_order::BIGINT AS sort_order, count(score_id) AS student_count,
    {round_half_even("count(score_id) / greatest(sum(count(score_id)) OVER (), 1) * 100", 1)} AS pct
FROM bands LEFT JOIN {_LIVE_SCORES} ON total_score >= low AND total_score < high
GROUP BY band, sort_order"""

GENDER_BREAKDOWN = f"""
SELECT *, row_number() OVER (ORDER BY avg_score DESC, gender) AS sort_order
FROM (
    SELECT coalesce(nullif(gender, ''), 'Unknown') AS gender, count(*) AS student_count,
        {_MEAN} AS avg_score, {count_if("is_pass")} AS pass_count,
        {count_if("NOT is_pass")} AS fail_count, {_PASS_RATE} AS pass_rate_pct
    FROM {_LIVE_SCORES} GROUP BY 1)"""

ATTENDANCE_IMPACT = f"""
SELECT {attendance_bin("attendance_rate")} AS attendance_bucket, count(*) AS student_count,
    {_MEAN} AS avg_total_score, {_PASS_RATE} AS pass_rate_pct
FROM {_LIVE_SCORES} GROUP BY 1"""

AT_RISK_STUDENTS = f"""
SELECT score_id, student_id, name, total_score, pass_fail, grade, attendance_rate,
    if(total_score < 40, 'HIGH', 'MEDIUM') AS risk_level,
    if(total_score < 50, 'Low score', 'Low attendance') AS reason,
    row_number() OVER (ORDER BY total_score, score_id) AS sort_order
FROM {_LIVE_SCORES} WHERE total_score < 50 OR attendance_rate < 0.5"""

TOP_STUDENTS = f"""
SELECT row_number() OVER (ORDER BY total_score DESC, score_id) AS rank, score_id, student_id, name,
    total_score, grade, pass_fail
FROM {_LIVE_SCORES} QUALIFY rank <= 10"""

PASS_FAIL_REPORT = f"""
SELECT score_id, student_id, name, total_score, pass_fail, is_pass, grade, grade_point,
    performance_tier, quiz_score, midterm_score, final_score,
    if(is_pass, '✅ PASSED', '❌ FAILED') || ' with ' || total_score || '/100' AS message
FROM {_LIVE_SCORES}"""

STUDENT_REPORT = f"""
SELECT score_id, student_id, name, quiz1_marks AS quiz1, quiz2_marks AS quiz2,
    quiz3_marks AS quiz3, midterm_marks AS midterm, final_marks AS final,
    quiz_score AS quiz_weighted, midterm_score AS midterm_weighted, final_score AS final_weighted,
    total_score, grade, grade_point, pass_fail, is_pass, performance_tier, lectures_attended,
    labs_attended, attendance_rate, previous_gpa,
    if(is_pass, '✅ PASSED', '❌ FAILED') || ' — ' || total_score || '/100' AS message
FROM {_LIVE_SCORES}"""

FILTER_SCORES_PAGE = f"""
SELECT score_id, student_id, name, gender, total_score, grade, pass_fail,
    count(*) OVER () AS total_matches
FROM {_LIVE_SCORES} WHERE pass_fail = 'PASS' AND gender ILIKE 'MALE'
ORDER BY score_id LIMIT 20 OFFSET 20"""

CLASS_REPORTS_PUBLISH = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS documents, "
    f"coalesce({score_count_expr}, 0)::BIGINT AS scores_covered FROM ({report_sql})"
    for name, report_sql, score_count_expr in [
        ("class_overview", CLASS_OVERVIEW, "sum(total_students)"),
        ("grade_distribution", GRADE_DISTRIBUTION, "sum(student_count)"),
        ("score_bands", SCORE_BANDS, "sum(student_count)"),
        ("gender_breakdown", GENDER_BREAKDOWN, "sum(student_count)"),
        ("attendance_impact", ATTENDANCE_IMPACT, "sum(student_count)"),
        ("at_risk_students", AT_RISK_STUDENTS, "count(*)"),
        ("top_students", TOP_STUDENTS, "count(*)"),
        ("student_report", STUDENT_REPORT, "count(*)"),
    ]
)

ADVISOR_WORKLIST = f"""
SELECT score_id, r.student_id, total_score, risk_level, email, s.status AS profile_status,
    count(notification_id) AS alerts_sent, {count_if("is_read")} AS alerts_read,
    max(n.created_at) AS last_alert_at,
    CASE WHEN alerts_sent = 0 THEN 'not_alerted' WHEN alerts_read = 0 THEN 'unread' ELSE 'read'
    END AS follow_up
FROM ({AT_RISK_STUDENTS}) r
LEFT JOIN students s ON s.student_id = r.student_id AND NOT s.is_deleted
LEFT JOIN notifications n ON n.recipient_id = r.student_id::VARCHAR
    AND n.event_type = 'at_risk_alert' AND n.status = 'sent'
GROUP BY 1, 2, 3, 4, 5, 6"""
