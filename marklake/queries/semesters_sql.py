"""DuckDB SQL reference queries for ``semesters``."""

from marklake.queries.layers_sql import AGE_BAND, SILVER
from marklake.queries.reports_sql import CURRENT_SCORES, with_grades
from marklake.queries.sql_dialect import (
    MARKS,
    SHEET_COLUMNS_SQL,
    attendance_bin,
    difficulty,
    exact_mean,
    round_half_even,
    round_half_up,
    count_if,
)


def _percentage(condition: str) -> str:
    return round_half_up(f"{count_if(condition)} / count(*) * 100", 1)


_A_GRADE_PERCENTAGE = _percentage("letter_grade = 'A'")
_F_GRADE_PERCENTAGE = _percentage("letter_grade = 'F'")

# Round to 10 places first so floating-point error cannot change how an exact tie is rounded.
_GRADE_STDDEV = round_half_up("round(stddev_samp(grade_10), 10)")

GOLD_STUDENT_SUMMARY = f"""
SELECT student_id, semester, name, gender, age, grade_10 AS avg_grade_10,
    total_score_100 AS avg_total_score, quiz_total_30 AS avg_quiz_total,
    {round_half_up("midterm_marks")} AS avg_midterm, {round_half_up("final_marks")} AS avg_final,
    {round_half_up("attendance_ratio")} AS avg_attendance_ratio, gpa_est_4 AS avg_gpa_est_4,
    gpa_delta AS avg_gpa_delta, previous_gpa, performance_tier,
    letter_grade AS overall_letter_grade, is_improved::BIGINT AS semesters_improved,
    letter_grade AS overall_grade,
    rank() OVER (PARTITION BY semester ORDER BY grade_10 DESC) AS rank_in_semester
FROM {SILVER}"""

GOLD_COHORT_ANALYTICS = f"""
SELECT *, rank() OVER (PARTITION BY semester ORDER BY avg_grade_10 DESC) AS performance_rank
FROM (
    SELECT semester, gender, {AGE_BAND} AS age_band, count(*) AS student_count,
        {exact_mean("grade_10")} AS avg_grade_10, max(grade_10) AS max_grade_10,
        min(grade_10) AS min_grade_10, {_GRADE_STDDEV} AS grade_10_stddev,
        {exact_mean("attendance_ratio")} AS avg_attendance_ratio,
        {exact_mean("gpa_delta")} AS avg_gpa_delta, {_A_GRADE_PERCENTAGE} AS pct_grade_a,
        {_F_GRADE_PERCENTAGE} AS pct_fail, {_percentage("is_improved")} AS pct_improved
    FROM {SILVER} GROUP BY 1, 2, 3)"""

GOLD_ATTENDANCE_ANALYTICS = f"""
SELECT semester, {attendance_bin("attendance_ratio")} AS attendance_bin, count(*) AS student_count,
    {exact_mean("grade_10")} AS avg_grade_10, {exact_mean("total_score_100")} AS avg_total_score,
    {exact_mean("quiz_total_30")} AS avg_quiz_total, {exact_mean("midterm_marks")} AS avg_midterm,
    {exact_mean("final_marks")} AS avg_final, {_A_GRADE_PERCENTAGE} AS pass_a_rate,
    {_F_GRADE_PERCENTAGE} AS fail_rate,
    if(count(DISTINCT attendance_ratio) > 1 AND count(DISTINCT grade_10) > 1,
       {round_half_up("corr(attendance_ratio, grade_10)", 3)}, NULL) AS attendance_grade_corr,
    {difficulty("fail_rate")} AS difficulty_label
FROM {SILVER} GROUP BY 1, 2"""

GOLD_ML_FEATURES = f"""
SELECT semester, {SHEET_COLUMNS_SQL}, quiz_total_30, midterm_component_20, final_component_50, total_score_100,
    grade_10, gpa_est_4, gpa_delta, attendance_total, attendance_ratio, letter_grade,
    performance_tier, is_improved, (letter_grade IN ('D', 'F'))::INT AS label_at_risk
FROM {SILVER}"""

GOLD_REFRESH = f"""
SELECT overall_grade, count(*) AS students, {exact_mean("avg_grade_10")} AS mean_grade_10,
    {exact_mean("avg_attendance_ratio")} AS mean_attendance_ratio
FROM ({GOLD_STUDENT_SUMMARY}) GROUP BY overall_grade"""

TIER_DISTRIBUTION = f"""
SELECT performance_tier, count(*) AS row_count,
    row_number() OVER (ORDER BY count(*) DESC, performance_tier) AS sort_order
FROM {SILVER} GROUP BY performance_tier"""

GRADE_STATS = f"""
SELECT count(*) AS row_count, min(grade_10) AS min_grade_10,
    {exact_mean("grade_10")} AS avg_grade_10, max(grade_10) AS max_grade_10,
    {_GRADE_STDDEV} AS stddev_grade_10
FROM {SILVER}"""

AT_RISK_RATE = f"""
SELECT {count_if("label_at_risk = 1")} AS at_risk_rows, count(*) AS total_rows,
    {round_half_even("at_risk_rows / nullif(total_rows, 0) * 100", 1)} AS at_risk_pct
FROM ({GOLD_ML_FEATURES})"""

TOP_COHORTS = f"""
SELECT row_number() OVER (
        ORDER BY avg_grade_10 DESC, semester, gender NULLS FIRST, age_band) AS sort_order,
    semester, gender, age_band, avg_grade_10, student_count, pct_fail
FROM ({GOLD_COHORT_ANALYTICS}) QUALIFY sort_order <= 10"""

GRADING_SCHEME_COMPARISON = f"""
SELECT letter_grade, grade AS service_grade, count(*) AS row_count,
    {exact_mean("round(total_score_100 - total_score, 2)")} AS mean_total_gap,
    letter_grade = grade AS agrees
FROM {with_grades(f"(SELECT * EXCLUDE (performance_tier) FROM {SILVER})")} GROUP BY 1, 2"""

STUDENT_TRANSCRIPT = f"""
SELECT student_id, semester, row_number() OVER career AS semester_no, grade_10,
    avg(grade_10) OVER career AS cumulative_grade_10,
    {round_half_up("grade_10 - lag(grade_10) OVER career")} AS grade_change,
    (sum(is_improved::INT) OVER career)::BIGINT AS semesters_improved,
    length(regexp_extract(string_agg(letter_grade, '') OVER career, '[DF]*$')) AS at_risk_streak
FROM {SILVER} WINDOW career AS (PARTITION BY student_id ORDER BY semester)"""

GRADE_TRANSITIONS = f"""
WITH silver AS {SILVER}, calendar AS (
    SELECT semester, lead(semester) OVER (ORDER BY semester) AS next_semester
    FROM silver GROUP BY semester
)
SELECT a.semester, a.letter_grade AS from_grade, coalesce(b.letter_grade, 'none') AS to_grade,
    count(*) AS students,
    count(*) / sum(count(*)) OVER (PARTITION BY a.semester, a.letter_grade) AS share
FROM silver a JOIN calendar c ON a.semester = c.semester
LEFT JOIN silver b ON b.student_id = a.student_id AND b.semester = c.next_semester
WHERE c.next_semester IS NOT NULL GROUP BY 1, 2, 3"""

STORE_RECONCILIATION = f"""
WITH latest AS (
    SELECT student_id, max(semester) AS semester, arg_max([{MARKS}], semester) AS recorded
    FROM {SILVER} GROUP BY student_id
), stored AS (SELECT student_id, score_id, [{MARKS}] AS marks FROM {CURRENT_SCORES}),
profiles AS (SELECT student_id, true AS live FROM students WHERE NOT is_deleted)
SELECT student_id, coalesce(live, false) AS has_profile, semester, score_id,
    list_sum(list_transform(range(1, 6), lambda i: (recorded[i] != marks[i])::INT))::INT
        AS marks_differing,
    CASE WHEN marks_differing = 0 THEN 'match' WHEN marks_differing > 0 THEN 'mismatch'
         WHEN semester IS NOT NULL THEN 'silver_only' WHEN score_id IS NOT NULL THEN 'score_only'
         ELSE 'profile_only' END AS state
FROM latest FULL JOIN stored USING (student_id) FULL JOIN profiles USING (student_id)"""
