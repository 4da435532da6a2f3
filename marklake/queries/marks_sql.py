"""DuckDB SQL equivalents of the queries in ``marks``."""

from marklake.queries.sql_dialect import (
    SHEET_COLUMNS_SQL,
    round_half_even,
    round_half_up,
    count_if,
    ten_point_letter,
    title_case,
    within,
)


def with_validation(relation: str) -> str:
    """Return a subquery that adds ``errors`` and ``is_valid`` columns to ``relation``."""
    return f"""(
    SELECT *, concat_ws('; ',
        if(student_id IS NULL, 'missing student_id', NULL),
        if(trim(name, ' ') != '', NULL, 'missing name'),
        if({within("quiz1_marks", 10)}, NULL, 'invalid quiz1_marks'),
        if({within("quiz2_marks", 10)}, NULL, 'invalid quiz2_marks'),
        if({within("quiz3_marks", 10)}, NULL, 'invalid quiz3_marks'),
        if({within("midterm_marks", 30)}, NULL, 'invalid midterm_marks'),
        if({within("final_marks", 50)}, NULL, 'invalid final_marks'),
        if({within("previous_gpa", 4)}, NULL, 'invalid previous_gpa'),
        if(lectures_attended >= 0, NULL, 'invalid lectures_attended'),
        if(labs_attended >= 0, NULL, 'invalid labs_attended')
    ) AS errors, errors = '' AS is_valid
    FROM {relation})"""


def _parse_integer(cell: str, sql_type: str = "INT") -> str:
    return f"if(regexp_full_match({cell}, '[+-]?[0-9]+'), TRY_CAST({cell} AS {sql_type}), NULL)"


def _parse_double(cell: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN"
    return (
        f"if(regexp_full_match({cell}, '{pattern}'), TRY_CAST({cell} AS DOUBLE), NULL)"
    )


def _stripped(cell: str) -> str:
    return rf"regexp_replace({cell}, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')"


def _clamped(column: str, limit: int) -> str:
    return f"if(isnan({column}), {limit}, least(greatest({column}, 0), {limit})) AS {column}"


_VALIDATED_SUBMISSIONS = with_validation("submissions")

VALIDATE_MARKS = (
    f"SELECT submission_id, student_id, is_valid, errors FROM {_VALIDATED_SUBMISSIONS}"
)

VALIDATION_SUMMARY = f"""
SELECT source_file, count(*) AS total_rows, {count_if("is_valid")} AS valid_rows,
    total_rows - valid_rows AS invalid_rows,
    {round_half_even("valid_rows / total_rows * 100")} AS pass_rate
FROM {_VALIDATED_SUBMISSIONS} GROUP BY source_file"""

VALIDATION_ERROR_PROFILE = f"""
SELECT source_file, error, count(*) AS row_count
FROM (SELECT source_file, unnest(string_split(errors, '; ')) AS error
      FROM {_VALIDATED_SUBMISSIONS} WHERE NOT is_valid)
GROUP BY ALL"""

_PREVIEW = round_half_up(
    "quiz1_marks + quiz2_marks + quiz3_marks + midterm_marks / 30 * 20 + final_marks"
)

GRADE_PREVIEW = f"""
SELECT source_file, {ten_point_letter("preview")} AS letter_grade, count(*) AS row_count
FROM (SELECT source_file, {_PREVIEW} / 10 AS preview FROM {_VALIDATED_SUBMISSIONS} WHERE is_valid)
GROUP BY ALL"""

NULL_PROFILE = f"""
SELECT source_file, column_name, count(*) AS null_count
FROM (SELECT source_file, age::VARCHAR AS age, gender FROM {_VALIDATED_SUBMISSIONS} WHERE is_valid)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (age, gender))
WHERE cell IS NULL GROUP BY ALL"""

CLEAN_MARKS = f"""
SELECT submission_id, student_id, {title_case("name")} AS name, age,
    {title_case("gender")} AS gender,
    {_clamped("quiz1_marks", 10)}, {_clamped("quiz2_marks", 10)}, {_clamped("quiz3_marks", 10)},
    {_clamped("midterm_marks", 30)}, {_clamped("final_marks", 50)}, {_clamped("previous_gpa", 4)},
    greatest(lectures_attended, 0) AS lectures_attended, greatest(labs_attended, 0) AS labs_attended
FROM submissions"""

QUARANTINE_RECOVERY = f"""
WITH loads AS (
    SELECT student_id, semester, list(DISTINCT loaded_at) AS times
    FROM {_VALIDATED_SUBMISSIONS} WHERE is_valid GROUP BY ALL
), rejected AS (
    SELECT *, list_min(list_filter(times, lambda t: t > loaded_at)) AS fixed_at
    FROM {_VALIDATED_SUBMISSIONS} LEFT JOIN loads USING (student_id, semester) WHERE NOT is_valid
)
SELECT submission_id, student_id, semester,
    CASE WHEN student_id IS NULL THEN 'no_key' WHEN fixed_at IS NOT NULL THEN 'fixed'
         WHEN times IS NOT NULL THEN 'covered' ELSE 'open' END AS state, fixed_at
FROM rejected"""

_CELLS = r"""(
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: nullif(if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c), '')) AS c
    FROM csv_lines WHERE regexp_matches(line, '\S'))"""

CSV_SCAN_TYPED = f"""
SELECT source_file, semester, loaded_at, {_parse_integer("c[1]", "BIGINT")} AS student_id, c[2] AS name,
    {_parse_integer("c[3]")} AS age, c[4] AS gender, {_parse_double("c[5]")} AS quiz1_marks,
    {_parse_double("c[6]")} AS quiz2_marks, {_parse_double("c[7]")} AS quiz3_marks,
    {_parse_double("c[8]")} AS midterm_marks, {_parse_double("c[9]")} AS final_marks,
    {_parse_double("c[10]")} AS previous_gpa, {_parse_integer("c[11]")} AS lectures_attended,
    {_parse_integer("c[12]")} AS labs_attended
FROM {_CELLS}"""

INGEST_MARKS_CSV = f"""
SELECT source_file, semester, loaded_at AS ingested_at, {SHEET_COLUMNS_SQL}
FROM {with_validation(f"({CSV_SCAN_TYPED})")} WHERE is_valid"""

_STRIPPED_CELLS = (
    f"(SELECT *, list_transform(c, lambda x: {_stripped('x')}) AS s FROM {_CELLS})"
)

CSV_SCAN_LENIENT = f"""
SELECT line_id, {_parse_integer("s[1]", "BIGINT")} AS student_id,
    coalesce({_parse_double("s[5]")}, 0) AS quiz1_marks, coalesce({_parse_double("s[6]")}, 0) AS quiz2_marks,
    coalesce({_parse_double("s[7]")}, 0) AS quiz3_marks, coalesce({_parse_double("s[8]")}, 0) AS midterm_marks,
    coalesce({_parse_double("s[9]")}, 0) AS final_marks, coalesce({_parse_double("s[10]")}, 0) AS previous_gpa,
    coalesce({_parse_integer("s[11]")}, 0) AS lectures_attended,
    coalesce({_parse_integer("s[12]")}, 0) AS labs_attended
FROM {_STRIPPED_CELLS}"""

ROSTER_FROM_CSV = f"""
SELECT line_id, {_parse_integer("s[1]", "BIGINT")} AS student_id, coalesce(s[2], '') AS name,
    {_parse_integer("s[3]")} AS age, s[4] AS gender, {_parse_double("s[10]")} AS previous_gpa,
    'student' || student_id || '@campus.example' AS email, 'student' AS role
FROM {_STRIPPED_CELLS}
WHERE student_id IS NOT NULL AND len(c) > 1 AND (c[3] IS NULL OR age IS NOT NULL)
    AND (c[10] IS NULL OR previous_gpa IS NOT NULL)"""
