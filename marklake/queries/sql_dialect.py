"""DuckDB SQL expression builders shared by the ``*_sql`` modules.

The numeric helpers use string casts and big-integer arithmetic, so their implementation is
independent of the Spark expressions they are compared with.
"""

MARK_RANGES = {
    "quiz1_marks": 10,
    "quiz2_marks": 10,
    "quiz3_marks": 10,
    "midterm_marks": 30,
    "final_marks": 50,
}
MARKS = ", ".join(MARK_RANGES)
SHEET_COLUMNS_SQL = f"student_id, name, age, gender, {MARKS}, previous_gpa, lectures_attended, labs_attended"


def within(value: str, max_value: int) -> str:
    """Build a predicate that checks a value is between zero and ``max_value``, inclusive.

    NaN needs an explicit check: DuckDB may evaluate a comparison from Parquet statistics, which
    exclude NaN.
    """
    return f"(NOT isnan({value}) AND {value} BETWEEN 0 AND {max_value})"


def round_half_up(value: str, scale: int = 2) -> str:
    """Round the decimal string representation of a double, with ties away from zero."""
    return f"round(({value})::VARCHAR::DECIMAL(38, 20), {scale})::VARCHAR::DOUBLE"


def round_half_even(value: str, scale: int = 2) -> str:
    """Round the exact binary value of a double, with ties to even."""
    return f"(printf('%.{scale}f', ({value})::DOUBLE)::DOUBLE + 0)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two integers and round to two decimal places, with ties away from zero."""
    return f"(sign({numerator}) * ((abs({numerator}) * 200 // ({denominator}) + 1) // 2) / 100)"


def exact_mean(value: str) -> str:
    """Compute the exact mean of doubles from their decimal strings, rounded to two places."""
    scaled_value = f"(({value})::VARCHAR::DECIMAL(24, 12) * 1000000000000)::HUGEINT"
    return ratio(f"sum({scaled_value})", "count(*)::HUGEINT * 1000000000000")


def count_if(condition: str) -> str:
    """Count the rows that satisfy a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def title_case(value: str) -> str:
    """Capitalise space-separated words and trim spaces."""
    words = f"list_transform(string_split(lower({value}), ' '), lambda w: upper(w[1]) || w[2:])"
    return f"trim(array_to_string({words}, ' '), ' ')"


def ten_point_letter(value: str) -> str:
    """Map a ten-point grade to a letter grade."""
    return (
        f"CASE WHEN {value} >= 8.5 THEN 'A' WHEN {value} >= 7 THEN 'B' "
        f"WHEN {value} >= 5.5 THEN 'C' WHEN {value} >= 4 THEN 'D' ELSE 'F' END"
    )


def performance_tier(letter: str) -> str:
    """Map a letter grade to a performance tier."""
    return (
        f"CASE {letter} WHEN 'A' THEN 'Excellent' WHEN 'B' THEN 'Good' WHEN 'C' THEN 'Average' "
        "WHEN 'D' THEN 'Below Average' ELSE 'Fail' END"
    )


def attendance_bin(value: str) -> str:
    """Map an attendance ratio to its bin label."""
    return (
        f"CASE WHEN {value} >= 0.9 THEN '90-100%' WHEN {value} >= 0.75 THEN '75-89%' "
        f"WHEN {value} >= 0.5 THEN '50-74%' ELSE '<50%' END"
    )


def difficulty(fail_rate: str) -> str:
    """Map a fail rate, given as a percentage, to a difficulty label."""
    return (
        f"CASE WHEN {fail_rate} >= 30 THEN 'High Risk' WHEN {fail_rate} >= 15 THEN 'Medium Risk' "
        "ELSE 'Low Risk' END"
    )
