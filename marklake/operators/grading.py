"""The two grading schemes.

They weight the same marks differently and are both in use: the *ten-point* scheme for the semester
records in the lake, and the *hundred-point* scheme for the score store and its reports.

Each component of a total is the fraction of available marks earned times its weight. With doubles,
``x / 50 * 50`` is not always ``x``, and the difference can affect rounding, so the formulas must not
be simplified. Each step references the previous step's columns so that each is computed only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from marklake.functions import scales
from marklake.functions.rounding import round_binary, round_decimal, round_sum
from marklake.functions.statistics import mean_of_rounded

# Number of lecture and lab sessions that counts as full attendance under each scheme.
TEN_POINT_SESSIONS = 20
HUNDRED_POINT_SESSIONS = 18

TEN_POINT_COLUMNS = (
    "quiz_total_30",
    "midterm_component_20",
    "final_component_50",
    "total_score_100",
    "grade_10",
    "gpa_est_4",
    "gpa_delta",
    "is_improved",
    "attendance_total",
    "attendance_ratio",
    "letter_grade",
    "performance_tier",
    "attendance_category",
)
HUNDRED_POINT_COLUMNS = (
    "quiz_score",
    "midterm_score",
    "final_score",
    "total_score",
    "grade",
    "grade_point",
    "performance_tier",
    "is_pass",
    "pass_fail",
    "attendance_rate",
)


def quiz_sum() -> Column:
    """Return the sum of the three quiz marks, out of 30."""
    return col("quiz1_marks") + col("quiz2_marks") + col("quiz3_marks")


def with_ten_point_grades(marks: DataFrame) -> DataFrame:
    """Add ``TEN_POINT_COLUMNS``, weighting quizzes 30%, midterm 20% and final 50%."""
    component_sum = (
        col("quiz_total_30") + col("midterm_component_20") + col("final_component_50")
    )
    grade = col("grade_10")
    attendance = col("attendance_ratio")
    attended = _sessions_attended()
    return (
        marks.withColumns(
            {
                "quiz_total_30": round_decimal(quiz_sum(), 2),
                "midterm_component_20": round_decimal(
                    col("midterm_marks") / 30 * 20, 2
                ),
                "final_component_50": round_decimal(col("final_marks") / 50 * 50, 2),
                "attendance_total": attended,
                "attendance_ratio": round_decimal(attended / TEN_POINT_SESSIONS, 3),
            }
        )
        .withColumns(
            {
                "total_score_100": round_sum(component_sum, 2),
                "attendance_category": scales.ATTENDANCE_CATEGORIES.label(attendance),
            }
        )
        .withColumn("grade_10", round_decimal(col("total_score_100") / 10, 2))
        .withColumns(
            {
                "gpa_est_4": round_decimal(grade / 10 * 4, 2),
                "letter_grade": scales.TEN_POINT_LETTERS.label(grade),
            }
        )
        .withColumn(
            "gpa_delta", round_decimal(col("gpa_est_4") - col("previous_gpa"), 2)
        )
        .withColumns(
            {
                "is_improved": col("gpa_delta") > 0,
                "performance_tier": scales.performance_tier(col("letter_grade")),
            }
        )
    )


def hundred_point_grades(marks: DataFrame) -> DataFrame:
    """Add or replace ``HUNDRED_POINT_COLUMNS``, weighting quizzes 20%, midterm 30% and final 50%."""
    component_sum = col("quiz_score") + col("midterm_score") + col("final_score")
    total = col("total_score")
    grade = col("grade")
    is_pass = total >= scales.PASS_TOTAL
    return (
        marks.withColumns(
            {
                "quiz_score": round_binary(quiz_sum() / 3 / 10 * 20, 2),
                "midterm_score": round_binary(col("midterm_marks") / 30 * 30, 2),
                "final_score": round_binary(col("final_marks") / 50 * 50, 2),
                "attendance_rate": round_binary(
                    _sessions_attended() / HUNDRED_POINT_SESSIONS, 3
                ),
            }
        )
        .withColumn("total_score", round_sum(component_sum, 2))
        .withColumn("grade", scales.HUNDRED_POINT_LETTERS.label(total))
        .withColumns(
            {
                "grade_point": scales.grade_point(grade),
                "performance_tier": scales.performance_tier(grade),
                "is_pass": is_pass,
                "pass_fail": when(is_pass, "PASS").otherwise("FAIL"),
            }
        )
    )


def compare_schemes(silver: DataFrame) -> DataFrame:
    """Count semester records by letter grade under each scheme, with the mean score difference."""
    score_diff = col("total_score_100") - col("total_score")
    return (
        hundred_point_grades(silver)
        .groupBy("letter_grade", col("grade").alias("service_grade"))
        .agg(
            count("*").alias("row_count"),
            mean_of_rounded(score_diff).alias("mean_total_gap"),
        )
        .withColumn("agrees", col("letter_grade") == col("service_grade"))
    )


def _sessions_attended() -> Column:
    """Sum lectures and labs attended as a bigint to avoid overflow, treating nulls as zero."""
    zero = lit(0).cast("bigint")
    return coalesce("lectures_attended", zero) + coalesce("labs_attended", zero)
