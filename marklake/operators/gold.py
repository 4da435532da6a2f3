"""Gold layer: published views of the semester records and the dashboards built on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from marklake.functions import scales
from marklake.functions.rounding import round_binary, round_decimal
from marklake.functions.statistics import (
    correlation,
    grade_stddev,
    mean_of_marks,
    mean_of_rounded,
    percentage_where,
)
from marklake.operators.ordering import rank_by_value_counts, top_rows
from marklake.schemas import SHEET_COLUMNS
from marklake.sources.scratch import checkpoint

FEATURE_COLUMNS = (
    "semester",
    *SHEET_COLUMNS,
    "quiz_total_30",
    "midterm_component_20",
    "final_component_50",
    "total_score_100",
    "grade_10",
    "gpa_est_4",
    "gpa_delta",
    "attendance_total",
    "attendance_ratio",
    "letter_grade",
    "performance_tier",
    "is_improved",
)
COHORT_KEY = ("semester", "gender", "age_band")


def student_summary(silver: DataFrame) -> DataFrame:
    """Return each student's metrics and rank per semester; ``silver`` should be stored or cached.

    Silver has one row per student and semester, so each mean is that row's value rounded to two
    decimal places and no aggregation is needed.
    """
    metrics = silver.select(
        "student_id",
        "semester",
        "name",
        "gender",
        "age",
        col("grade_10").alias("avg_grade_10"),
        col("total_score_100").alias("avg_total_score"),
        col("quiz_total_30").alias("avg_quiz_total"),
        round_decimal(col("midterm_marks"), 2).alias("avg_midterm"),
        round_decimal(col("final_marks"), 2).alias("avg_final"),
        round_decimal(col("attendance_ratio"), 2).alias("avg_attendance_ratio"),
        col("gpa_est_4").alias("avg_gpa_est_4"),
        col("gpa_delta").alias("avg_gpa_delta"),
        "previous_gpa",
        "performance_tier",
        col("letter_grade").alias("overall_letter_grade"),
        col("is_improved").cast("bigint").alias("semesters_improved"),
        col("letter_grade").alias("overall_grade"),
    )
    return rank_by_value_counts(
        metrics, ["semester"], "avg_grade_10", "rank_in_semester"
    )


def compute_cohort_stats(silver: DataFrame) -> DataFrame:
    """Compute grade statistics by semester, gender and age band."""
    grade = col("grade_10")
    letter = col("letter_grade")
    return (
        silver.withColumn("age_band", scales.age_band(col("age")))
        .groupBy(*COHORT_KEY)
        .agg(
            count("*").alias("student_count"),
            mean_of_rounded(grade).alias("avg_grade_10"),
            F.max(grade).alias("max_grade_10"),
            F.min(grade).alias("min_grade_10"),
            grade_stddev(grade).alias("grade_10_stddev"),
            mean_of_rounded(col("attendance_ratio")).alias("avg_attendance_ratio"),
            mean_of_rounded(col("gpa_delta")).alias("avg_gpa_delta"),
            _rounded_percentage(letter == "A").alias("pct_grade_a"),
            _rounded_percentage(letter == "F").alias("pct_fail"),
            _rounded_percentage(col("is_improved")).alias("pct_improved"),
        )
    )


def cohort_analytics(silver: DataFrame) -> DataFrame:
    """Return ``compute_cohort_stats`` with each cohort's ``performance_rank`` in its semester."""
    cohort_stats = checkpoint(compute_cohort_stats(silver))
    return rank_by_value_counts(
        cohort_stats, ["semester"], "avg_grade_10", "performance_rank"
    )


def attendance_analytics(silver: DataFrame) -> DataFrame:
    """Aggregate grades and failure rates by semester and attendance bin."""
    grade = col("grade_10")
    letter = col("letter_grade")
    attendance = col("attendance_ratio")
    return (
        silver.groupBy(
            "semester", scales.ATTENDANCE_BINS.label(attendance).alias("attendance_bin")
        )
        .agg(
            count("*").alias("student_count"),
            mean_of_rounded(grade).alias("avg_grade_10"),
            mean_of_rounded(col("total_score_100")).alias("avg_total_score"),
            mean_of_rounded(col("quiz_total_30")).alias("avg_quiz_total"),
            mean_of_marks(col("midterm_marks")).alias("avg_midterm"),
            mean_of_marks(col("final_marks")).alias("avg_final"),
            _rounded_percentage(letter == "A").alias("pass_a_rate"),
            _rounded_percentage(letter == "F").alias("fail_rate"),
            correlation(attendance, grade).alias("attendance_grade_corr"),
        )
        .withColumn("difficulty_label", scales.DIFFICULTY.label(col("fail_rate")))
    )


def ml_features(silver: DataFrame) -> DataFrame:
    """Select the model features, without imputation or scaling, and add the at-risk label."""
    at_risk = col("grade_10") < scales.AT_RISK_GRADE_10
    return silver.select(*FEATURE_COLUMNS, at_risk.cast("int").alias("label_at_risk"))


def grade_dashboard(summary: DataFrame) -> DataFrame:
    """Aggregate ``student_summary`` into count, mean grade and mean attendance per letter grade."""
    return summary.groupBy("overall_grade").agg(
        count("*").alias("students"),
        mean_of_rounded(col("avg_grade_10")).alias("mean_grade_10"),
        mean_of_rounded(col("avg_attendance_ratio")).alias("mean_attendance_ratio"),
    )


def top_cohorts(cohorts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the cohorts with the highest mean grade across all semesters, regardless of size."""
    selected = cohorts.select(*COHORT_KEY, "avg_grade_10", "student_count", "pct_fail")
    return top_rows(selected, [desc("avg_grade_10"), *COHORT_KEY], limit, "sort_order")


def tier_distribution(silver: DataFrame) -> DataFrame:
    """Count records per performance tier and number the tiers by descending count."""
    counts = silver.groupBy("performance_tier").agg(count("*").alias("row_count"))
    order_by = [desc("row_count"), "performance_tier"]
    numbered = top_rows(counts, order_by, len(scales.TIERS), "sort_order")
    return numbered.select("performance_tier", "row_count", "sort_order")


def grade_stats(silver: DataFrame) -> DataFrame:
    """Return one row of summary statistics for the ten-point grades."""
    grade = col("grade_10")
    return silver.agg(
        count("*").alias("row_count"),
        F.min(grade).alias("min_grade_10"),
        mean_of_rounded(grade).alias("avg_grade_10"),
        F.max(grade).alias("max_grade_10"),
        grade_stddev(grade).alias("stddev_grade_10"),
    )


def at_risk_rate(features: DataFrame) -> DataFrame:
    """Return one row with the percentage of at-risk labels, which is null for empty input."""
    at_risk = col("label_at_risk") == 1
    return features.agg(
        count_if(at_risk).alias("at_risk_rows"),
        count("*").alias("total_rows"),
        round_binary(percentage_where(at_risk), 1).alias("at_risk_pct"),
    )


def _rounded_percentage(condition: Column) -> Column:
    return round_decimal(percentage_where(condition), 1)
