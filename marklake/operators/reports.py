"""Class reports built from the output of ``scores.graded_live_scores``.

The reports count scores, so a student with two live scores is counted twice.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
    struct,
    when,
)

from marklake.functions import messages, scales
from marklake.functions.rounding import round_binary
from marklake.functions.statistics import exact_mean, percentage, percentage_where
from marklake.operators.ordering import number_rows, top_rows

MAX_TOP_N = 50


def class_summary(graded: DataFrame) -> DataFrame:
    """Aggregate pass, fail and letter grade counts, excluding zero totals from the mean.

    Empty input produces no rows.
    """
    total = col("total_score")
    grade = col("grade")
    return graded.agg(
        *_summary_aggregates(),
        coalesce(_mean(when(total != 0, total)), lit(0.0)).alias("avg_total_score"),
        *(
            count_if(grade == letter).alias(f"grade_{letter.lower()}")
            for letter in scales.TIERS
        ),
    ).filter(col("total_students") > 0)


def class_overview(graded: DataFrame) -> DataFrame:
    """Compute summary statistics and maps of grade and tier counts, including zero totals.

    Empty input produces no rows.
    """
    total = col("total_score")
    grade_counts = _count_by_label(col("grade"), scales.TIERS)
    tier_counts = _count_by_label(col("performance_tier"), scales.TIERS.values())
    return graded.agg(
        *_summary_aggregates(),
        _mean(total).alias("avg_total_score"),
        F.max(total).alias("max_total_score"),
        F.min(total).alias("min_total_score"),
        _drop_zero_counts(grade_counts).alias("grade_distribution"),
        _drop_zero_counts(tier_counts).alias("performance_distribution"),
    ).filter(col("total_students") > 0)


def grade_distribution(graded: DataFrame) -> DataFrame:
    """Return the count and percentage of each letter grade present in the data."""
    counts_df = _histogram(graded, "grade", scales.TIERS).filter(
        col("student_count") > 0
    )
    pct = round_binary(col("share"), 2)
    return counts_df.select("grade", "student_count", pct.alias("percentage"))


def score_bands(graded: DataFrame) -> DataFrame:
    """Return a histogram of total scores that always includes all eight bands, highest first."""
    banded_df = graded.withColumn("band", scales.SCORE_BANDS.label(col("total_score")))
    return _histogram(banded_df, "band", scales.SCORE_BANDS.labels).select(
        "band",
        (col("place") + 1).cast("bigint").alias("sort_order"),
        "student_count",
        coalesce(round_binary(col("share"), 1), lit(0.0)).alias("pct"),
    )


def gender_breakdown(graded: DataFrame) -> DataFrame:
    """Aggregate results by gender as recorded, numbered by descending mean score."""
    gender, passed = col("gender"), col("is_pass")
    stats_df = graded.groupBy(
        when(gender != "", gender).otherwise("Unknown").alias("gender")
    ).agg(
        F.count("*").alias("student_count"),
        _mean(col("total_score")).alias("avg_score"),
        count_if(passed).alias("pass_count"),
        count_if(~passed).alias("fail_count"),
        round_binary(percentage_where(passed), 1).alias("pass_rate_pct"),
    )
    # Gender is free text, so its cardinality is unbounded.
    numbered_df, _ = number_rows(stats_df, [desc("avg_score"), "gender"], "sort_order")
    return numbered_df


def attendance_impact(graded: DataFrame) -> DataFrame:
    """Aggregate results by attendance bucket."""
    bucket = scales.ATTENDANCE_BINS.label(col("attendance_rate"))
    return graded.groupBy(bucket.alias("attendance_bucket")).agg(
        F.count("*").alias("student_count"),
        _mean(col("total_score")).alias("avg_total_score"),
        round_binary(percentage_where(col("is_pass")), 1).alias("pass_rate_pct"),
    )


def at_risk_scores(graded: DataFrame) -> DataFrame:
    """Return the scores with a failing total or low attendance, adding a risk level and reason."""
    total = col("total_score")
    attendance = col("attendance_rate")
    return graded.filter(scales.is_at_risk(total, attendance)).select(
        "score_id",
        "student_id",
        "name",
        total,
        "pass_fail",
        "grade",
        attendance,
        scales.risk_level(total, attendance).alias("risk_level"),
        when(col("is_pass"), "Low attendance").otherwise("Low score").alias("reason"),
    )


def at_risk_students(graded: DataFrame) -> DataFrame:
    """Return all ``at_risk_scores`` rows, numbered by ascending total score."""
    numbered_df, _ = number_rows(
        at_risk_scores(graded), ["total_score", "score_id"], "sort_order"
    )
    return numbered_df


def top_students(graded: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` scores by total; on a tie, the older score ranks higher."""
    if not 1 <= count <= MAX_TOP_N:
        raise ValueError(f"count must lie between 1 and {MAX_TOP_N}")
    scores_df = graded.select(
        "score_id", "student_id", "name", "total_score", "grade", "pass_fail"
    )
    return top_rows(scores_df, [desc("total_score"), "score_id"], count, "rank")


def pass_fail_statements(graded: DataFrame) -> DataFrame:
    """Return each score's result, its components and a one-line pass/fail message."""
    return graded.select(
        "score_id",
        "student_id",
        "name",
        "total_score",
        "pass_fail",
        "is_pass",
        "grade",
        "grade_point",
        "performance_tier",
        "quiz_score",
        "midterm_score",
        "final_score",
        pass_fail_message(),
    )


def pass_fail_message() -> Column:
    """Build the student-facing pass/fail ``message`` column for a graded score."""
    return _message(messages.STATEMENT)


def report_cards(graded: DataFrame) -> DataFrame:
    """Build a nested report card for each score."""
    assessments = ("quiz1", "quiz2", "quiz3", "midterm", "final")
    components = ("quiz", "midterm", "final")
    breakdown = struct(
        *(col(f"{assessment}_marks").alias(assessment) for assessment in assessments),
        *(
            col(f"{component}_score").alias(f"{component}_weighted")
            for component in components
        ),
        "total_score",
    )
    result = struct("grade", "grade_point", "pass_fail", "is_pass", "performance_tier")
    return graded.select(
        "score_id",
        "student_id",
        "name",
        breakdown.alias("score_breakdown"),
        result.alias("result"),
        struct("lectures_attended", "labs_attended", "attendance_rate").alias(
            "attendance"
        ),
        "previous_gpa",
        _message(messages.REPORT_CARD),
    )


def _summary_aggregates() -> list[Column]:
    passed = col("is_pass")
    return [
        F.count("*").alias("total_students"),
        count_if(passed).alias("pass_count"),
        count_if(~passed).alias("fail_count"),
        round_binary(percentage_where(passed), 2).alias("pass_rate_pct"),
        round_binary(percentage_where(~passed), 2).alias("fail_rate_pct"),
    ]


def _mean(total: Column) -> Column:
    return round_binary(exact_mean(total), 2)


def _message(template: str) -> Column:
    text = messages.render_result(template, col("pass_fail"), total=col("total_score"))
    return text.alias("message")


def _count_by_label(value: Column, labels: Iterable[str]) -> Column:
    """Build an aggregate that maps each label to its row count, preserving label order."""
    labels = list(labels)
    counts = [count_if(value == label) for label in labels]
    return map_from_arrays(lit(labels), array(*counts))


def _drop_zero_counts(counts: Column) -> Column:
    return map_filter(counts, lambda label, count: count > 0)


def _histogram(df: DataFrame, label_col: str, labels: Iterable[str]) -> DataFrame:
    """Return one row per label with its 0-based ``place``, ``student_count`` and percent ``share``.

    The counts and their total are computed in a single aggregation to avoid a join.
    """
    counts_df = df.agg(
        _count_by_label(col(label_col), labels).alias("tally"),
        F.count("*").alias("all_rows"),
    ).select(posexplode("tally").alias("place", label_col, "student_count"), "all_rows")
    return counts_df.withColumn(
        "share", percentage(col("student_count"), col("all_rows"))
    )
