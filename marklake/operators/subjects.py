"""Subject-level analytics over exam sittings (one row each); resits and duplicates are counted."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    rint,
    struct,
    to_json,
    when,
)

from marklake.functions import scales
from marklake.functions.conditions import all_of, is_true, in_range
from marklake.functions.statistics import (
    exact_percentage,
    mean_of_marks,
    mean_of_rounded,
    exact_mean,
)

# Upper bounds for a sitting's numeric columns, and the weights of its two exams.
SITTING_LIMITS = {"midterm_score": 10, "final_score": 10, "attendance_rate": 1}
MIDTERM_WEIGHT = Decimal("0.3")
FINAL_WEIGHT = Decimal("0.7")

SNAPSHOT_KEY = ("snapshot_type", "dimension", "semester")
SNAPSHOT_PAYLOAD = "row_count bigint, fail_count bigint, avg_gpa double"

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def grade_sittings(sittings: DataFrame) -> DataFrame:
    """Return the valid sittings with ``gpa`` and ``grade`` added; malformed dates become null."""
    exam_date = col("exam_date")
    return (
        sittings.filter(_is_valid_sitting())
        .select(
            "student_id",
            "semester",
            "major",
            "subject",
            when(exam_date.rlike(_ISO_DATE_PATTERN), exam_date.try_cast("date")).alias(
                "exam_date"
            ),
            *SITTING_LIMITS,
            _gpa().alias("gpa"),
        )
        .withColumn("grade", scales.TEN_POINT_LETTERS.label(col("gpa")))
    )


def invalid_sittings(sittings: DataFrame) -> DataFrame:
    """Return the rows that ``grade_sittings`` drops for a null key or a null or out-of-range number."""
    return sittings.filter(~is_true(_is_valid_sitting()))


def major_stats(graded: DataFrame) -> DataFrame:
    """Compute the distinct student count, mean GPA, and pass and fail rates per major."""
    sitting_count = count("*")
    fail_count = _fail_count()
    return graded.groupBy("major").agg(
        count_distinct("student_id").alias("student_count"),
        mean_of_rounded(col("gpa")).alias("avg_gpa"),
        exact_percentage(sitting_count - fail_count, sitting_count).alias("pass_rate"),
        exact_percentage(fail_count, sitting_count).alias("fail_rate"),
    )


def subject_stats(graded: DataFrame) -> DataFrame:
    """Compute the sitting count, mean marks, fail rate and difficulty per subject."""
    stats = graded.groupBy("subject").agg(
        count("*").alias("enrollments"),
        mean_of_rounded(col("gpa")).alias("avg_gpa"),
        mean_of_marks(col("midterm_score")).alias("avg_midterm"),
        mean_of_marks(col("final_score")).alias("avg_final"),
        exact_percentage(_fail_count(), count("*")).alias("fail_rate"),
    )
    return stats.withColumn("difficulty", scales.DIFFICULTY.label(col("fail_rate")))


def student_risk_profile(graded: DataFrame) -> DataFrame:
    """Return the students at risk due to low mean GPA or attendance across all their sittings."""
    student_stats = graded.groupBy("student_id").agg(
        mean_of_rounded(col("gpa")).alias("avg_gpa"),
        _fail_count().alias("fail_count"),
        mean_of_marks(col("attendance_rate")).alias("attendance_avg"),
    )
    means = col("avg_gpa"), col("attendance_avg")
    at_risk = student_stats.filter(scales.is_at_risk(*means, out_of=10))
    return at_risk.withColumn("risk_level", scales.risk_level(*means, out_of=10))


def semester_overview(graded: DataFrame) -> DataFrame:
    """Compute each semester's totals, top major and hardest subject, breaking ties by name.

    Grouping sets aggregate each semester overall, by student, by major and by subject in a single
    scan. A second aggregation then takes each metric from the relevant grouping set.
    """
    gpa = col("gpa")
    dimensions = ["student_id", "major", "subject"]
    group_stats = graded.groupingSets(
        [["semester"], *(["semester", name] for name in dimensions)],
        "semester",
        *dimensions,
    ).agg(
        all_of(grouping(name) == 1 for name in dimensions).alias("is_whole"),
        count("*").alias("sittings"),
        _fail_count().alias("fails"),
        count_if(col("grade") == "A").alias("excellent"),
        exact_mean(gpa).alias("mean_gpa"),
        mean_of_rounded(gpa).alias("avg_gpa"),
        mean_of_marks(col("attendance_rate")).alias("attendance_avg"),
    )

    def get_overall(metric: Column) -> Column:
        return F.max(when(col("is_whole"), metric))

    def argmax(dimension: str, metric: Column) -> Column:
        return F.min(when(col(dimension).isNotNull(), struct(-metric, dimension)))[
            dimension
        ]

    sitting_count = col("sittings")
    fail_count = col("fails")
    is_student_group = col("student_id").isNotNull()
    is_at_risk = scales.is_at_risk(col("avg_gpa"), col("attendance_avg"), out_of=10)
    return group_stats.groupBy("semester").agg(
        count_if(is_student_group).alias("total_students"),
        get_overall(sitting_count).alias("total_scores"),
        get_overall(col("avg_gpa")).alias("avg_gpa"),
        get_overall(exact_percentage(sitting_count - fail_count, sitting_count)).alias(
            "pass_rate"
        ),
        get_overall(exact_percentage(col("excellent"), sitting_count)).alias(
            "excellent_rate"
        ),
        count_if(is_student_group & is_at_risk).alias("at_risk_count"),
        argmax("major", col("mean_gpa")).alias("top_major"),
        argmax("subject", fail_count / sitting_count).alias("hardest_subject"),
    )


def snapshots(graded: DataFrame) -> DataFrame:
    """Build per-semester JSON summaries by major, subject and grade, and for at-risk sittings."""
    is_at_risk = scales.is_at_risk(col("gpa"), col("attendance_rate"), out_of=10)
    dimensions = ["major", "subject", "grade", "at_risk"]
    snapshot_type = (
        when(grouping("major") == 0, "major_summary")
        .when(grouping("subject") == 0, "subject_summary")
        .when(grouping("grade") == 0, "gpa_distribution")
        .when(col("at_risk"), "at_risk")
    )
    metrics = struct(
        count("*").alias("row_count"),
        _fail_count().alias("fail_count"),
        mean_of_rounded(col("gpa")).alias("avg_gpa"),
    )
    return (
        graded.withColumn("at_risk", is_at_risk)
        .groupingSets(
            [["semester", name] for name in dimensions], "semester", *dimensions
        )
        .agg(snapshot_type.alias("snapshot_type"), to_json(metrics).alias("data"))
        .dropna(subset="snapshot_type")
        .withColumn("dimension", coalesce("major", "subject", "grade"))
        .select(*SNAPSHOT_KEY, "data")
    )


def _is_valid_sitting() -> Column:
    key_checks = [
        col(name).isNotNull() for name in ("student_id", "subject", "semester")
    ]
    return all_of(
        [
            *key_checks,
            *(in_range(name, limit) for name, limit in SITTING_LIMITS.items()),
        ]
    )


def _gpa() -> Column:
    """Multiply the weighted marks by the attendance rate, rounding half up to three decimals.

    Doubles match decimal arithmetic except near a rounding tie, so only those rows use decimals.
    """
    midterm, final, attendance = map(col, SITTING_LIMITS)
    estimate = (
        (midterm * float(MIDTERM_WEIGHT) + final * float(FINAL_WEIGHT))
        * attendance
        * 1000
    )
    is_near_tie = F.abs(estimate - rint(estimate)) > 0.4999

    mark_type = "decimal(19, 17)"
    weighted = (
        midterm.cast(mark_type) * MIDTERM_WEIGHT + final.cast(mark_type) * FINAL_WEIGHT
    )
    exact = weighted.cast("decimal(20, 18)") * attendance.cast("decimal(18, 17)")
    return when(is_near_tie, F.round(exact, 3).cast("double")).otherwise(
        F.abs(rint(estimate)) / 1000
    )


def _fail_count() -> Column:
    return count_if(col("grade") == "F")
