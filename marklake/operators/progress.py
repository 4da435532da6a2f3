"""Track student progress across semesters.

Semesters sort lexicographically. Silver has one row per student and semester, so a per-student
window is bounded by the number of semesters, even for a placeholder id.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    get,
    lag,
    lead,
    lit,
    when,
)

from marklake.functions.rounding import round_sum
from marklake.functions.scales import AT_RISK_GRADE_10
from marklake.functions.statistics import to_thousandths
from marklake.sources.scratch import checkpoint


def student_transcript(silver_df: DataFrame) -> DataFrame:
    """Return each record with its running mean, change from the previous one and at-risk streak."""
    window = _student_history_window()
    grade = col("grade_10")
    semester_no = col("semester_no")
    transcript_df = silver_df.select(
        "student_id",
        "semester",
        count("*").over(window).alias("semester_no"),
        grade,
        (avg(to_thousandths(grade)).over(window) / 1000).alias("cumulative_grade_10"),
        round_sum(grade - lag(grade).over(window), 2).alias("grade_change"),
        count_if("is_improved").over(window).alias("semesters_improved"),
    )
    last_reset = F.max(when(grade < AT_RISK_GRADE_10, 0).otherwise(semester_no)).over(
        window
    )
    return transcript_df.withColumn("at_risk_streak", semester_no - last_reset)


def grade_transitions(silver_df: DataFrame) -> DataFrame:
    """Count grade transitions between consecutive semesters; a missing next grade is ``none``."""
    window = _student_history_window()
    transitions_df = silver_df.select(
        "semester",
        col("letter_grade").alias("from_grade"),
        lead("semester").over(window).alias("seen_next_in"),
        lead("letter_grade").over(window).alias("next_grade"),
    )
    transitions_df = checkpoint(transitions_df.groupBy(*transitions_df.columns).count())

    semesters = sorted(
        row.semester for row in transitions_df.select("semester").distinct().collect()
    )
    calendar = lit(semesters).cast("array<string>")
    next_semester = get(calendar, array_position(calendar, col("semester")).cast("int"))
    to_grade = when(col("seen_next_in") == next_semester, col("next_grade")).otherwise(
        "none"
    )
    total_students = F.sum("students").over(
        Window.partitionBy("semester", "from_grade")
    )
    return (
        transitions_df.filter(next_semester.isNotNull())
        .groupBy("semester", "from_grade", to_grade.alias("to_grade"))
        .agg(F.sum("count").alias("students"))
        .withColumn("share", col("students") / total_students)
    )


def _student_history_window() -> WindowSpec:
    return Window.partitionBy("student_id").orderBy("semester")
