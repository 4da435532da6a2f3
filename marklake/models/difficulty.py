"""Estimate subject difficulty, controlling for student ability.

The model is ``gpa = mean + student effect + subject effect``, fitted by ridge regression. Given the
subject effects, each student's effect is a shrunken mean of their own residuals. Substituting that
leaves one equation per subject, which conjugate gradients solve in about a dozen iterations. The
solver is matrix-free, and both student and subject effects stay on the executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from marklake.functions.statistics import to_thousandths
from marklake.operators.keyed import broadcast_if_small, join_unique
from marklake.sources.scratch import cached, checkpoint

PENALTY = 5.0

# The fit has converged when no single effect can improve by more than this many grade points.
TOLERANCE = 1e-8


def fit_subject_difficulty(grades: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Return each subject's enrollment count, raw mean GPA and ``adjusted_gpa`` (lower is harder)."""
    if penalty <= 0:
        raise ValueError("the penalty must be positive, or the effects are not unique")
    enrollment_count = col("sittings")
    gpa_sum = col("gpa_sum")
    # Pre-aggregate by (student, subject) to bound each student's window despite repeat enrollments.
    student_subjects = (
        grades.groupBy("student_id", "subject")
        .agg(
            count("*").alias("sittings"),
            (F.sum(to_thousandths(col("gpa"))) / 1000).alias("gpa_sum"),
        )
        .withColumn(
            "pull", enrollment_count / (_sum_over_student(enrollment_count) + penalty)
        )
    )
    with cached(student_subjects):
        global_mean, subject_count = student_subjects.agg(
            coalesce(F.sum(gpa_sum) / F.sum(enrollment_count), lit(0.0)),
            count_distinct("subject"),
        ).first()
        subjects = (
            student_subjects.withColumn(
                "unexplained",
                _subtract_student_effect(gpa_sum - enrollment_count * global_mean),
            )
            .groupBy("subject")
            .agg(
                F.sum(enrollment_count).alias("enrollments"),
                (F.sum(gpa_sum) / F.sum(enrollment_count)).alias("raw_gpa"),
                (F.sum(enrollment_count * (1 - col("pull"))) + penalty).alias(
                    "diagonal"
                ),
                F.sum("unexplained").alias("residual"),
            )
        )
        solution = _solve_conjugate_gradient(
            student_subjects, checkpoint(subjects), subject_count, penalty
        )
    adjusted_gpa = (col("effect") + global_mean).alias("adjusted_gpa")
    return solution.select("subject", "enrollments", "raw_gpa", adjusted_gpa)


def _solve_conjugate_gradient(
    student_subjects: DataFrame, subjects: DataFrame, subject_count: int, penalty: float
) -> DataFrame:
    """Run Jacobi-preconditioned conjugate gradients, with one row of solver state per subject."""
    effect = col("effect")
    residual = col("residual")
    diagonal = col("diagonal")
    direction = col("direction")
    matvec = col("response")
    matvec_term = _subtract_student_effect(col("sittings") * direction)
    subject_matvec = (F.sum("cell_response") + direction * penalty).alias("response")
    aggregates = [
        F.max(F.abs(residual / diagonal)).alias("largest"),
        F.sum(residual * residual / diagonal).alias("size"),
        F.sum(residual * matvec / diagonal).alias("overlap"),
        F.sum(matvec * matvec / diagonal).alias("square"),
        F.sum(direction * matvec).alias("curvature"),
    ]

    state = subjects.withColumns({"effect": lit(0.0), "direction": residual / diagonal})
    while True:
        state = checkpoint(
            join_unique(
                student_subjects,
                broadcast_if_small(state, subject_count),
                ["subject"],
                "inner",
            )
            .withColumn("cell_response", matvec_term)
            .groupBy(*state.columns)
            .agg(subject_matvec)
        )
        stats = state.agg(*aggregates).first()
        if not stats.largest or stats.largest < TOLERANCE:
            return state
        alpha = stats.size / stats.curvature
        # Derive the next residual norm from the same aggregates to avoid a second pass.
        beta = (
            stats.size - 2 * alpha * stats.overlap + alpha**2 * stats.square
        ) / stats.size
        next_residual = residual - matvec * alpha
        state = state.withColumns(
            {
                "effect": effect + direction * alpha,
                "residual": next_residual,
                "direction": next_residual / diagonal + direction * beta,
            }
        ).drop("response")


def _subtract_student_effect(pair_sum: Column) -> Column:
    """Subtract the part of a (student, subject) sum explained by the best-fit student effect."""
    return pair_sum - col("pull") * _sum_over_student(pair_sum)


def _sum_over_student(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("student_id"))
