"""Constraint audits for the stores. File storage enforces no constraints, so a job must check them.

Every audit returns one row per violation: ``row_id``, ``column_name`` and ``violation``.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, length, lit, struct

from marklake import schemas
from marklake.functions.conditions import any_of, is_true, in_range, is_not_deleted
from marklake.operators.keyed import join_unique


class Constraint(NamedTuple):
    """A column constraint: its ``violation`` type and a ``broken`` predicate for failing rows."""

    column: str
    violation: str
    broken: Column


def profile_constraints() -> list[Constraint]:
    """Return the row-level constraints for profiles."""
    return _not_null_constraints("student_id", "name") + _length_constraints(
        schemas.PROFILE_LENGTHS
    )


def score_constraints() -> list[Constraint]:
    """Return the row-level constraints for scores."""
    range_constraints = [
        Constraint(name, "range", ~in_range(name, limit))
        for name, limit in schemas.MARK_LIMITS.items()
    ]
    return (
        _not_null_constraints("student_id", *schemas.MARK_COLUMNS)
        + range_constraints
        + _length_constraints(schemas.SCORE_LENGTHS)
    )


def notification_constraints() -> list[Constraint]:
    """Return the row-level constraints for notifications."""
    return [
        *_length_constraints(schemas.NOTIFICATION_LENGTHS),
        Constraint("channel", "domain", ~col("channel").isin(*schemas.STORED_CHANNELS)),
        Constraint(
            "status", "domain", ~col("status").isin(*schemas.NOTIFICATION_STATUSES)
        ),
    ]


def find_row_violations(
    df: DataFrame, id_column: str, constraints: Sequence[Constraint]
) -> DataFrame:
    """Check all row-level constraints in a single scan."""
    checks = [
        struct(
            lit(column).alias("column_name"),
            lit(violation).alias("violation"),
            is_violated.alias("broken"),
        )
        for column, violation, is_violated in constraints
    ]
    return (
        df.filter(is_true(any_of(constraint.broken for constraint in constraints)))
        .select(col(id_column).alias("row_id"), inline(array(*checks)))
        .filter("broken")
        .drop("broken")
    )


def find_unique_violations(df: DataFrame, id_column: str, column: str) -> DataFrame:
    """Return a violation for every row with a duplicate non-null value in ``column``."""
    values = df.filter(col(column).isNotNull()).select(
        col(id_column).alias("row_id"), column
    )
    duplicates = values.groupBy(column).count().filter(col("count") > 1)
    return join_unique(values, duplicates, [column], "semi").select(
        "row_id", lit(column).alias("column_name"), lit("unique").alias("violation")
    )


def audit_students(students: DataFrame) -> DataFrame:
    """Audit the profile store; ``email`` must be unique across all rows, even soft-deleted ones."""
    row_violations = find_row_violations(students, "student_id", profile_constraints())
    return row_violations.unionByName(
        find_unique_violations(students, "student_id", "email")
    )


def audit_scores(scores: DataFrame) -> DataFrame:
    """Audit the score store; ``student_id`` must be unique across non-deleted rows."""
    row_violations = find_row_violations(scores, "score_id", score_constraints())
    return row_violations.unionByName(
        find_unique_violations(
            scores.filter(is_not_deleted()), "score_id", "student_id"
        )
    )


def audit_notifications(notifications: DataFrame) -> DataFrame:
    """Audit the notification store."""
    return find_row_violations(
        notifications, "notification_id", notification_constraints()
    )


def _not_null_constraints(*columns: str) -> list[Constraint]:
    return [Constraint(name, "null", isnull(name)) for name in columns]


def _length_constraints(max_lengths: Mapping[str, int]) -> list[Constraint]:
    return [
        Constraint(name, "length", length(name) > limit)
        for name, limit in max_lengths.items()
    ]
