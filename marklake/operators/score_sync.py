"""Upsert each student's latest semester record into the score store."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, struct

from marklake.functions.clock import utc_timestamp_literal
from marklake.functions.conditions import all_of, first_match
from marklake.operators.grading import hundred_point_grades
from marklake.operators.keyed import first_per_key, union_all
from marklake.operators.ordering import (
    number_partitioned_rows,
    with_partition_positions,
)
from marklake.operators.records import as_new_rows, outcome_is
from marklake.operators.scores import PATCH_COLUMNS, current_scores
from marklake.sources.scratch import checkpoint


def compare_marks(silver_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Grade each student's latest marks and assign an ``outcome`` and a target ``score_id``.

    The outcome is ``created`` if the student has no current score, and ``updated`` if any mark or
    count differs from it. ``is_news`` is true if the total differs from ``old_total_score``.
    """
    latest_df = first_per_key(silver_df, ["student_id"], desc("semester"))
    old_cols = (
        col(name).alias(f"old_{name}")
        for name in (*PATCH_COLUMNS, "total_score", "grade")
    )
    current_df = hundred_point_grades(current_scores(scores_df)).select(
        "student_id", "score_id", *old_cols
    )
    is_unchanged = all_of(
        col(name).eqNullSafe(col(f"old_{name}")) for name in PATCH_COLUMNS
    )
    outcome = first_match(
        [(isnull("score_id"), "created"), (is_unchanged, "unchanged")], "updated"
    )
    total_changed = ~col("total_score").eqNullSafe(col("old_total_score"))
    diff_df = checkpoint(
        hundred_point_grades(latest_df.select("student_id", "semester", *PATCH_COLUMNS))
        .join(current_df, "student_id", "left")
        .withColumns({"outcome": outcome, "is_news": total_changed})
        .drop(*(f"old_{name}" for name in PATCH_COLUMNS))
    )
    max_id = scores_df.agg(F.max("score_id")).first()[0] or 0
    inserts_df, _ = number_partitioned_rows(
        with_partition_positions(diff_df.filter(outcome_is("created"))), "place"
    )
    inserts_df = inserts_df.withColumn("score_id", col("place") + max_id).drop("place")
    return diff_df.filter(~outcome_is("created")).unionByName(inserts_df)


def apply_marks(
    scores_df: DataFrame, diff_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Upsert the unrounded values from ``compare_marks``; return the full store, not regraded."""
    updates_df = diff_df.filter(outcome_is("updated")).withColumn(
        "updated_at", utc_timestamp_literal(now)
    )
    update_cols = (*PATCH_COLUMNS, "updated_at")
    new_values_df = updates_df.select("score_id", struct(*update_cols).alias("new"))
    merged_df = (
        scores_df.join(new_values_df, "score_id", "left")
        .withColumns({name: coalesce(f"new.{name}", name) for name in update_cols})
        .drop("new")
    )
    inserts_df = diff_df.filter(outcome_is("created")).select(
        "score_id", "student_id", *PATCH_COLUMNS
    )
    return union_all([merged_df, as_new_rows(inserts_df, now)])
