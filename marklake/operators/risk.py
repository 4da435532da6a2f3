"""Track students' risk levels as requests change their scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from marklake.functions.scales import risk_level
from marklake.operators.grading import hundred_point_grades
from marklake.operators.records import CHANGE_OUTCOMES, is_stored_row, outcome_is
from marklake.operators.running import last_before
from marklake.operators.scores import PATCH_COLUMNS, created_values, replay_score_log

NO_SCORE = "NONE"


def risk_timeline(scores_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return one row per request that changes a score, with the risk level before and after it.

    Marks and attendance counts are the values after the request, unless the score ``is_deleted``.
    """
    is_created = outcome_is("created")
    is_deleted = outcome_is("deleted")
    level = risk_level(col("total_score"), col("attendance_rate"))
    return (
        _score_changes(scores_df, requests_df)
        .transform(hundred_point_grades)
        .withColumn("old_level", when(is_created, NO_SCORE).otherwise(level))
        .withColumns({name: coalesce(f"new_{name}", name) for name in PATCH_COLUMNS})
        .transform(hundred_point_grades)
        .select(
            "request_id",
            "student_id",
            "old_level",
            when(is_deleted, NO_SCORE).otherwise(level).alias("new_level"),
            when(~is_deleted, col("total_score")).alias("total_score"),
            *PATCH_COLUMNS,
            is_deleted.alias("is_deleted"),
        )
    )


def level_changes(timeline_df: DataFrame) -> DataFrame:
    """Filter a stored or checkpointed ``risk_timeline`` to the rows where the level changes."""
    changes_df = timeline_df.filter(col("old_level") != col("new_level"))
    return changes_df.select(
        "request_id", "student_id", "old_level", "new_level", "total_score"
    )


def _score_changes(scores_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return each accepted change with its previous marks and counts and its ``new_*`` values."""
    is_stored = is_stored_row()
    is_created = outcome_is("created")
    is_patch = outcome_is("updated")
    # Coalesce stored null counts to 0, so they are not forward-filled from an older live row.
    new_values = {
        f"new_{name}": when(is_stored, coalesce(name, lit(0)))
        .when(is_created, created_value)
        .when(is_patch, col(name))
        for name, created_value in created_values().items()
    }
    log = (
        replay_score_log(scores_df, requests_df)
        .with_columns(**new_values)
        .scan(**{name: last_before(col(f"new_{name}")) for name in PATCH_COLUMNS})
    )
    return log.rows.filter(outcome_is(*CHANGE_OUTCOMES))
