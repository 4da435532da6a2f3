"""Resolve and apply profile store requests while keeping ids and emails unique."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from marklake.functions.conditions import is_not_deleted
from marklake.operators.email_clashes import email_clashes
from marklake.operators.keyed import join_unique, union_all
from marklake.operators.profile_log import (
    CREATE_COLUMNS,
    PATCH_COLUMNS,
    replay_profile_log,
    is_incomplete,
    build_profile_log,
    exceeds_max_length,
)
from marklake.operators.records import (
    apply_changes,
    as_new_rows,
    is_stored_row,
    outcome_is,
    request_outcome,
)

PROFILE_COLUMNS = ("student_id", *CREATE_COLUMNS, "status")


def lookup_students(students_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left-join live profiles to ``keys_df`` on ``student_id`` and add a ``found`` flag."""
    live_df = students_df.filter(is_not_deleted()).select(
        *PROFILE_COLUMNS, lit(True).alias("found")
    )
    return join_unique(keys_df, live_df, ["student_id"]).fillna(False, subset="found")


def resolve_requests(students_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` to every request. A deleted profile's id and email remain reserved."""
    has_email_conflict = col("clashes")
    create_outcome = (
        when(is_incomplete(), "invalid")
        .when(col("finds_row"), "duplicate")
        .when(exceeds_max_length(CREATE_COLUMNS), "too_long")
        .when(has_email_conflict, "email_taken")
        .otherwise("created")
    )
    patch_outcome = (
        when(exceeds_max_length(PATCH_COLUMNS), "too_long")
        .when(has_email_conflict, "email_taken")
        .otherwise("updated")
    )
    outcome = request_outcome(col("finds_live_row"), create_outcome, patch_outcome)
    log_df = build_profile_log(students_df, requests_df)
    replayed_df = replay_profile_log(log_df, email_clashes(log_df)).rows.filter(
        ~is_stored_row()
    )
    return replayed_df.select(*requests_df.columns, outcome.alias("outcome"))


def created_values() -> dict[str, Column]:
    """Return the role and status expressions for a new profile."""
    return {"role": coalesce("role", lit("student")), "status": lit("active")}


def created_profiles(resolved_df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build the profile rows for accepted create requests."""
    created_df = resolved_df.filter(outcome_is("created")).select(*PROFILE_COLUMNS)
    return as_new_rows(created_df.withColumns(created_values()), now)


def apply_requests(
    students_df: DataFrame, resolved_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Apply the resolved requests and return the full store, including soft-deleted rows."""
    combined_df = union_all([students_df, created_profiles(resolved_df, now)])
    return apply_changes(combined_df, resolved_df, "student_id", PATCH_COLUMNS, now)
