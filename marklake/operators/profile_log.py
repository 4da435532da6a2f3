"""Combine stored profiles and requests into one log, and replay it to track each profile's state.

Every entry has an ``action``. For a stored row it is ``live`` or ``gone`` (soft-deleted). For a
request it is the operation to apply if accepted (``create``, ``patch`` or ``delete``), or null if
the request can never modify the store.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from marklake.functions.conditions import is_true, is_not_deleted, too_long
from marklake.operators.keyed import join_unique, union_all
from marklake.operators.records import is_stored_row
from marklake.operators.running import (
    OrderedGroups,
    last_before,
    min_before,
    ordered_groups,
)
from marklake.schemas import PROFILE_LENGTHS

# The columns set by each operation. A create ignores status, and a patch ignores role.
CREATE_COLUMNS = ("name", "age", "gender", "email", "previous_gpa", "role")
PATCH_COLUMNS = ("name", "age", "gender", "email", "previous_gpa", "status")


def is_incomplete() -> Column:
    """Check whether a create request is missing a required field."""
    return isnull("student_id") | isnull("name")


def exceeds_max_length(columns: tuple[str, ...]) -> Column:
    """Check whether a request's value for any of ``columns`` exceeds its maximum length."""
    return too_long(
        {name: max_len for name, max_len in PROFILE_LENGTHS.items() if name in columns}
    )


def build_profile_log(students_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Union the requests with the id and email of each stored row, adding an ``action`` column."""
    op = col("op")
    action = (
        when(
            (op == "create") & ~is_incomplete() & ~exceeds_max_length(CREATE_COLUMNS),
            op,
        )
        .when((op == "patch") & ~exceeds_max_length(PATCH_COLUMNS), op)
        .when(op == "delete", op)
    )
    state = when(is_not_deleted(), "live").otherwise("gone")
    stored_df = students_df.select("student_id", "email", state.alias("action"))
    return union_all([requests_df.withColumn("action", action), stored_df])


def replay_profile_log(
    log_df: DataFrame, conflicts_df: DataFrame | None
) -> OrderedGroups:
    """Replay the log per student, adding ``clashes``, ``finds_row`` and ``finds_live_row`` flags.

    ``conflicts_df`` lists the requests whose email belongs to another student. Once those are
    known, each student can be processed independently.
    """
    if conflicts_df is None:
        flagged_df = log_df.withColumn("clashes", lit(False))
    else:
        flags_df = conflicts_df.withColumn("clashes", lit(True))
        flagged_df = join_unique(log_df, flags_df, ["student_id", "request_id"]).fillna(
            False, "clashes"
        )
    action = col("action")
    request_id = col("request_id")
    groups = ordered_groups(
        flagged_df, ["student_id"], [request_id], sources=[log_df]
    ).scan(
        stored_as=last_before(when(is_stored_row(), action)),
        first_create=min_before(
            when((action == "create") & ~col("clashes"), request_id)
        ),
        last_delete=last_before(when(action == "delete", request_id)),
    )
    # Ids are never reused, so only the first create and any later delete matter.
    was_stored = isnotnull("stored_as")
    was_created = isnotnull("first_create")
    stored_is_live = (col("stored_as") == "live") & isnull("last_delete")
    created_is_live = was_created & ~is_true(col("last_delete") > col("first_create"))
    return groups.with_columns(
        finds_row=was_stored | was_created,
        finds_live_row=when(was_stored, stored_is_live).otherwise(created_is_live),
    )
