"""Request handling shared by the profile and score stores.

A store is modified through a log of *requests*, each with an ``op`` and a ``request_id`` that
defines arrival order. Processing has two steps. *Resolving* assigns every request the ``outcome``
it would have if the log were applied sequentially. *Applying* then merges the accepted requests
into the stored rows, and does not depend on the order between rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from marklake.functions.clock import utc_timestamp_literal
from marklake.functions.conditions import is_true, is_not_deleted
from marklake.operators.running import ordered_groups, rows_before

# Outcomes of requests that modified the store, and of all successful requests.
CHANGE_OUTCOMES = ("created", "updated", "deleted")
SUCCESS_OUTCOMES = (*CHANGE_OUTCOMES, "found")


def filter_by_op(requests_df: DataFrame, op: str) -> DataFrame:
    """Return the requests with the given operation."""
    return requests_df.filter(col("op") == op)


def outcome_is(*outcomes: str) -> Column:
    """Check whether a resolved request has one of the given outcomes."""
    return col("outcome").isin(*outcomes)


def is_stored_row() -> Column:
    """Check whether a log entry is a stored row. These have a null request id and sort first."""
    return col("request_id").isNull()


def request_outcome(
    has_live_row: Column, create_outcome: Column, patch_outcome: Column
) -> Column:
    """Return a request's outcome, given whether a live row exists at that point in the log."""
    op = col("op")
    return (
        when(op == "create", create_outcome)
        .when(~op.isin("patch", "delete", "get"), "unsupported")
        .when(~is_true(has_live_row), "not_found")
        .when(op == "patch", patch_outcome)
        .when(op == "delete", "deleted")
        .when(op == "get", "found")
    )


def outcome_counts(resolved_df: DataFrame) -> DataFrame:
    """Count resolved requests by operation and outcome."""
    return resolved_df.groupBy("op", "outcome").agg(count("*").alias("request_count"))


def as_new_rows(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Initialize ``created_at`` and ``is_deleted`` for new rows."""
    return df.withColumns(
        {"created_at": utc_timestamp_literal(now), "is_deleted": lit(False)}
    )


def apply_changes(
    stored_df: DataFrame,
    resolved_df: DataFrame,
    id_col: str,
    patch_cols: Sequence[str],
    now: datetime | None = None,
) -> DataFrame:
    """Apply the accepted patches and deletes in ``resolved_df``, joining on ``id_col``.

    Each column takes its latest non-null value. Changes are aggregated to one record per target
    row before the join.
    """
    is_patch = outcome_is("updated")
    latest_values = {
        f"_new_{name}": max_by(
            name, when(is_patch & isnotnull(name), col("request_id"))
        )
        for name in patch_cols
    }
    changes_df = (
        resolved_df.filter(outcome_is("updated", "deleted"))
        .groupBy(id_col)
        .agg(
            bool_or(~is_patch).alias("_deleted"),
            *(value.alias(name) for name, value in latest_values.items()),
        )
    )
    is_changed = isnotnull("_deleted")
    new_values = {
        **{name: coalesce(f"_new_{name}", name) for name in patch_cols},
        "updated_at": when(is_changed, utc_timestamp_literal(now)).otherwise(
            col("updated_at")
        ),
        "is_deleted": when(col("_deleted"), True).otherwise(col("is_deleted")),
    }
    updated_df = stored_df.join(changes_df, id_col, "left").withColumns(new_values)
    return updated_df.drop("_deleted", *latest_values)


def with_patch_counts(
    stored_df: DataFrame, resolved_df: DataFrame, id_col: str
) -> DataFrame:
    """Add ``patches_applied``, the number of accepted patch requests for each row."""
    grouped_patches = resolved_df.filter(outcome_is("updated")).groupBy(id_col)
    counts_df = grouped_patches.agg(count("*").alias("patches_applied"))
    return stored_df.join(counts_df, id_col, "left").fillna(0, subset="patches_applied")


def resolve_deletes(
    stored_df: DataFrame, deletes_df: DataFrame, id_col: str
) -> DataFrame:
    """Assign each delete request its target ``row_id``, if the student has a live row left.

    A student's nth delete is matched to their nth live row in descending id order.
    """
    live_df = stored_df.filter(is_not_deleted()).select(
        "student_id", col(id_col).alias("row_id")
    )
    targets = ordered_groups(live_df, ["student_id"], [desc("row_id")]).scan(
        turn=rows_before()
    )
    requests = ordered_groups(deletes_df, ["student_id"], ["request_id"]).scan(
        turn=rows_before()
    )
    outcome = when(isnull("row_id"), "not_found").otherwise("deleted")
    joined_df = requests.rows.join(targets.rows, ["student_id", "turn"], "left")
    return joined_df.select(*deletes_df.columns, outcome.alias("outcome"), "row_id")


def apply_soft_deletes(
    stored_df: DataFrame,
    resolved_df: DataFrame,
    id_col: str,
    now: datetime | None = None,
) -> DataFrame:
    """Set ``is_deleted`` on the rows matched by ``resolve_deletes``, without removing any rows."""
    deletes_df = resolved_df.select(col("row_id").alias(id_col), "outcome")
    return apply_changes(stored_df, deletes_df, id_col, (), now).select(
        *stored_df.columns
    )
