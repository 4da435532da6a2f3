"""Score table operations: request validation, resolution and application, and score lookups.

A student's *current* score is their active (non-deleted) row with the highest ``score_id``.
Resolved requests carry the ``score_id`` of the row that they create or target.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    when,
)

from marklake.functions.conditions import (
    all_of,
    failed_rule_messages,
    is_true,
    in_range,
    is_not_deleted,
    too_long,
)
from marklake.functions.rounding import round_binary
from marklake.operators.grading import HUNDRED_POINT_COLUMNS, hundred_point_grades
from marklake.operators.keyed import first_per_key, join_unique, union_all
from marklake.operators.records import (
    apply_changes,
    as_new_rows,
    is_stored_row,
    outcome_is,
    request_outcome,
)
from marklake.operators.running import OrderedGroups, last_before, ordered_groups
from marklake.schemas import (
    ATTENDANCE_COLUMNS,
    MARK_LIMITS,
    MARK_COLUMNS,
    SCORE_LENGTHS,
    SHEET_COLUMNS,
)

PATCH_COLUMNS = (*MARK_COLUMNS, *ATTENDANCE_COLUMNS)


def graded_live_scores(scores: DataFrame) -> DataFrame:
    """Return all active rows with their grade columns; a student may have several rows."""
    return hundred_point_grades(scores.filter(is_not_deleted()))


def non_superseded_scores(scores: DataFrame) -> DataFrame:
    """Return the active rows that requests can target; superseded rows are permanently excluded."""
    return scores.filter(is_not_deleted() & ~_was_superseded(scores))


def current_scores(scores: DataFrame) -> DataFrame:
    """Return each student's current score."""
    return first_per_key(
        non_superseded_scores(scores), ["student_id"], desc("score_id")
    )


def flag_superseded(scores: DataFrame) -> DataFrame:
    """Set ``is_superseded`` where the student has a newer active row, preserving existing flags."""
    duplicates = (
        scores.filter(is_not_deleted())
        .groupBy("student_id")
        .agg(F.max("score_id").alias("current_id"), count("*").alias("live_rows"))
        .filter(col("live_rows") > 1)
    )
    has_newer_row = is_true(is_not_deleted() & (col("score_id") < col("current_id")))
    is_superseded = _was_superseded(scores) | has_newer_row
    joined = join_unique(scores, duplicates, ["student_id"])
    return joined.withColumn("is_superseded", is_superseded).drop(
        "current_id", "live_rows"
    )


def lookup_scores(
    scores: DataFrame, lookup_keys: DataFrame, by: str = "student_id"
) -> DataFrame:
    """Left-join graded scores to ``lookup_keys`` on the column ``by`` and add a ``found`` flag.

    ``student_id`` matches the student's current score; ``score_id`` matches that row, if active.
    """
    if by not in ("student_id", "score_id"):
        raise ValueError(f"scores are looked up by student_id or score_id, not by {by}")
    candidates = (
        current_scores(scores)
        if by == "student_id"
        else scores.filter(is_not_deleted())
    )
    graded = hundred_point_grades(candidates).withColumn("found", lit(True))
    return join_unique(lookup_keys, graded, [by]).fillna(False, subset="found")


def validate_creates(creates: DataFrame) -> DataFrame:
    """Validate create requests, returning ``errors`` if rejected or normalised values if accepted."""
    rules = _create_rules()
    accepted = col("accepted")
    errors = when(accepted, "").otherwise(array_join(failed_rule_messages(rules), "; "))
    return creates.withColumn("accepted", is_true(all_of(rules.values()))).select(
        "request_id",
        "student_id",
        accepted,
        errors.alias("errors"),
        *(
            when(accepted, value).alias(name)
            for name, value in created_values().items()
        ),
    )


def created_values() -> dict[str, Column]:
    """Return expressions for a new score: marks rounded to one decimal, null counts set to zero.

    Patch values, in contrast, are stored without normalisation.
    """
    marks = {name: round_binary(col(name), 1) for name in MARK_COLUMNS}
    return marks | {name: coalesce(name, lit(0)) for name in ATTENDANCE_COLUMNS}


def resolve_creates(scores: DataFrame, creates: DataFrame) -> DataFrame:
    """Resolve a create-only log, accepting the first valid request per student without a score.

    Uses an aggregation to avoid the sort in ``settle_requests``.
    """
    valid_creates = creates.filter(_is_valid_create()).select(
        "student_id", "request_id"
    )
    student_state = (
        union_all([valid_creates, non_superseded_scores(scores).select("student_id")])
        .groupBy("student_id")
        .agg(
            bool_or(is_stored_row()).alias("is_stored"),
            F.min("request_id").alias("first"),
        )
    )
    has_score = col("is_stored") | (col("first") < col("request_id"))
    return (
        join_unique(creates, student_state, ["student_id"])
        .select(*creates.columns, _create_outcome(has_score).alias("outcome"))
        .withColumn(
            "score_id", when(outcome_is("created"), _new_score_id(scores, creates))
        )
    )


def resolve_patches(scores: DataFrame, patches: DataFrame) -> DataFrame:
    """Resolve a patch-only log; the outcomes are independent, so no sort is needed."""
    targets = (
        non_superseded_scores(scores)
        .groupBy("student_id")
        .agg(F.max("score_id").alias("score_id"))
    )
    outcome = when(isnull("score_id"), "not_found").otherwise(_patch_outcome())
    return join_unique(patches, targets, ["student_id"]).withColumn("outcome", outcome)


def replay_score_log(scores: DataFrame, requests: DataFrame) -> OrderedGroups:
    """Return each student's active rows, then their requests, with ``finds_score`` and ``outcome``.

    A student always has a score after a valid create, even a duplicate one, and never after a
    delete. ``finds_score`` therefore depends only on the last preceding valid create or delete,
    not on the outcomes of earlier requests.
    """
    active = non_superseded_scores(scores).select(
        "student_id", "score_id", *PATCH_COLUMNS
    )
    log = ordered_groups(
        union_all([requests, active]), ["student_id"], ["request_id", "score_id"]
    )
    op, has_score = col("op"), col("finds_score")
    ensures_score = is_stored_row() | ((op == "create") & _is_valid_create())
    log = log.scan(
        finds_score=last_before(when(ensures_score, True).when(op == "delete", False))
    )
    outcome = request_outcome(has_score, _create_outcome(has_score), _patch_outcome())
    return log.with_columns(outcome=outcome)


def settle_requests(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve the ``outcome`` and ``score_id`` of each request in a log of mixed operations."""
    new_id = when(outcome_is("created"), _new_score_id(scores, requests))
    log = replay_score_log(scores, requests).scan(
        found_id=last_before(coalesce(new_id, "score_id"))
    )
    score_id = when(col("finds_score"), col("found_id")).otherwise(new_id)
    resolved = log.rows.filter(~is_stored_row())
    return resolved.select(*requests.columns, "outcome", score_id.alias("score_id"))


def created_scores(resolved: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build ungraded score rows from the successful create requests."""
    created = resolved.filter(outcome_is("created")).select("score_id", *SHEET_COLUMNS)
    return as_new_rows(created.withColumns(created_values()), now)


def with_profile_details(new_scores: DataFrame, students: DataFrame) -> DataFrame:
    """Add name, age and gender to new scores (one per student) from profiles within length limits."""
    profile_columns = ("name", "age", "gender")
    profiles = students.filter(~too_long(SCORE_LENGTHS)).select(
        "student_id", *profile_columns
    )
    return new_scores.drop(*profile_columns).join(profiles, "student_id", "left")


def apply_requests(
    scores: DataFrame, resolved: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Apply resolved requests without regrading and return all rows, including soft-deleted ones."""
    combined = union_all([scores, created_scores(resolved, now)])
    return apply_changes(combined, resolved, "score_id", PATCH_COLUMNS, now)


def with_created_grades(resolved: DataFrame) -> DataFrame:
    """Add the grade columns of the score that each request created; null if it created none."""
    is_created = outcome_is("created")
    grade_columns = {
        name: when(is_created, col(name)) for name in HUNDRED_POINT_COLUMNS
    }
    return hundred_point_grades(resolved.withColumns(created_values())).withColumns(
        grade_columns
    )


def _was_superseded(scores: DataFrame) -> Column:
    return (
        is_true(col("is_superseded"))
        if "is_superseded" in scores.columns
        else lit(False)
    )


def _mark_rules() -> dict[str, Column]:
    return {
        f"invalid {name}": in_range(name, limit) for name, limit in MARK_LIMITS.items()
    }


def _create_rules() -> dict[str, Column]:
    return {"missing student_id": col("student_id").isNotNull(), **_mark_rules()}


def _is_valid_create() -> Column:
    """Check whether a create would succeed for a student without a score."""
    return all_of(_create_rules().values()) & ~too_long(SCORE_LENGTHS)


def _create_outcome(has_score: Column) -> Column:
    return (
        when(~is_true(all_of(_create_rules().values())), "invalid")
        .when(has_score, "duplicate")
        .when(too_long(SCORE_LENGTHS), "too_long")
        .otherwise("created")
    )


def _patch_outcome() -> Column:
    """Return ``invalid`` if any rule is false, else ``updated``; omitted marks yield null and pass."""
    return when(~all_of(_mark_rules().values()), "invalid").otherwise("updated")


def _new_score_id(scores: DataFrame, requests: DataFrame) -> Column:
    """Generate score IDs in request order, starting above the highest existing ID."""
    ids = union_all([scores.select("score_id"), requests.select("request_id")])
    max_score_id, min_request_id = ids.agg(
        F.max("score_id"), F.min("request_id")
    ).first()
    return col("request_id") - (min_request_id or 0) + ((max_score_id or 0) + 1)
