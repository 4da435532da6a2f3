"""Queries that update, search and audit the profile and score stores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from marklake.operators import constraints, profiles, scores, search, shared_emails
from marklake.operators.keyed import union_all
from marklake.operators.records import (
    filter_by_op,
    outcome_counts,
    outcome_is,
    with_patch_counts,
)
from marklake.plans import stores
from marklake.plans.seeding import seed_stores
from marklake.plans.steps import run_concurrently
from marklake.queries.datasets import read_archived_lines, open_store
from marklake.sources.inputs import read_input
from marklake.sources.scratch import new_workspace_path

_SCORE_STATE = (*scores.PATCH_COLUMNS, "total_score", "grade", "attendance_rate")


def seed_load(spark: SparkSession, tables: str) -> DataFrame:
    """Seed empty stores from the archived CSV lines, and return each line's outcome."""
    empty_stores = stores.Stores.at(spark, new_workspace_path(spark))
    return seed_stores(read_archived_lines(spark, tables), empty_stores).lines.drop(
        "score_id"
    )


def score_store_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the score request log in arrival order, and return each student's current score."""
    store = open_store(spark, tables, "scores")
    stores.replay_scores(store, read_input(spark, tables, "score_requests"))
    return scores.non_superseded_scores(store.read()).select(
        "student_id", "name", *_SCORE_STATE
    )


def score_request_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Count score requests by operation and outcome when the log is replayed in order."""
    requests = read_input(spark, tables, "score_requests")
    return outcome_counts(
        scores.settle_requests(read_input(spark, tables, "scores"), requests)
    )


def validate_score_input(spark: SparkSession, tables: str) -> DataFrame:
    """Validate score create requests, and normalise the marks of the accepted ones."""
    return scores.validate_creates(
        filter_by_op(read_input(spark, tables, "score_requests"), "create")
    )


def insert_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Bulk insert the requested scores, and return each request's outcome and grade."""
    create_requests = filter_by_op(
        read_input(spark, tables, "score_requests"), "create"
    )
    result = stores.insert_scores(open_store(spark, tables, "scores"), create_requests)
    return scores.with_created_grades(result.settled).select(
        "request_id", "student_id", "outcome", "total_score", "grade", "attendance_rate"
    )


def patch_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Apply score patch requests, and return the store with recomputed grades."""
    store = open_store(spark, tables, "scores")
    result = stores.patch_scores(
        store, filter_by_op(read_input(spark, tables, "score_requests"), "patch")
    )
    scores_with_counts = with_patch_counts(store.read(), result.settled, "score_id")
    return scores_with_counts.select(
        "score_id", "student_id", *_SCORE_STATE, "patches_applied"
    )


def lookup_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Look up the requested scores in the unmodified store, flagging those not found."""
    get_requests = filter_by_op(read_input(spark, tables, "score_requests"), "get")
    lookup_keys = get_requests.select("request_id", "student_id")
    return scores.lookup_scores(
        read_input(spark, tables, "scores"), lookup_keys
    ).select(
        *lookup_keys.columns,
        "found",
        "score_id",
        "name",
        "total_score",
        "grade",
        "pass_fail",
        "attendance_rate",
    )


def student_store_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the profile request log in arrival order, and return the store's final state."""
    store = open_store(spark, tables, "students")
    stores.replay_students(store, read_input(spark, tables, "student_requests"))
    return store.read().select(*profiles.PROFILE_COLUMNS, "is_deleted")


def student_request_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Count profile requests by operation and outcome when the log is replayed in order."""
    requests = read_input(spark, tables, "student_requests")
    return outcome_counts(
        profiles.resolve_requests(read_input(spark, tables, "students"), requests)
    )


def insert_students(spark: SparkSession, tables: str) -> DataFrame:
    """Insert the requested profiles, and return each request's outcome."""
    create_requests = filter_by_op(
        read_input(spark, tables, "student_requests"), "create"
    )
    result = stores.insert_students(
        open_store(spark, tables, "students"), create_requests
    )
    inserted_values = [
        when(outcome_is("created"), value).alias(name)
        for name, value in profiles.created_values().items()
    ]
    return result.settled.select(
        "request_id", "student_id", "email", "outcome", *inserted_values
    )


def patch_students(spark: SparkSession, tables: str) -> DataFrame:
    """Apply profile patch requests, enforcing email uniqueness, and return the store."""
    store = open_store(spark, tables, "students")
    patch_requests = filter_by_op(
        read_input(spark, tables, "student_requests"), "patch"
    )
    result = stores.replay_students(store, patch_requests)
    profiles_with_counts = with_patch_counts(store.read(), result.settled, "student_id")
    return profiles_with_counts.select(*profiles.PROFILE_COLUMNS, "patches_applied")


def lookup_students(spark: SparkSession, tables: str) -> DataFrame:
    """Look up the requested profiles in the unmodified store, flagging those not found."""
    get_requests = filter_by_op(read_input(spark, tables, "student_requests"), "get")
    lookup_keys = get_requests.select("request_id", "student_id")
    lookup_results = profiles.lookup_students(
        read_input(spark, tables, "students"), lookup_keys
    )
    return lookup_results.select("request_id", "found", *profiles.PROFILE_COLUMNS)


def search_students(
    spark: SparkSession,
    tables: str,
    gender: str = "male",
    name: str = "O_V",
    page_size: int = search.PAGE_SIZE,
) -> DataFrame:
    """Return all non-deleted profiles whose gender and name contain the patterns, paginated."""
    matches = search.search_students(
        read_input(spark, tables, "students"), gender, name
    )
    search_results = matches.select("student_id", "name", "gender", "email", "status")
    return search.paginate(search_results, "student_id", page_size)


def soft_delete(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the delete requests from both logs, and return each outcome and soft-deleted row ID."""

    def apply_deletes(name: str, log_name: str) -> DataFrame:
        delete_requests = filter_by_op(read_input(spark, tables, log_name), "delete")
        outcomes = stores.soft_delete(
            open_store(spark, tables, name), delete_requests
        ).settled
        store_column = lit(name).alias("store")
        return outcomes.select(
            store_column, "request_id", "student_id", "outcome", "row_id"
        )

    steps = [
        partial(apply_deletes, name, log_name)
        for name, log_name in stores.REQUEST_LOGS.items()
    ]
    return union_all(run_concurrently(spark, *steps))


def constraint_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Return all constraint violations in stored rows and create requests."""
    read_table = partial(read_input, spark, tables)

    def read_create_requests(log_name: str) -> DataFrame:
        return filter_by_op(read_table(log_name), "create")

    violations_by_table = {
        "students": constraints.audit_students(read_table("students")),
        "scores": constraints.audit_scores(read_table("scores")),
        "notifications": constraints.audit_notifications(read_table("notifications")),
        "student_requests": constraints.find_row_violations(
            read_create_requests("student_requests"),
            "request_id",
            constraints.profile_constraints(),
        ),
        "score_requests": constraints.find_row_violations(
            read_create_requests("score_requests"),
            "request_id",
            constraints.score_constraints(),
        ),
    }
    return union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in violations_by_table.items()
    )


def duplicate_profile_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Find clusters of student IDs connected by shared email addresses."""
    return shared_emails.duplicate_profile_clusters(
        read_input(spark, tables, "students"),
        read_input(spark, tables, "student_requests"),
    )
