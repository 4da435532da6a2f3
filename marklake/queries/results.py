"""Queries that run jobs across the profile, score and notification stores and read the output."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from marklake.operators.enquiries import enquire, build_follow_up_report
from marklake.operators.keyed import union_all
from marklake.operators.records import filter_by_op
from marklake.plans.lake import Lake
from marklake.plans.notifications import apply_receipts
from marklake.plans.results import release_results, sync_scores
from marklake.plans.steps import run_concurrently
from marklake.plans.stores import (
    REQUEST_LOGS,
    Store,
    Stores,
    replay_scores,
    replay_students,
)
from marklake.queries.datasets import (
    read_archived_lines,
    open_stores,
    read_semester_records,
)
from marklake.sources.inputs import read_input

RELEASE_TIME = datetime(2025, 12, 1)


def results_release(
    spark: SparkSession, tables: str, now: datetime = RELEASE_TIME
) -> DataFrame:
    """Load results into populated stores, alert at-risk students and return a follow-up report."""
    stores = open_stores(spark, tables)
    receipts = read_input(spark, tables, "read_receipts")
    seed_result = release_results(
        read_archived_lines(spark, tables), stores, receipts, now=now
    )
    seeded_scores = seed_result.lines.select(
        "score_id", lit(True).alias("seeded")
    ).dropna()
    report = build_follow_up_report(*stores.read())
    flagged = report.join(seeded_scores, "score_id", "left").fillna({"seeded": False})
    return flagged.select("student_id", "seeded", *report.columns[2:])


def student_enquiries(
    spark: SparkSession, tables: str, student_id: int | None = None
) -> DataFrame:
    """Update all three stores in two batches each, then look up the requested students."""

    def run_in_two_batches(
        job: Callable, store: Store, log_table: str, id_column: str
    ) -> None:
        rows = read_input(spark, tables, log_table)
        median_id = rows.agg(percentile_approx(id_column, 0.5)).first()[0] or 0
        job(store, rows.filter(col(id_column) <= median_id))
        job(
            Store(spark, store.root, store.name),
            rows.filter(col(id_column) > median_id),
        )

    stores = open_stores(spark, tables)
    run_concurrently(
        spark,
        partial(
            run_in_two_batches,
            replay_students,
            stores.students,
            "student_requests",
            "request_id",
        ),
        partial(
            run_in_two_batches,
            replay_scores,
            stores.scores,
            "score_requests",
            "request_id",
        ),
        partial(
            run_in_two_batches,
            apply_receipts,
            stores.notifications,
            "read_receipts",
            "receipt_id",
        ),
    )
    lookups = union_all(
        filter_by_op(read_input(spark, tables, log), "get")
        for log in REQUEST_LOGS.values()
    )
    snapshots = Stores.at(spark, stores.students.root).read()
    return enquire(lookups if student_id is None else student_id, *snapshots)


def score_store_sync(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert students' latest semester marks into the score store and notify them of new totals."""
    stores = open_stores(spark, tables)
    lake = Lake(spark, stores.scores.root)
    lake.silver.replace(read_semester_records(spark, tables))
    outcomes = sync_scores(lake.silver.read(), stores).settled
    synced_scores = stores.scores.read().select(
        "score_id", "total_score", "grade", "attendance_rate"
    )
    notifications = stores.notifications.read().dropna(subset="score_id")
    titles = notifications.select("score_id", col("title").alias("notification_title"))
    outcome_columns = (
        "student_id",
        "semester",
        "outcome",
        "old_total_score",
        "old_grade",
    )
    joined = outcomes.select("score_id", *outcome_columns).join(
        synced_scores, "score_id"
    )
    return joined.join(titles, "score_id", "left").drop("score_id")
