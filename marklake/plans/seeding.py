"""Seed the profile and score stores from mark-sheet lines."""

import logging
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from marklake.functions.conditions import first_match
from marklake.functions.messages import RESULT_TITLE
from marklake.operators.announcements import (
    build_result_notifications,
    render_result_text,
)
from marklake.operators.keyed import union_all
from marklake.operators.ordering import number_rows
from marklake.operators.records import outcome_is
from marklake.operators.reports import class_summary
from marklake.operators.roster import (
    EMAIL_DOMAIN,
    lenient_marks,
    parse_cells,
    build_roster,
)
from marklake.operators.scores import graded_live_scores, with_created_grades
from marklake.plans.notifications import append_notifications
from marklake.plans.steps import run_concurrently
from marklake.plans.stores import (
    REQUEST_LOGS,
    Store,
    Stores,
    insert_scores,
    insert_students,
)
from marklake.schemas import INPUT_SCHEMAS
from marklake.sources.inputs import create_local_df
from marklake.sources.mark_sheets import HEADER, split_lines
from marklake.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# Maps request outcomes to line outcomes. All other lines count as failed.
_LINE_OUTCOMES = {"created": "created", "duplicate": "skipped"}


class SeedResult(NamedTuple):
    """Per-line outcomes, outcome counts for both stores and a summary of all active scores."""

    lines: DataFrame
    student_counts: dict[str, int]
    score_counts: dict[str, int]
    class_summary: dict[str, Any]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a mark-sheet CSV file or folder as non-header lines with a sequential ``line_id``."""
    position_columns = {
        "file": col("_metadata.file_path"),
        "block": col("_metadata.file_block_start"),
        "row": monotonically_increasing_id(),
    }
    lines = (
        spark.read.text(path)
        .withColumns(position_columns)
        .filter(col("value") != HEADER)
    )
    numbered, _ = number_rows(lines, list(position_columns), "line_id")
    return numbered.select("line_id", col("value").alias("line"))


def seed_stores(
    lines: DataFrame,
    stores: Stores,
    domain: str = EMAIL_DOMAIN,
    now: datetime | None = None,
    ids_above: int = 0,
) -> SeedResult:
    """Try to insert a profile and a score for each line in order, and send result notifications.

    Existing students are skipped, so reloading the same lines creates no rows and sends no
    notifications. A score takes its name, age and gender from the student's profile, if one exists.
    Notification IDs start above both the stored IDs and ``ids_above``.
    """
    students, scores, notifications = stores
    parsed = checkpoint(parse_cells(split_lines(lines)))
    student_result = insert_students(
        students, _to_create_requests(build_roster(parsed, domain), students), now
    )
    score_result = insert_scores(
        scores, _to_create_requests(lenient_marks(parsed), scores), now, students.read()
    )

    graded = with_created_grades(score_result.settled)
    messages = build_result_notifications(graded.filter(outcome_is("created")))
    _, summary = run_concurrently(
        lines.sparkSession,
        lambda: append_notifications(
            notifications, checkpoint(messages), "results", now, ids_above
        ),
        lambda: class_summary(graded_live_scores(scores.read())).first(),
    )
    line_count = sum(score_result.counts.values())
    result = SeedResult(
        lines=_outcomes_by_line(student_result.settled, graded),
        student_counts=_line_counts(student_result.counts, line_count),
        score_counts=_line_counts(score_result.counts, line_count),
        class_summary=summary.asDict() if summary else {},
    )
    log.info(
        "seeded students: %s, and scores: %s",
        result.student_counts,
        result.score_counts,
    )
    log.info("class summary: %s", result.class_summary)
    return result


def _to_create_requests(df: DataFrame, store: Store) -> DataFrame:
    """Convert parsed lines to create requests for ``store``, leaving missing fields null."""
    empty_requests = create_local_df(
        store.spark, [], INPUT_SCHEMAS[REQUEST_LOGS[store.name]]
    )
    creates = df.withColumnRenamed("line_id", "request_id").withColumn(
        "op", lit("create")
    )
    return union_all([empty_requests, creates])


def _line_outcome() -> Column:
    return first_match(
        ((outcome_is(key), name) for key, name in _LINE_OUTCOMES.items()), "failed"
    )


def _line_counts(request_counts: dict[str, int], line_count: int) -> dict[str, int]:
    counts = {name: request_counts.get(key, 0) for key, name in _LINE_OUTCOMES.items()}
    counts["failed"] = line_count - sum(counts.values())
    return {name: count for name, count in counts.items() if count}


def _outcomes_by_line(
    student_requests: DataFrame, score_requests: DataFrame
) -> DataFrame:
    student_outcomes = student_requests.select(
        "request_id", _line_outcome().alias("student_outcome")
    )
    return score_requests.join(student_outcomes, "request_id", "left").select(
        col("request_id").alias("line_id"),
        "student_id",
        "score_id",
        coalesce("student_outcome", lit("failed")).alias("student_outcome"),
        _line_outcome().alias("score_outcome"),
        "total_score",
        "grade",
        render_result_text(RESULT_TITLE).alias("notification_title"),
    )
