"""Jobs that publish reports and precomputed summaries for dashboards."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    count,
    desc_nulls_last,
    first,
    from_json,
    lit,
)

from marklake.functions.clock import utc_timestamp_literal
from marklake.operators import reports
from marklake.operators.keyed import first_per_key, union_all
from marklake.operators.scores import graded_live_scores
from marklake.operators.subjects import SNAPSHOT_KEY, SNAPSHOT_PAYLOAD, snapshots
from marklake.plans.steps import run_concurrently
from marklake.sources.scratch import checkpoint
from marklake.sources.tables import Table


class ClassReport(NamedTuple):
    """A report's builder function and, for aggregate reports, its score count column."""

    build: Callable[[DataFrame], DataFrame]
    counted_by: str | None = None


CLASS_REPORTS = {
    "class_overview": ClassReport(reports.class_overview, "total_students"),
    "grade_distribution": ClassReport(reports.grade_distribution, "student_count"),
    "score_bands": ClassReport(reports.score_bands, "student_count"),
    "gender_breakdown": ClassReport(reports.gender_breakdown, "student_count"),
    "attendance_impact": ClassReport(reports.attendance_impact, "student_count"),
    "at_risk_students": ClassReport(reports.at_risk_students),
    "top_students": ClassReport(reports.top_students),
    "student_report": ClassReport(reports.report_cards),
}


def publish_documents(df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with one JSON document per row, and read the documents back."""
    table = Table(df.sparkSession, output_dir, file_format="json")
    table.replace(df)
    return table.read()


def publish_class_reports(scores: DataFrame, root: str) -> DataFrame:
    """Publish all class reports under ``root`` from a single scan of the scores.

    Returns one row per ``report`` with the number of ``documents`` read back and the number of
    scores they cover (``scores_covered``).
    """
    graded = checkpoint(graded_live_scores(scores))

    def publish_report(name: str, report: ClassReport) -> DataFrame:
        score_count = F.sum(report.counted_by) if report.counted_by else count("*")
        return publish_documents(report.build(graded), f"{root}/{name}").agg(
            lit(name).alias("report"),
            count("*").alias("documents"),
            coalesce(score_count, lit(0)).alias("scores_covered"),
        )

    steps = [
        partial(publish_report, name, report) for name, report in CLASS_REPORTS.items()
    ]
    return union_all(run_concurrently(scores.sparkSession, *steps))


def refresh_snapshots(
    table: Table, graded: DataFrame, now: datetime | None = None
) -> None:
    """Upsert the summaries of graded sittings, preserving ``computed_at`` for existing keys."""
    timestamp = utc_timestamp_literal(now)
    df = snapshots(graded).withColumns(
        {"computed_at": timestamp, "updated_at": timestamp}
    )
    if table.exists():
        combined = union_all([df.withColumn("is_fresh", lit(True)), table.read()])
        key_window = Window.partitionBy(*SNAPSHOT_KEY).orderBy(
            asc_nulls_first("is_fresh")
        )
        combined = combined.withColumn(
            "computed_at", first("computed_at").over(key_window)
        )
        df = first_per_key(combined, SNAPSHOT_KEY, desc_nulls_last("is_fresh")).drop(
            "is_fresh"
        )
    table.replace(df)


def read_snapshots(table: Table) -> DataFrame:
    """Read the stored summaries, flattening the JSON payload into additional metric columns."""
    parsed = table.read().withColumn("figures", from_json("data", SNAPSHOT_PAYLOAD))
    return parsed.select(
        *SNAPSHOT_KEY, "data", "figures.*", "computed_at", "updated_at"
    )
