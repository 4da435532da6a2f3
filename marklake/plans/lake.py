"""Data lake tables for marks and the four pipeline stages that populate them.

Each stage reads only from the previous persisted layer and is idempotent.
"""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from marklake.functions.clock import utc_timestamp_literal
from marklake.operators import gold
from marklake.operators.bronze import (
    RECORD_KEY,
    with_version_hashes,
    select_new_versions,
    packed,
    unpack_hashes,
)
from marklake.operators.keyed import BatchKeys, union_all
from marklake.operators.silver import (
    to_silver_records,
    changed_versions,
    latest_versions_by_range,
)
from marklake.operators.validation import invalid_rows, valid_rows, validation_summary
from marklake.plans.steps import run_concurrently
from marklake.sources.inputs import create_local_df
from marklake.sources.places import RowPositionBitmap, with_row_positions
from marklake.sources.scratch import cached, cached_on_disk
from marklake.sources.tables import Table

log = logging.getLogger(__name__)

GOLD_VIEWS = {
    "student_summary": gold.student_summary,
    "cohort_analytics": gold.cohort_analytics,
    "attendance_analytics": gold.attendance_analytics,
    "ml_features": gold.ml_features,
}

# Below this average record count per bronze file, silver needs a shuffle to avoid small files.
_MIN_RECORDS_PER_FILE = 2_500


class Lake:
    """The tables under a ``root`` directory; each is created on its first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.staging = Table(spark, f"{root}/staging")
        self.quarantine = Table(spark, f"{root}/quarantine")
        # Hex-encoded hashes dominate these tables' size; Zstandard halves them, Snappy does not.
        zstd_table = partial(Table, spark, sort_by=("student_id",), compression="zstd")
        self.bronze = zstd_table(f"{root}/bronze", ("semester", "bronze_loaded_date"))
        self.silver = zstd_table(f"{root}/silver", ("semester", "letter_grade"))
        self.silver_sources = Table(spark, f"{root}/silver_sources")
        self.gold = {name: Table(spark, f"{root}/gold/{name}") for name in GOLD_VIEWS}
        self.run_log = Table(spark, f"{root}/run_log")

    @property
    def layers(self) -> dict[str, Table]:
        """The layer tables by name, in pipeline order."""
        return {
            "staging": self.staging,
            "quarantine": self.quarantine,
            "bronze": self.bronze,
            "silver": self.silver,
            **self.gold,
        }


def stage_sheets(lake: Lake, sheets: DataFrame) -> dict[str, float]:
    """Overwrite staging with the valid rows, quarantine the rest and return the validation counts.

    Rows already in quarantine are skipped, so a batch can be replayed, with or without new rows.
    """

    def write_staging() -> None:
        valid = valid_rows(sheets).withColumnRenamed("loaded_at", "ingested_at")
        lake.staging.replace(valid.withColumn("stage", lit("staging")))

    def write_quarantine() -> None:
        rejected = with_submission_id(invalid_rows(sheets))
        if lake.quarantine.exists():
            batch_keys = BatchKeys(rejected, ["source_file", "loaded_at"])
            existing = batch_keys.within(lake.quarantine.read())
            rejected = rejected.exceptAll(existing.select(*rejected.columns))
        lake.quarantine.append(rejected)

    with cached(sheets):
        counts = validation_summary(sheets).first().asDict()
        run_concurrently(lake.spark, write_staging, write_quarantine)
    log.info("staged mark sheets: %s", counts)
    return counts


def merge_staging(lake: Lake) -> None:
    """Merge the staged rows into bronze, using their ingestion time as the load time."""
    staged = lake.staging.read().drop("stage")
    merge_into_bronze(lake, staged.withColumnRenamed("ingested_at", "loaded_at"))


def merge_into_bronze(
    lake: Lake, valid: DataFrame, batch_tag: str | None = None
) -> None:
    """Append new versions to bronze, scanning only the semester partitions present in ``valid``.

    Streaming callers pass a ``batch_tag``. A load may then span several micro-batches, and the tag
    prevents a micro-batch from being written twice.
    """
    with hashed_once(valid) as versions:
        existing = None
        if lake.bronze.exists():
            semesters = [
                row.semester for row in versions.select("semester").distinct().collect()
            ]
            existing = lake.bronze.read().filter(col("semester").isin(semesters))
        partial_loads = batch_tag is not None
        new_versions = select_new_versions(
            versions, existing, partial_loads, clustered=True
        )
        lake.bronze.append(with_submission_id(new_versions), batch_tag, clustered=True)


@contextmanager
def hashed_once(valid: DataFrame) -> Iterator[DataFrame]:
    """Yield hashed versions of the valid rows, cached on disk for reuse across a merge's passes."""
    versions = with_version_hashes(valid)
    with cached_on_disk(packed(versions)) as packed_versions:
        yield unpack_hashes(packed_versions).select(*versions.columns)


def with_submission_id(df: DataFrame) -> DataFrame:
    """Add a null ``submission_id`` if missing, so that CSV rows and submissions share a schema."""
    if "submission_id" in df.columns:
        return df
    return df.select(lit(None).cast("bigint").alias("submission_id"), "*")


def refresh_silver(lake: Lake, now: datetime | None = None) -> None:
    """Incrementally upsert silver from the bronze files not yet recorded in ``silver_sources``."""
    files = set(lake.bronze.read().inputFiles())
    if not lake.silver.exists():
        latest = RowPositionBitmap(
            latest_versions_by_range(with_row_positions(lake.bronze.read()))
        )
        records = _to_timestamped_records(latest.within(lake.bronze.read()), now)
        lake.silver.replace(records, clustered=_is_clustered(latest))
    else:
        if lake.silver_sources.exists():
            files -= {row.file for row in lake.silver_sources.read().collect()}
        if not files:
            return
        upsert_silver(lake, BatchKeys(lake.bronze.read(sorted(files)), RECORD_KEY), now)
    lake.silver_sources.append(
        create_local_df(lake.spark, [{"file": f} for f in files], "file string")
    )


def upsert_silver(
    lake: Lake, batch_keys: BatchKeys, now: datetime | None = None
) -> None:
    """Upsert the latest version for each of ``batch_keys``, based on its full bronze history.

    Only files with changed records are rewritten, and their unchanged rows are not shuffled.
    Change detection shuffles only keys, hashes and timestamps; marks are then read by row position.
    """
    history = batch_keys.around(with_row_positions(lake.bronze.read()))
    existing = batch_keys.around(lake.silver.read()) if lake.silver.exists() else None
    changed = RowPositionBitmap(changed_versions(history, batch_keys.keys, existing))
    latest = changed.within(batch_keys.narrow(lake.bronze.read(changed.files)))
    if existing is not None:
        batch_keys = BatchKeys(latest, RECORD_KEY)
    lake.silver.upsert(
        batch_keys,
        _to_timestamped_records(latest, now),
        clustered=_is_clustered(changed),
    )


def _to_timestamped_records(versions: DataFrame, now: datetime | None) -> DataFrame:
    return to_silver_records(versions).withColumn(
        "silver_processed_at", utc_timestamp_literal(now)
    )


def _is_clustered(positions: RowPositionBitmap) -> bool:
    return positions.count >= _MIN_RECORDS_PER_FILE * len(positions.files)


def refresh_gold(lake: Lake, now: datetime | None = None) -> dict[str, int]:
    """Rebuild the gold tables from a single silver snapshot and return the written row counts."""
    silver = lake.silver.read()

    def rebuild_table(name: str) -> int:
        return publish(lake.gold[name], GOLD_VIEWS[name](silver), now).count()

    steps = [partial(rebuild_table, name) for name in GOLD_VIEWS]
    counts = dict(zip(GOLD_VIEWS, run_concurrently(lake.spark, *steps)))
    log.info("refreshed gold: %s", counts)
    return counts


def publish(table: Table, df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Overwrite a gold table, adding ``gold_updated_at``, and read it back without that column."""
    table.replace(df.withColumn("gold_updated_at", utc_timestamp_literal(now)))
    return table.read().drop("gold_updated_at")


def audit_layers(lake: Lake, names: Iterable[str] | None = None) -> DataFrame:
    """Return a ``written`` flag and ``row_count`` for each named layer (all layers by default)."""

    def audit_layer(name: str) -> DataFrame:
        table = lake.layers[name]
        exists = table.exists()
        return (table.read() if exists else lake.spark.range(0)).agg(
            lit(name).alias("table_name"),
            lit(exists).alias("written"),
            count("*").alias("row_count"),
        )

    return union_all(map(audit_layer, names or lake.layers))
