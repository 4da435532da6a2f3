"""Silver layer: one cleaned and graded record per student and semester."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from marklake.functions.conditions import is_true
from marklake.operators.bronze import (
    RECORD_KEY,
    RECORD_ORDER,
    with_version_hashes,
    deduplicate_versions,
    packed,
    unpack_hashes,
)
from marklake.operators.grading import with_ten_point_grades
from marklake.operators.keyed import first_per_key, union_all
from marklake.operators.large_groups import split_large_groups
from marklake.operators.running import (
    last_before,
    next_value,
    ordered_groups,
    rows_before,
)
from marklake.operators.validation import normalise_text, valid_rows
from marklake.schemas import SHEET_COLUMNS
from marklake.sources.scratch import checkpoint

_RETAINED_BRONZE_COLUMNS = (
    "semester",
    *SHEET_COLUMNS,
    "business_key",
    "record_hash",
    "bronze_loaded_at",
)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version for each student and semester.

    The record hash breaks ties within a load, so the result is deterministic.
    """
    return first_per_key(
        versions, RECORD_KEY, desc("bronze_loaded_at"), desc("record_hash")
    )


def latest_versions_by_range(bronze: DataFrame) -> DataFrame:
    """Compute ``latest_versions`` with a compact range shuffle that preserves file clustering."""
    groups = split_large_groups(packed(bronze), RECORD_ORDER).in_ranges(RECORD_ORDER)
    return unpack_hashes(union_all(map(latest_versions, groups.parts))).select(
        *bronze.columns
    )


def changed_versions(
    bronze: DataFrame, keys: DataFrame, silver: DataFrame | None
) -> DataFrame:
    """Return the latest version for each of ``keys``, unless it is already in ``silver``.

    ``bronze`` must contain all versions of these records. The three inputs share a single shuffle.
    """
    version = struct("record_hash", "bronze_loaded_at")
    existing = packed(bronze.limit(0) if silver is None else silver)
    sources = [
        packed(bronze),
        keys.withColumn("is_key", lit(True)),
        existing.select(*RECORD_KEY, version.alias("stored")),
    ]
    aggregates = {"is_touched": F.max("is_key"), "stored_version": F.max("stored")}
    # The keys and silver have one row per record, so only bronze can cause skew.
    groups = split_large_groups(union_all(sources), RECORD_ORDER, [bronze])
    groups = groups.in_order(RECORD_KEY, ["record_hash", "bronze_loaded_at"])
    latest = union_all(
        latest_versions(
            deduplicate_versions(part.filter("is_touched").dropna(subset="record_hash"))
        )
        for part in groups.with_aggregates(RECORD_KEY, aggregates).parts
    )
    changed = latest.filter(~version.eqNullSafe(col("stored_version")))
    return unpack_hashes(changed).select(*bronze.columns)


def to_silver_records(versions: DataFrame) -> DataFrame:
    """Normalise and grade versions, dropping all metadata except the key, hash and load time."""
    return with_ten_point_grades(
        normalise_text(versions.select(*_RETAINED_BRONZE_COLUMNS))
    )


def build_silver(bronze: DataFrame) -> DataFrame:
    """Build one silver record per student and semester from the latest bronze version."""
    return to_silver_records(latest_versions(bronze))


def silver_from_sheets(sheets: DataFrame) -> DataFrame:
    """Build silver records directly from ``sheets``, without writing any layer."""
    return build_silver(deduplicate_versions(with_version_hashes(valid_rows(sheets))))


def silver_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each record in ``after`` as inserted, updated or unchanged, with its previous grade."""
    compared_columns = ("record_hash", "grade_10", "letter_grade")
    previous_columns = [
        col(name).alias(f"previous_{name}") for name in compared_columns
    ]
    previous_hash = col("previous_record_hash")
    change_type = (
        when(previous_hash.isNull(), "inserted")
        .when(previous_hash != col("record_hash"), "updated")
        .otherwise("unchanged")
    )
    changes = (
        packed(after.select(*RECORD_KEY, *compared_columns))
        .join(
            packed(before).select(*RECORD_KEY, *previous_columns),
            list(RECORD_KEY),
            "left",
        )
        .withColumn("change", change_type)
        .drop("previous_record_hash")
    )
    return unpack_hashes(changes).select(*changes.columns)


def version_history(bronze: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each record, with a validity interval per version."""
    letter_grade = col("letter_grade")
    effective_versions = first_per_key(
        bronze, [*RECORD_KEY, "bronze_loaded_at"], desc("record_hash")
    )
    graded = (
        with_ten_point_grades(effective_versions)
        .withColumnRenamed("bronze_loaded_at", "valid_from")
        .select(*RECORD_KEY, "record_hash", "valid_from", "grade_10", letter_grade)
    )
    history = ordered_groups(checkpoint(graded), RECORD_KEY, ["valid_from"]).scan(
        earlier_versions=rows_before(),
        previous_letter=last_before(letter_grade),
        valid_to=next_value(col("valid_from")),
    )
    return history.rows.select(
        *RECORD_KEY,
        (col("earlier_versions") + 1).alias("version_no"),
        "record_hash",
        "valid_from",
        "valid_to",
        "grade_10",
        letter_grade,
        is_true(letter_grade != col("previous_letter")).alias("letter_changed"),
    )
