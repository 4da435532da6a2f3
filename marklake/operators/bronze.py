"""Bronze layer: the full version history of each student's semester marks, as received.

Rows with the same ``loaded_at`` form one *load*. A *version* is identified by its content hash and
belongs to the first load that contained it. This makes replaying an old file idempotent, but marks
cannot be reverted: in the sequence A, B, A the second A is treated as a duplicate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    lower,
    unhex,
    when,
)

from marklake.functions.clock import format_compact_timestamp
from marklake.functions.text import fingerprint, format_double
from marklake.operators.keyed import first_per_key, union_all
from marklake.operators.large_groups import split_large_groups
from marklake.operators.ordering import top_rows
from marklake.operators.validation import validation_summary
from marklake.schemas import SHEET_TYPES

RECORD_KEY = ("student_id", "semester")
VERSION_KEY = (*RECORD_KEY, "record_hash")

# The same keys in storage order, so each range-partitioned task writes to few directories.
RECORD_ORDER = ("semester", "student_id")
VERSION_ORDER = (*RECORD_ORDER, "record_hash")


def with_version_hashes(valid_df: DataFrame) -> DataFrame:
    """Add the business key hash and content hash to valid rows."""
    content_cols = [
        format_double(col(name)) if dtype == "double" else name
        for name, dtype in SHEET_TYPES.items()
    ]
    return valid_df.withColumnRenamed("loaded_at", "bronze_loaded_at").withColumns(
        {
            "business_key": fingerprint(RECORD_KEY),
            "record_hash": fingerprint([*content_cols, "semester"]),
        }
    )


def packed(df: DataFrame) -> DataFrame:
    """Drop the business key and unhex the record hash, as hex compresses poorly in a shuffle."""
    return df.drop("business_key").withColumn("record_hash", unhex("record_hash"))


def unpack_hashes(df: DataFrame) -> DataFrame:
    """Restore both hashes of ``packed`` rows as hex strings."""
    return df.withColumns(
        {
            "business_key": fingerprint(RECORD_KEY),
            "record_hash": lower(F.hex("record_hash")),
        }
    )


def select_new_versions(
    versions: DataFrame,
    existing: DataFrame | None = None,
    partial_loads: bool = False,
    clustered: bool = False,
) -> DataFrame:
    """Select the rows to append to ``existing``, handling any number of loads in one shuffle.

    A row is kept if its load is the first with its version; duplicates within that load are kept.
    With ``partial_loads``, the input may continue a partly stored load, so rows are deduplicated
    only against other loads; the caller must then ensure that no row is submitted twice.
    With ``clustered``, the same shuffle also clusters the rows by semester for writing.
    """
    loaded_at = col("bronze_loaded_at")
    stored_load = col("stored_load")
    existing = versions.limit(0) if existing is None else existing
    sources = [
        packed(versions),
        packed(existing).select(*VERSION_KEY, loaded_at.alias("stored_at")),
    ]
    load_aggregates = {
        "first_load": F.min(loaded_at),
        "stored_load": F.min("stored_at"),
    }
    groups = split_large_groups(union_all(sources), VERSION_KEY, sources)
    if clustered:
        groups = groups.in_ranges(VERSION_ORDER)
    candidates = union_all(groups.with_aggregates(VERSION_KEY, load_aggregates).parts)

    load_to_keep = when(stored_load.isNull(), col("first_load"))
    if partial_loads:
        load_to_keep = load_to_keep.otherwise(stored_load)
    return _with_load_metadata(
        unpack_hashes(candidates.filter(loaded_at == load_to_keep)).select(
            *versions.columns
        )
    )


def earlier_versions(versions: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return one row per version that is new or was loaded earlier than its copy in ``existing``.

    Input may arrive out of order. The single shuffle leaves the rows clustered by semester.
    """
    sources = [packed(versions).withColumn("is_offered", lit(True))]
    if existing is not None:
        sources.append(packed(existing).select(*VERSION_KEY, "bronze_loaded_at"))
    groups = split_large_groups(union_all(sources), VERSION_ORDER, sources).in_ranges(
        VERSION_ORDER
    )
    # Existing rows have a null is_offered flag, so they sort first within a load.
    earliest = union_all(
        first_per_key(part, VERSION_KEY, "bronze_loaded_at", "is_offered")
        for part in groups.parts
    )
    return _with_load_metadata(
        unpack_hashes(earliest.filter("is_offered")).select(*versions.columns)
    )


def _with_load_metadata(versions: DataFrame) -> DataFrame:
    loaded_at = col("bronze_loaded_at")
    return versions.withColumns(
        {
            "bronze_loaded_date": loaded_at.cast("date"),
            "bronze_batch_id": format_compact_timestamp(loaded_at),
        }
    )


def deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Keep one row per version from its first load, removing duplicates within a load."""
    return first_per_key(versions, VERSION_KEY, "bronze_loaded_at")


def load_history(bronze: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest loads that added rows, ranked by ``recency`` starting at 1."""
    loads = bronze.groupBy("bronze_batch_id").agg(
        F.max("bronze_loaded_at").alias("loaded_at"), count("*").alias("rows_added")
    )
    return top_rows(loads, [desc("loaded_at")], limit, "recency")


def rows_per_semester(bronze: DataFrame) -> DataFrame:
    """Count each semester's bronze rows, removed duplicates and silver rows (one per student)."""
    row_count = count("*")
    student_count = count_distinct("student_id")
    return bronze.groupBy("semester").agg(
        row_count.alias("bronze_rows"),
        (row_count - student_count).alias("duplicates_removed"),
        student_count.alias("silver_rows"),
    )


def dedup_summary(sheets: DataFrame, bronze: DataFrame) -> DataFrame:
    """Reconcile each semester's row counts across ingestion, validation, bronze and silver."""
    return (
        validation_summary(sheets, ["semester"])
        .join(rows_per_semester(bronze), "semester", "left")
        .fillna(0)
        .select(
            "semester",
            col("total_rows").alias("received_rows"),
            "valid_rows",
            (col("valid_rows") - col("bronze_rows")).alias("resent_rows"),
            "bronze_rows",
            "duplicates_removed",
            "silver_rows",
        )
    )
