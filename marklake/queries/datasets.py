"""Dataset readers and store helpers shared by the built-in query modules."""

from pyspark.sql import DataFrame, SparkSession

from marklake.operators.silver import silver_from_sheets
from marklake.operators.subjects import grade_sittings
from marklake.plans.stores import Store, Stores
from marklake.sources.inputs import read_input, repartition_small_scan
from marklake.sources.scratch import new_workspace_path


def read_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Read all submissions, repartitioning small inputs to parallelize hashing."""
    return repartition_small_scan(
        read_input(spark, tables, "submissions"), "submission_id"
    )


def read_semester_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return the current graded record for each student and semester."""
    return silver_from_sheets(read_submissions(spark, tables))


def read_archived_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Read all archived CSV lines, repartitioning small inputs to parallelize parsing."""
    return repartition_small_scan(read_input(spark, tables, "csv_lines"), "line_id")


def read_graded_sittings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the valid exam sittings with their grades."""
    return grade_sittings(read_input(spark, tables, "subject_scores"))


def open_store(spark: SparkSession, tables: str, name: str) -> Store:
    """Open a store in a new workspace, initialized from the input table ``name``."""
    return Store(
        spark, new_workspace_path(spark), name, read_input(spark, tables, name)
    )


def open_stores(spark: SparkSession, tables: str) -> Stores:
    """Open all three stores in a new workspace, each initialized from its input table."""
    initial = {name: read_input(spark, tables, name) for name in Stores._fields}
    return Stores.at(spark, new_workspace_path(spark), **initial)
