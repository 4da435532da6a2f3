"""Readers for input tables: a directory with one ``NAME.parquet`` per ``INPUT_SCHEMAS`` entry."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from marklake.schemas import INPUT_SCHEMAS

# Repartitioning is worth the shuffle only if it increases parallelism by at least this factor.
_MIN_PARALLELISM_GAIN = 4


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from a directory of input tables or stores."""
    return read_with_schema(spark, f"{folder}/{name}.parquet", name)


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with the schema of input table ``name``, rather than inferring one."""
    # Only the score store has this column; in other files it reads as null.
    extra_ddl = ", is_superseded boolean" if name == "scores" else ""
    return spark.read.schema(INPUT_SCHEMAS[name] + extra_ddl).parquet(path)


def repartition_small_scan(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan by a unique ``key`` before expensive per-row work.

    Spark assigns a few megabytes of Parquet to a single task, even if they hold many thousands of
    rows to hash or parse. A scan that already has enough partitions is returned unchanged.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        scan_df.rdd.getNumPartitions() * _MIN_PARALLELISM_GAIN <= parallelism
    )
    return scan_df.repartition(key) if needs_repartition else scan_df


def read_input_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of input table ``name`` from ``input_dir``, recursively."""
    reader = stream_reader(spark, INPUT_SCHEMAS[name], files_per_batch)
    return reader.option("recursiveFileLookup", True).parquet(input_dir)


def stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Build a file stream reader; without a limit, each micro-batch reads all new files.

    ``maxFileAge`` is raised because by default Spark ignores files that are a week older than the
    newest one it has seen.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as a log entry or model weights.

    Fields must be in ``schema`` order. The rows are transferred with Arrow, so reading them does
    not start a Python worker.
    """
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)), schema).coalesce(1)
