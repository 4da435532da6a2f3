"""Top-N, row numbering and ranking without sorting a whole table or semester in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from marklake.operators.keyed import broadcast_if_small, join_unique
from marklake.sources.scratch import checkpoint

Order = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: Order, limit: int, output_col: str) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, numbered from 1 in a leading ``output_col``.

    Each task keeps only its local top rows, so the window processes at most ``limit`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).select(row_number.alias(output_col), "*")


def sort_into_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort the rows, adding the columns from ``with_partition_positions``.

    Spark resamples the range boundaries in each job, so a checkpoint keeps them stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(with_partition_positions(sorted_df))


def with_partition_positions(df: DataFrame) -> DataFrame:
    """Add the partition id as ``_slice`` and a row id, consecutive per partition, as ``_row``."""
    return df.withColumns(
        {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    )


def number_partitioned_rows(
    partitioned_df: DataFrame, output_col: str
) -> tuple[DataFrame, int]:
    """Number rows from 1 across all partitions and return them with the total row count.

    Only one summary row per partition is collected. The sizes of the preceding partitions give the
    offset from local to global position. The partitioning must be stable, as after a checkpoint.
    """
    stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.min("_row"), count("*")).collect()
    )
    offsets = [0] * (stats[-1]["_slice"] + 1 if stats else 1)
    row_count = 0
    for partition_id, first_row_id, size in stats:
        offsets[partition_id] = row_count + 1 - first_row_id
        row_count += size
    row_number = col("_row") + lit(offsets)[col("_slice")]
    return (
        partitioned_df.withColumn(output_col, row_number).drop("_slice", "_row"),
        row_count,
    )


def number_rows(
    df: DataFrame, order_by: Order, output_col: str
) -> tuple[DataFrame, int]:
    """Number all rows from 1 by ``order_by`` and return them with the total row count."""
    return number_partitioned_rows(sort_into_partitions(df, order_by), output_col)


def rank_by_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank rows within ``keys`` by a low-cardinality ``value_col``, such as a rounded grade.

    The highest value ranks first; ties share a rank and leave a gap. The window runs over one
    count per value, so the input rows are neither sorted nor shuffled, but they are read twice.
    """
    counts_df = df.groupBy(*keys, value_col).count()
    running_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(desc(value_col))
    )
    ranks_df = checkpoint(
        counts_df.withColumn(output_col, running_count - col("count") + 1).drop("count")
    )
    return join_unique(
        df, broadcast_if_small(ranks_df, ranks_df.count()), [*keys, value_col]
    )
