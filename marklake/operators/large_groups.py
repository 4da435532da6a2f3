"""Detect skewed groups that are too large for one task, so they can be processed separately.

A window is the cheapest way to compute group-level values for each row, but it sends the whole
group to one task. That is fine for a student, but not for a placeholder id with a third of all
rows. Both paths process every row and give the same result; the choice only affects performance.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_first, col, count, desc, xxhash64

from marklake.operators.keyed import broadcast_if_small, join_unique, union_all

# Approximate row count below which a group is never worth splitting.
LARGE_GROUP_SETTING = "spark.marklake.largeGroupRows"
LARGE_GROUP_ROWS = 50_000

# Expected number of sampled keys for a group at the threshold. The probability of missing a group
# of twice that size is below one in 10**14.
_SAMPLED_KEYS_AT_THRESHOLD = 100


class GroupSplit(NamedTuple):
    """Rows split into ordinary groups and large groups (if any), plus the large group count."""

    ordinary: DataFrame
    large: DataFrame | None
    large_groups: int

    @property
    def parts(self) -> list[DataFrame]:
        """The ordinary DataFrame, followed by the large one if present."""
        return [self.ordinary] if self.large is None else [self.ordinary, self.large]

    def in_ranges(self, keys: Sequence[str]) -> Self:
        """Range-partition the ordinary groups; windows within them reuse this shuffle."""
        return self._replace(ordinary=self.ordinary.repartitionByRange(*keys))

    def in_order(self, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Hash-partition and sort the ordinary groups; compatible windows also reuse the sort.

        Unlike ``in_ranges``, this needs no extra pass over the data to find partition boundaries.
        """
        partitioned_df = self.ordinary.repartition(*keys)
        return self._replace(
            ordinary=partitioned_df.sortWithinPartitions(*keys, *order_by)
        )

    def with_aggregates(
        self, keys: Sequence[str], aggregates: Mapping[str, Column]
    ) -> Self:
        """Add aggregates like ``with_group_aggregates``, without unioning the two parts."""
        window = Window.partitionBy(*keys)
        agg_items = aggregates.items()
        ordinary_df = self.ordinary.withColumns(
            {name: agg.over(window) for name, agg in agg_items}
        )
        if self.large is None:
            return self._replace(ordinary=ordinary_df)
        agg_df = self.large.groupBy(*keys).agg(
            *(agg.alias(name) for name, agg in agg_items)
        )
        large_df = join_unique(
            self.large, broadcast_if_small(agg_df, self.large_groups), keys
        )
        return self._replace(ordinary=ordinary_df, large=large_df)


def get_large_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group may be treated as large."""
    return int(spark.conf.get(LARGE_GROUP_SETTING, str(LARGE_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def split_large_groups(
    df: DataFrame, keys: Sequence[str], sources: Sequence[DataFrame] = ()
) -> GroupSplit:
    """Split ``df`` into the rows of ordinary groups and the rows of large groups.

    This triggers a Spark job that samples the keys. If ``df`` is expensive to compute, pass the
    upstream DataFrames that its keys come from as ``sources`` to sample those instead.

    A group is large if it exceeds both the threshold and half the average partition size. There
    are therefore at most two per shuffle partition, and their hashes are collected to the driver.
    """
    spark = df.sparkSession
    threshold = get_large_group_threshold(spark)
    fraction = min(1.0, _SAMPLED_KEYS_AT_THRESHOLD / threshold)
    max_groups = 2 * get_shuffle_partitions(spark)
    key_hash = xxhash64(*keys)
    # The rollup adds a grand total row, which sorts first.
    sizes = (
        union_all(
            source.select(*keys).sample(fraction, seed=0) for source in sources or [df]
        )
        .select(key_hash.alias("group"))
        .rollup("group")
        .agg(count("*").alias("size"))
        .filter(col("size") > threshold * fraction)
        .orderBy(desc("size"), asc_nulls_first("group"))
        .take(max_groups + 1)
    )
    large_hashes = [
        row.group for row in sizes[1:] if row.size * max_groups > sizes[0].size
    ]
    if not large_hashes:
        return GroupSplit(df, None, 0)
    is_large = key_hash.isin(large_hashes)
    return GroupSplit(df.filter(~is_large), df.filter(is_large), len(large_hashes))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    sources: Sequence[DataFrame] = (),
) -> DataFrame:
    """Add group-level aggregates, such as ``F.min("x")``, to every row.

    Ordinary groups use a window, which needs one shuffle. Large ones are aggregated and joined back.
    """
    groups = split_large_groups(df, keys, sources)
    return union_all(groups.with_aggregates(keys, aggregates).parts)
