"""Skew-tolerant window functions over ordered groups of any size.

Ordinary groups use a regular window. A large group is range-partitioned into consecutive slices,
each with its own window, and only one summary row per slice is exchanged between them::

    log = ordered_groups(requests_df, ["student_id"], ["request_id"])
    log = log.scan(turn=rows_before(), earlier_email=last_before(F.col("email")))
    log.rows.show()
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    when,
)

from marklake.operators.keyed import broadcast_if_small, join_unique
from marklake.operators.large_groups import get_shuffle_partitions, split_large_groups
from marklake.operators.ordering import Order, sort_into_partitions
from marklake.sources.scratch import checkpoint


@dataclass(frozen=True)
class Scan:
    """A window function over ``value`` that can be computed from per-slice partial results.

    ``over`` runs on the rows of each slice. ``summarise`` aggregates each slice to one value, and
    ``over`` runs again on those values. ``merge`` combines the results within and across slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null value in the group's preceding rows."""

    def over(values: Column, window: WindowSpec) -> Column:
        return last(values, ignorenulls=True).over(_preceding_rows_window(window))

    def get_last_non_null(values: Column) -> Column:
        return max_by(values, when(values.isNotNull(), col("_row")))

    return Scan(value, over, get_last_non_null, coalesce)


def min_before(value: Column) -> Scan:
    """Build a scan for the minimum non-null value in the group's preceding rows."""
    return Scan(
        value,
        lambda values, window: F.min(values).over(_preceding_rows_window(window)),
        F.min,
        least,
    )


def next_value(value: Column) -> Scan:
    """Build a scan for the next row's value, or null on the last row. Values must be non-null."""
    return Scan(
        value,
        over=lambda values, window: lead(values).over(window),
        summarise=lambda values: min_by(values, "_row"),
        merge=coalesce,
    )


def sum_before(value: Column) -> Scan:
    """Build a scan that sums a non-null integer over the group's preceding rows."""

    def over(values: Column, window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(values).over(running_window) - values

    return Scan(value, over, F.sum, operator.add)


def rows_before() -> Scan:
    """Build a scan that counts the group's preceding rows."""
    return sum_before(lit(1))


def group_sum(value: Column) -> Scan:
    """Build a scan that sums ``value`` over the entire group."""

    def over(values: Column, window: WindowSpec) -> Column:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(values).over(full_window)

    return Scan(value, over, F.sum, merge=lambda slice_total, group_total: group_total)


def group_size() -> Scan:
    """Build a scan that counts all rows in the group."""
    return group_sum(lit(1))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered rows, split into ``ordinary`` groups and range-partitioned ``sliced`` large ones."""

    keys: Sequence[str]
    order: Order
    ordinary: DataFrame
    sliced: DataFrame | None
    most_slices: int

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop("_slice", "_row"))

    def with_columns(self, **columns: Column) -> Self:
        """Add or replace columns that depend only on the current row."""
        sliced_df = None if self.sliced is None else self.sliced.withColumns(columns)
        return replace(
            self, ordinary=self.ordinary.withColumns(columns), sliced=sliced_df
        )

    def scan(self, **scans: Scan) -> Self:
        """Add or replace one column per scan. Successive scans of ordinary groups share a sort."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        columns = {name: scan.over(scan.value, window) for name, scan in scans.items()}
        sliced_df = None if self.sliced is None else self._scan_slices(scans)
        return replace(
            self, ordinary=self.ordinary.withColumns(columns), sliced=sliced_df
        )

    def _scan_slices(self, scans: Mapping[str, Scan]) -> DataFrame:
        slice_keys = [*self.keys, "_slice"]
        slice_window = Window.partitionBy(*slice_keys).orderBy("_row")
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")
        summaries, carry_exprs, merged_exprs = [], {}, {}
        for name, scan in scans.items():
            carry_col = f"_carry_{name}"
            summaries.append(scan.summarise(scan.value).alias(carry_col))
            carry_exprs[carry_col] = scan.over(col(carry_col), summary_window)
            merged_exprs[name] = scan.merge(
                scan.over(scan.value, slice_window), col(carry_col)
            )
        carry_df = checkpoint(
            self.sliced.groupBy(*slice_keys).agg(*summaries).withColumns(carry_exprs)
        )
        joined_df = join_unique(
            self.sliced, broadcast_if_small(carry_df, self.most_slices), slice_keys
        )
        return joined_df.withColumns(merged_exprs).drop(*carry_exprs)


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    sources: Sequence[DataFrame] = (),
) -> OrderedGroups:
    """Group ``df`` for ``scan``. See ``split_large_groups`` for ``sources``.

    Rows that tie on ``order_by`` share a slice, so the last sort column should be unique.
    """
    ordinary_df, large_df, num_large_groups = split_large_groups(df, keys, sources)
    sliced_df = (
        None if large_df is None else sort_into_partitions(large_df, [*keys, *order_by])
    )
    # A new slice starts only at a group or partition boundary.
    max_slices = num_large_groups + get_shuffle_partitions(df.sparkSession)
    return OrderedGroups(keys, order_by, ordinary_df, sliced_df, max_slices)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values.

    The built-in ``median`` would collect all of a group's values in one task.
    """
    counts_df = checkpoint(
        df.dropna(subset=value_col).groupBy(*keys, value_col).count()
    )
    count = col("count")
    preceding = col("before")
    size = col("size")
    groups = ordered_groups(counts_df, keys, [value_col]).scan(
        before=sum_before(count), size=group_sum(count)
    )
    # Keep the one or two values with at most half of the group below them and at most half above.
    middle_df = groups.rows.filter(
        (2 * preceding <= size) & (2 * (preceding + count) >= size)
    )
    return middle_df.groupBy(*keys).agg(avg(value_col).cast("double").alias(output_col))
