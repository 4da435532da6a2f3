"""Skew-tolerant joins and merges by key."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    collect_set,
    count,
    isnull,
    lit,
    struct,
)

from marklake.functions.clock import utc_timestamp_literal
from marklake.functions.conditions import all_of
from marklake.sources.scratch import checkpoint

# Maximum row count for broadcasting a narrow table (a few key and numeric columns).
BROADCAST_ROWS = 100_000

# Approximate limit on the distinct values of a key column that are inlined in an IN filter.
_LISTED_VALUES = 200


def join_unique(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``table`` with at most one row per key.

    The join is null-safe. Adaptive query execution splits a skewed key only if both sides are
    shuffled for the join itself, which is not the case for a side just grouped by the same keys. A
    null-safe comparison hashes differently from a grouping, so skew handling always applies here.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return rows.join(table.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table with few rows; otherwise the join shuffles as usual."""
    return broadcast(table) if row_count <= BROADCAST_ROWS else table


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the first row for each key, sorted by ``order_by``.

    Spark also applies this limit before the shuffle, so each map task emits at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of ``rows``, checkpointed for use with ``filter_by_keys``.

    A small key set, as from a small batch, is broadcast to avoid shuffling the table it filters.
    """
    unique_keys = checkpoint(rows.select(*keys).distinct())
    return broadcast_if_small(unique_keys, unique_keys.count())


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys``, the output of ``distinct_keys``."""
    return join_unique(rows, keys, keys.columns, "semi")


class BatchKeys:
    """The distinct keys of a batch, used to look up the matching stored rows.

    A low-cardinality key column, such as the semester or the ids of a small batch, also becomes a
    pushdown filter that lets the scan skip partitions, row groups and pages.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        keys = checkpoint(rows.select(*columns).distinct())
        key_count, *cardinalities = keys.agg(
            count("*"), *map(approx_count_distinct, columns)
        ).first()
        self.keys = broadcast_if_small(keys, key_count)
        self.are_few = key_count <= BROADCAST_ROWS
        # Wrap values in a struct so that collect_set preserves nulls.
        filter_columns = [
            name
            for name, cardinality in zip(columns, cardinalities)
            if cardinality <= _LISTED_VALUES
        ]
        value_sets = (
            keys.agg(*(collect_set(struct(name)) for name in filter_columns)).first()
            if filter_columns
            else ()
        )
        self._filters = [
            _isin_null_safe(name, values)
            for name, values in zip(filter_columns, value_sets)
        ]

    def narrow(self, stored: DataFrame) -> DataFrame:
        """Apply the pushdown filters to skip stored rows that cannot match a batch key."""
        return stored.filter(all_of(self._filters)) if self._filters else stored

    def around(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows matching a batch key, plus any that need a shuffle to exclude."""
        return self.within(stored) if self.are_few else self.narrow(stored)

    def within(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows that match a batch key (semi join)."""
        return filter_by_keys(self.narrow(stored), self.keys)

    def outside(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows that match no batch key (anti join)."""
        return join_unique(stored, self.keys, self.keys.columns, "anti")

    def may_match(self) -> Column:
        """Return the predicate used by ``narrow``, for a scan shared by several key sets."""
        return all_of([lit(True), *self._filters])

    def flagged(self, stored: DataFrame, name: str) -> DataFrame:
        """Add column ``name``: true for stored rows that match a batch key, null otherwise."""
        return join_unique(
            stored, self.keys.withColumn(name, lit(True)), self.keys.columns
        )


def _isin_null_safe(name: str, rows: Sequence[Row]) -> Column:
    values = [
        utc_timestamp_literal(value) if isinstance(value, datetime) else value
        for (value,) in rows
    ]
    in_predicate = col(name).isin([value for value in values if value is not None])
    return (
        in_predicate | isnull(name)
        if any(value is None for value in values)
        else in_predicate
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
