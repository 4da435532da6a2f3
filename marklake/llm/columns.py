"""Column expressions shared by the operators. None of them requires a Python worker."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    explode,
    get,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns, replacing existing columns with the same names.

    The struct is passed through a generator as an optimisation barrier. Otherwise, Catalyst would
    inline the whole expression into each downstream filter and re-evaluate it.
    """
    temp_name = unique_column_name(df, "fields")
    staged = df.withColumn(temp_name, explode(array(struct_col)))
    field_names = staged.schema[temp_name].dataType.names
    return staged.withColumns(
        {field: col(temp_name)[field] for field in field_names}
    ).drop(temp_name)


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``key`` to the first column of ``lookup`` and add ``build_columns(match)``.

    ``lookup`` must have at most one row per key. ``match`` is that row, or null, packed in a struct
    to avoid column name collisions. Skewed keys are split as in ``operators.keyed.join_unique``.
    """
    temp_name = unique_column_name(df, "match")
    packed = lookup.select(struct(*lookup.columns).alias(temp_name))
    joined = df.join(packed, key.eqNullSafe(col(temp_name)[lookup.columns[0]]), "left")
    return joined.withColumns(build_columns(col(temp_name))).drop(temp_name)


def build_struct(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even inside higher-order functions."""
    return transform(array(value), body)[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def positions(count: Column) -> Column:
    """Return the array [1, 2, ..., ``count``], or an empty array if ``count`` is less than 1."""
    return when(count > 0, sequence(lit(1), count)).otherwise(
        array().cast("array<int>")
    )


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("bigint"), lambda total, value: total + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (e.g. running sum) in O(n log n) by doubling the stride."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level - 1).cast("int")
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    def scan(initial: Column) -> Column:
        n_levels = ceil(log2(size(initial) + 1)).cast("int")
        return aggregate(positions(n_levels), initial, scan_step)

    return let(values, scan)
