"""Predicates shared by validation, the record stores and the constraint audit."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, length, when


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return condition.eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a ``when`` chain from ``(condition, value)`` pairs."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first)).otherwise(
        default
    )


def is_not_deleted() -> Column:
    """Check that a row is not soft-deleted. A null ``is_deleted`` gives null, excluding the row."""
    return ~col("is_deleted")


def in_range(col_name: str, max_value: float) -> Column:
    """Check that a column is between zero and ``max_value``; false for NaN and null for null."""
    return col(col_name).between(0, max_value)


def too_long(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any column exceeds its character limit; nulls never do."""
    return is_true(
        any_of(length(col_name) > limit for col_name, limit in max_lengths.items())
    )


def failed_rule_messages(rules: Mapping[str, Column]) -> Column:
    """Return an array of messages for the rules that evaluate to false or null, in rule order."""
    messages = [when(rule, None).otherwise(message) for message, rule in rules.items()]
    return array_compact(array(*messages))
