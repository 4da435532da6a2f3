"""Aggregates whose rounded results do not depend on how the rows are partitioned.

The last bit of a floating-point sum depends on summation order, which is enough to change a
rounded mean. These aggregates sum integers and decimals instead.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    covar_samp,
    floor,
    lit,
    rint,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from marklake.functions.rounding import round_decimal, round_ratio


def to_thousandths(value: Column) -> Column:
    """Scale a number with at most three decimals to an exact integer count of thousandths."""
    return rint(value * 1000).cast("bigint")


def exact_mean(value: Column) -> Column:
    """Return the double nearest to the exact mean of numbers with at most three decimals."""
    return try_divide(F.sum(to_thousandths(value)), F.count(value) * 1000)


def mean_of_rounded(value: Column, places: int = 2) -> Column:
    """Return the exact mean of numbers with up to three decimals, rounding ties away from zero."""
    return round_ratio(F.sum(to_thousandths(value)), F.count(value) * 1000, places)


def mean_of_marks(value: Column, places: int = 2) -> Column:
    """Return the exact mean of raw marks, rounding ties away from zero.

    Only the rare marks with more than three decimals incur the cost of a decimal cast.
    """
    is_low_precision = to_thousandths(value) / 1000 == value
    low_precision_sum = F.sum(
        when(is_low_precision, to_thousandths(value)).otherwise(0)
    ) * Decimal("0.001")
    high_precision_sum = F.sum(when(~is_low_precision, value.cast("decimal(23, 18)")))
    total = low_precision_sum.cast("decimal(33, 18)") + coalesce(
        high_precision_sum, lit(0)
    )
    return round_ratio(total, F.count(value), places)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part / total * 100`` as an unrounded double, or null if ``total`` is zero."""
    return try_divide(part, total) * 100


def percentage_where(condition: Column) -> Column:
    """Return the unrounded percentage of a group's rows that satisfy ``condition``."""
    return percentage(count_if(condition), F.count("*"))


def exact_percentage(part: Column, total: Column, places: int = 2) -> Column:
    """Return the exact percentage from two counts, rounded half up."""
    return round_ratio(part * 100, total, places)


def grade_stddev(grade: Column) -> Column:
    """Return the sample standard deviation of two-decimal grades, rounded to two places.

    The result is null for a single row.
    """
    hundredths = rint(grade * 100).cast("bigint")
    count = F.count(grade)
    total = F.sum(hundredths).cast("decimal(18, 0)")
    sum_of_squares = F.sum(hundredths * hundredths).cast("decimal(19, 0)")
    numerator = (sum_of_squares * count - total * total).cast("double")
    variance = try_divide(numerator, count * (count - 1.0))
    return floor(sqrt(variance) + 0.5) / 100


def correlation(x: Column, y: Column, places: int = 3) -> Column:
    """Return the Pearson correlation; null if either column is constant, where ``corr`` fails."""
    coefficient = try_divide(covar_samp(x, y), stddev_samp(x) * stddev_samp(y))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, round_decimal(coefficient, places))
