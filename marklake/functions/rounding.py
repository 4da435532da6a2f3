"""Rounding rules for published figures.

Two rules are in use and they disagree near a tie, which can move a student across a grade
boundary: 2.675 rounds to 2.68 with ``round_decimal`` and 2.67 with ``round_binary``. Both use plain
double arithmetic, whereas Spark's ``round`` converts every value to a string and a decimal. They
are exact for values below 10**11 at up to three decimal places.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, floor, rint, shiftright, signum, when

# Each power of ten as a sum of powers of two. Multiplying a double by a power of two is exact.
_BINARY_TERMS = {1: (8, 2), 2: (128, -32, 4), 3: (1024, -16, -8)}


def round_decimal(value: Column, places: int) -> Column:
    """Round the decimal representation, with ties away from zero, like Spark's ``round``.

    A double's decimal representation is at or above a midpoint if and only if the value is at least
    the double nearest to that midpoint.
    """
    scale = 10**places
    magnitude = F.abs(value)
    scaled_floor = floor(magnitude * scale)
    rounds_up = magnitude >= (scaled_floor + 0.5) / scale
    return _normalise_negative_zero(
        signum(value) * (scaled_floor + rounds_up.cast("int")) / scale
    )


def round_binary(value: Column, places: int) -> Column:
    """Round the exact binary value, with ties to even, like Python's ``round``.

    Scaling by a power of ten is itself inexact and could produce a false tie. Subtracting the
    midpoint first and then adding the scaled terms preserves the exact sign of the distance to it.
    """
    scale = 10**places
    midpoint = floor(value * scale) + 0.5
    distance = sum((value * term for term in _BINARY_TERMS[places]), start=-midpoint)
    return _normalise_negative_zero(rint(midpoint + signum(distance) / 4) / scale)


def round_sum(value: Column, places: int) -> Column:
    """Round a sum or difference whose operands have at most ``places`` decimal places.

    Such a value is never near a tie, so both rules agree with this shorter expression.
    """
    scale = 10**places
    return _normalise_negative_zero(rint(value * scale) / scale)


def round_ratio(numerator: Column, count: Column, places: int) -> Column:
    """Divide an integer or decimal by a count and round exactly, with ties away from zero.

    The result is null if the count is zero.
    """
    scale = 10**places
    scaled = F.abs(numerator) * Decimal(2 * scale)
    half_steps = call_function("div", scaled, when(count > 0, count))
    return _normalise_negative_zero(
        signum(numerator) * shiftright(half_steps + 1, 1) / scale
    )


def _normalise_negative_zero(value: Column) -> Column:
    return value + 0.0
