"""String cleaning, hashing, parsing and formatting."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    btrim,
    call_function,
    concat_ws,
    initcap,
    lit,
    map_entries,
    md5,
    regexp_extract,
    transform,
    trim,
    when,
)

# All Unicode whitespace characters; the highest is U+3000.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Accepted numeric formats. A plain cast would also accept "1d", "0x1p3" and "Infinity".
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN"

# A number format with at least one decimal place, and enough places for the smallest double.
_FULL_PRECISION_FORMAT = "0.0" + "#" * 339


def title_case(text: Column) -> Column:
    """Convert each space-separated word to title case and trim surrounding spaces."""
    return trim(initcap(text))


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def fingerprint(values: Iterable[Column | str]) -> Column:
    """Return the MD5 hex digest of the non-null values joined by ``|``."""
    return md5(concat_ws("|", *values))


def parse_number(text: Column, number_type: str, padded: bool = False) -> Column:
    """Parse a string as an ``int``, ``bigint`` or ``double``, returning null if it is invalid.

    ``007`` is a valid integer and ``4.0`` is not. ``padded`` allows surrounding whitespace.
    """
    pattern = _DECIMAL_PATTERN if number_type == "double" else _INTEGER_PATTERN
    numeric_text = when(text.rlike(rf"\A(?:{pattern})\z"), text)
    if padded:
        padded_pattern = rf"(?U)\A\s*({pattern})\s*\z"
        numeric_text = numeric_text.when(
            text.rlike(padded_pattern), regexp_extract(text, padded_pattern, 1)
        )
    return numeric_text.try_cast(number_type)


def format_double(value: Column) -> Column:
    """Format a double in its shortest form with a decimal point, such as ``73.0`` or ``0.0005``.

    A cast is much faster than formatting, but uses scientific notation for magnitudes below 0.001
    or of at least ten million.
    """
    has_exponent = ((F.abs(value) < 0.001) & (value != 0)) | (F.abs(value) >= 1e7)
    formatted = call_function("format_number", value, lit(_FULL_PRECISION_FORMAT))
    return when(has_exponent, formatted).otherwise(value.cast("string"))


def format_map(counts: Column) -> Column:
    """Format a map as comma-separated ``key=value`` pairs, sorted by key."""
    entries = array_sort(map_entries(counts))
    return array_join(transform(entries, lambda e: concat_ws("=", e.key, e.value)), ",")
