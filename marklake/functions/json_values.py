"""Strictly typed access to JSON payloads.

``from_json`` silently coerces numbers and arrays to text when the schema expects a string. Fields
are therefore parsed as variants, which preserve the JSON type, and decoded by the ``as_*`` helpers.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    when,
    xxhash64,
)

from marklake.functions.text import format_double
from marklake.schemas import to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_payload"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def with_json_fields(
    df: DataFrame, payload: Column, fields: Iterable[str], output_col: str
) -> DataFrame:
    """Parse ``payload`` into a struct column ``output_col`` of variant ``fields``.

    The struct is null unless the payload is exactly one complete JSON object. ``from_json`` returns
    partial results for truncated input and ignores trailing content. To detect both, the payload is
    parsed as the first element of an array and accepted only if the second is a sentinel containing
    its hash.
    """
    schema = _struct_array_ddl(
        {**dict.fromkeys(fields, "variant"), _END_SENTINEL: "bigint"}
    )
    wrapped_json = concat(
        lit("["), payload, lit(f',{{"{_END_SENTINEL}":'), xxhash64(payload), lit("}]")
    )
    parsed_df = df.withColumn(
        output_col, from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    )
    is_valid = get(output_col, 1)[_END_SENTINEL] == xxhash64(payload)
    return parsed_df.withColumn(output_col, when(is_valid, get(output_col, 0)))


def is_absent(value: Column) -> Column:
    """Check whether a field is missing or a JSON null."""
    return value.isNull() | is_variant_null(value)


def as_string(value: Column) -> Column:
    """Decode a JSON string; return null for other types."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_number_text(value: Column) -> Column:
    """Format a JSON number with a decimal point; null for other types, even numeric strings."""
    base_type = substring_index(schema_of_variant(value), "(", 1)
    return when(
        base_type.isin("BIGINT", "DECIMAL", "DOUBLE"),
        format_double(value.cast("double")),
    )


def as_identifier(value: Column) -> Column:
    """Convert a JSON string or number to a string; return null for other types."""
    is_string_or_int = schema_of_variant(value).isin("STRING", "BIGINT")
    return when(is_string_or_int, value.cast("string")).otherwise(as_number_text(value))


def as_list(value: Column) -> Column:
    """Cast a JSON array to an array of variants; return null for other types."""
    return value.try_cast("array<variant>")


def parse_object_array(payload: Column, key: str, fields: Iterable[str]) -> Column:
    """Parse the JSON array under ``key`` into structs of variant ``fields``, ignoring other fields.

    The array, or an individual element, is null if it has the wrong type.
    """
    schema = to_ddl({key: _struct_array_ddl(dict.fromkeys(fields, "variant"))})
    return from_json(payload, schema, _STRICT_JSON_OPTIONS)[key]


def quote_json_numbers(payload: Column, key: str) -> Column:
    """Quote the JSON numbers under ``key`` to preserve their original format, such as ``7.50``.

    Quotes within JSON strings are escaped, so the pattern cannot match inside a string.
    """
    return regexp_replace(
        payload, rf'("{key}"\s*:\s*)({_NUMBER_PATTERN})(?=\s*[,}}])', '$1"$2"'
    )


def _struct_array_ddl(field_types: Mapping[str, str]) -> str:
    return f"array<struct<{to_ddl(field_types)}>>"
