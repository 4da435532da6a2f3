"""Validate VARIANT values against the subset of JSON Schema used in tool definitions."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_size,
    forall,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    map_values,
    schema_of_variant,
    try_variant_get,
    when,
)

from marklake.functions.conditions import all_of, any_of, is_true
from marklake.llm.columns import let

_ANNOTATIONS = frozenset(
    ["$schema", "default", "description", "examples", "format", "title"]
)

# Patterns matching the output of schema_of_variant for each JSON type.
_VARIANT_TYPES = {
    "array": "^ARRAY",
    "boolean": "^BOOLEAN",
    "null": "^VOID",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
    "object": "^OBJECT",
    "string": "^STRING",
}
_SQL_TYPES = {
    "array": "array<variant>",
    "boolean": "boolean",
    "number": "double",
    "object": "map<string, variant>",
    "string": "string",
}


def conforms_to_schema(value: Column, schema: Mapping[str, Any] | bool) -> Column:
    """Check whether a variant conforms to ``schema``. Unsupported keywords raise ``ValueError``."""
    if isinstance(schema, bool):
        return lit(schema)
    keywords = [keyword for keyword in schema if keyword not in _ANNOTATIONS]
    # A keyword that does not apply to the value's type evaluates to null, which counts as valid.
    return all_of(
        [
            lit(True),
            *(
                ~is_true(~_satisfies_keyword(value, schema, keyword))
                for keyword in keywords
            ),
        ]
    )


def _satisfies_keyword(
    value: Column, schema: Mapping[str, Any], keyword: str
) -> Column:
    constraint = schema[keyword]
    match keyword:
        case "type":
            json_types = [constraint] if isinstance(constraint, str) else constraint
            return any_of(_has_type(value, json_type) for json_type in json_types)
        case "enum":
            return any_of(_equals(value, option) for option in constraint)
        case "minimum":
            return _cast_if_type(value, "number") >= constraint
        case "maximum":
            return _cast_if_type(value, "number") <= constraint
        case "minLength":
            return length(_cast_if_type(value, "string")) >= constraint
        case "maxLength":
            return length(_cast_if_type(value, "string")) <= constraint
        case "pattern":
            return _cast_if_type(value, "string").rlike(constraint)
        case "minItems":
            return array_size(_cast_if_type(value, "array")) >= constraint
        case "maxItems":
            return array_size(_cast_if_type(value, "array")) <= constraint
        case "items":
            return forall(
                _cast_if_type(value, "array"),
                lambda item: conforms_to_schema(item, constraint),
            )
        case "required":
            required_keys = lit(list(constraint)).cast("array<string>")
            return (
                array_size(
                    array_except(
                        required_keys, map_keys(_cast_if_type(value, "object"))
                    )
                )
                == 0
            )
        case "properties":
            return let(
                _cast_if_type(value, "object"),
                lambda fields: _properties_conform(fields, constraint),
            )
        case "additionalProperties":
            declared_keys = list(schema.get("properties", {}))
            extra_fields = map_filter(
                _cast_if_type(value, "object"), lambda key, _: ~key.isin(declared_keys)
            )
            return forall(
                map_values(extra_fields),
                lambda field: conforms_to_schema(field, constraint),
            )
    raise ValueError(f"the schema keyword {keyword!r} is not supported")


def _properties_conform(fields: Column, properties: Mapping[str, Any]) -> Column:
    checks = (
        ~map_contains_key(fields, name) | conforms_to_schema(fields[name], schema)
        for name, schema in properties.items()
    )
    return all_of([lit(True), *checks])


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return is_true(_cast_if_type(value, "number") % 1 == 0)
    return schema_of_variant(value).rlike(_VARIANT_TYPES[json_type])


def _cast_if_type(value: Column, json_type: str) -> Column:
    """Cast a variant to the matching SQL type if it has ``json_type``; otherwise return null."""
    return when(
        _has_type(value, json_type), try_variant_get(value, "$", _SQL_TYPES[json_type])
    )


def _equals(value: Column, expected: str | float | bool | None) -> Column:
    if expected is None:
        return _has_type(value, "null")
    json_type = {str: "string", bool: "boolean", int: "number", float: "number"}[
        type(expected)
    ]
    return is_true(_cast_if_type(value, json_type) == expected)
