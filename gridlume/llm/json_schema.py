"""Validate JSON values against a JSON Schema using built-in Spark column functions."""

import json
import operator
from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    forall,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    schema_of_variant,
    size,
    to_json,
    try_element_at,
)

Schema = Mapping[str, Any] | bool

# Maps each JSON type to a regex matching the corresponding Spark type names.
_SPARK_TYPES = {
    "null": "^VOID",
    "boolean": "^BOOLEAN",
    "string": "^STRING",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
    "array": "^ARRAY",
    "object": "^OBJECT",
}
# Maps each range or length keyword to the JSON type it applies to and the comparison that must hold.
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_ANNOTATIONS = {"$schema", "default", "description", "examples", "format", "title"}


def to_canonical_json(value: Column) -> Column:
    """Serialise a parsed JSON value with sorted keys, no extra whitespace and no trailing zeros in decimals."""
    return to_json(value)


def _is_json_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _is_json_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return schema_of_variant(value).rlike(_SPARK_TYPES[json_type])


def _all_of(conditions: list[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def _satisfies_keyword(
    value: Column, keyword: str, schema: Mapping[str, Any]
) -> Column:
    constraint = schema[keyword]
    text, items, properties = (
        value.try_cast(dtype)
        for dtype in ("string", "array<variant>", "map<string,variant>")
    )
    if keyword == "type":
        return reduce(
            operator.or_,
            (
                _is_json_type(value, name)
                for name in (
                    [constraint] if isinstance(constraint, str) else constraint
                )
            ),
        )
    if keyword in ("enum", "const"):
        options = constraint if keyword == "enum" else [constraint]
        return to_canonical_json(value).isin(
            [
                to_canonical_json(parse_json(lit(json.dumps(option))))
                for option in options
            ]
        )
    if keyword in _BOUNDS:
        json_type, compare = _BOUNDS[keyword]
        actual = {
            "number": value.try_cast("double"),
            "string": length(text),
            "array": size(items),
        }[json_type]
        return ~_is_json_type(value, json_type) | compare(actual, constraint)
    if keyword == "pattern":
        return ~_is_json_type(value, "string") | text.rlike(constraint)
    if keyword == "items":
        return ~_is_json_type(value, "array") | forall(
            items,
            lambda item: conforms_to_schema(_coalesce_json_null(item), constraint),
        )

    def is_valid_property(name: Column, subschema: Schema) -> Column:
        return ~map_contains_key(properties, name) | conforms_to_schema(
            _coalesce_json_null(try_element_at(properties, name)), subschema
        )

    if keyword == "required":
        condition = _all_of([map_contains_key(properties, name) for name in constraint])
    elif keyword == "properties":
        condition = _all_of(
            [
                is_valid_property(lit(name), subschema)
                for name, subschema in constraint.items()
            ]
        )
    elif keyword == "additionalProperties":
        declared_names = list(schema.get("properties", ()))
        condition = forall(
            map_keys(properties),
            lambda name: name.isin(declared_names)
            | is_valid_property(name, constraint),
        )
    else:
        raise ValueError(f"the schema keyword {keyword!r} is not supported")
    return ~_is_json_type(value, "object") | condition


def _coalesce_json_null(value: Column) -> Column:
    return coalesce(value, parse_json(lit("null")))


def conforms_to_schema(value: Column, schema: Schema) -> Column:
    """Return whether the variant ``value`` is valid under ``schema``. SQL NULL, e.g. from malformed JSON, is invalid.

    Types, ``enum``, ``const``, numeric and length bounds, ``pattern``, ``items``, ``required``, ``properties`` and
    ``additionalProperties`` are validated at any depth. Unsupported keywords raise ``ValueError``.
    """
    if isinstance(schema, bool):
        return value.isNotNull() & lit(schema)
    conditions = [
        _satisfies_keyword(value, keyword, schema)
        for keyword in schema
        if keyword not in _ANNOTATIONS
    ]
    return coalesce(value.isNotNull() & _all_of(conditions), lit(False))
