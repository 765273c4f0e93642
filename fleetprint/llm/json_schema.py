"""JSON Schema validation as a column expression over Spark's ``variant`` type."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    map_values,
    parse_json,
    size,
    to_json,
    transform,
    try_variant_get,
    when,
)

# Patterns that identify a JSON type by the first character of its serialized form.
_TYPE_PREFIX_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": r"^[-\d]",
    "integer": r"^[-\d]",
}

_SUPPORTED_KEYWORDS = {
    *(
        "type",
        "enum",
        "minimum",
        "maximum",
        "minLength",
        "maxLength",
        "pattern",
        "items",
    ),
    *("properties", "required", "additionalProperties"),
    *("$schema", "title", "description", "default", "examples", "format"),
}


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Validate a variant against ``schema`` and return violations like ``$.page: minimum``.

    A missing value has no violations. Unsupported keywords raise ``ValueError`` instead of being
    silently ignored.
    """
    if unsupported := schema.keys() - _SUPPORTED_KEYWORDS:
        raise ValueError(
            f"Unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    empty_array = array().cast("array<string>")
    checks = (
        when(violated, f"{path}{rule}")
        for rule, violated in _constraint_checks(value, schema)
    )
    violations = [
        empty_array,
        array_compact(array(*checks)),
        *_nested_violations(value, schema, path),
    ]
    return concat(*(coalesce(part, empty_array) for part in violations))


def _is_json_type(value: Column, json_type: str) -> Column:
    has_prefix = to_json(value).rlike(_TYPE_PREFIX_PATTERNS[json_type])
    return (
        has_prefix & (value.try_cast("double") % 1 == 0)
        if json_type == "integer"
        else has_prefix
    )


def _object_properties(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string, variant>")


def _constraint_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield a message suffix and a violation condition for each constraint on the value itself."""
    number = when(_is_json_type(value, "number"), value.try_cast("double"))
    string = when(_is_json_type(value, "string"), value.try_cast("string"))
    for keyword, constraint in schema.items():
        match keyword:
            case "type":
                json_types = [constraint] if isinstance(constraint, str) else constraint
                yield ": type", ~reduce(
                    operator.or_, (_is_json_type(value, t) for t in json_types)
                )
            case "enum":
                allowed = (
                    to_json(parse_json(lit(json.dumps(item)))) for item in constraint
                )
                yield ": enum", ~to_json(value).isin(*allowed)
            case "minimum":
                yield ": minimum", number < constraint
            case "maximum":
                yield ": maximum", number > constraint
            case "minLength":
                yield ": minLength", length(string) < constraint
            case "maxLength":
                yield ": maxLength", length(string) > constraint
            case "pattern":
                yield ": pattern", ~string.rlike(constraint)
            case "required":
                for name in constraint:
                    yield f".{name}: required", ~map_contains_key(
                        _object_properties(value), name
                    )
            case "additionalProperties" if constraint is False:
                declared_keys = lit(list(schema.get("properties", ()))).cast(
                    "array<string>"
                )
                extra_keys = array_except(
                    map_keys(_object_properties(value)), declared_keys
                )
                yield ": additionalProperties", size(extra_keys) > 0


def _nested_violations(value: Column, schema: Mapping, path: str) -> Iterator[Column]:
    """Yield the violations in an object's properties and an array's elements."""

    def validate_items(values: Column, subschema: Mapping, suffix: str) -> Column:
        return flatten(
            transform(
                values,
                lambda item: find_schema_violations(item, subschema, path + suffix),
            )
        )

    properties = schema.get("properties", {})
    for name, subschema in properties.items():
        yield find_schema_violations(
            _object_properties(value)[name], subschema, f"{path}.{name}"
        )
    if isinstance(additional_schema := schema.get("additionalProperties"), Mapping):
        additional_props = map_filter(
            _object_properties(value), lambda name, _: ~name.isin(*properties)
        )
        yield validate_items(map_values(additional_props), additional_schema, ".*")
    if "items" in schema:
        yield validate_items(
            try_variant_get(value, "$", "array<variant>"), schema["items"], "[]"
        )
