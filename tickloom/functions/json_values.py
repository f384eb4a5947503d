"""Strictly typed accessors for parsed JSON values.

Casting a variant is lenient: ``true`` and ``"1"`` both become the number 1. These functions
accept only the requested JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    lit,
    schema_of_variant,
    substring,
    to_json,
    when,
)

# Maps the prefix of a ``schema_of_variant`` type name to its JSON type.
_JSON_KINDS = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}


def json_kind(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, null, object or array."""
    type_map = create_map(*(lit(item) for pair in _JSON_KINDS.items() for item in pair))
    return type_map[substring(schema_of_variant(value), 1, 3)]


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Return a JSON number as a bigint if it has no fraction or exponent and fits in 64 bits."""
    return when(schema_of_variant(value) == "BIGINT", json_number(value).cast("bigint"))


def json_number(value: Column) -> Column:
    """Return a JSON number as a full-precision string. Other types yield non-numeric strings."""
    return to_json(value)


def json_members(value: Column) -> Column:
    """Cast a JSON object to a map from key to variant."""
    return value.try_cast("map<string,variant>")


def json_elements(value: Column) -> Column:
    """Cast a JSON array to an array of variants."""
    return value.try_cast("array<variant>")
