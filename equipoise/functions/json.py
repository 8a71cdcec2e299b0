"""Strict, type-preserving JSON parsing that distinguishes ``12`` from ``"12"``."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from equipoise.functions.arrays import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Random field names, so that no input can be crafted to collide with them.
_ITEMS, _END = (f"{name}_{uuid.uuid4().hex}" for name in ("items", "end"))


def parse_json_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse top-level keys into a struct of variants; null unless ``text`` is one complete object.

    A single parse handles nearly all inputs, but some valid JSON cannot be stored as a variant,
    such as a value with duplicate keys. If that parse fails, the fallback validates the object
    without decoding its values, then parses each key separately, returning null for any that fail.
    """

    def parse_key(key: str) -> Column:
        schema = StructType().add(key, VariantType()).add("error", "string")
        parsed = from_json(text, schema, _STRICT_JSON_OPTIONS)
        return let(
            parsed, lambda record: when(record["error"].isNull(), record[key])
        ).alias(key)

    def select_keys(item: Column) -> Column:
        return when(item.isNotNull(), struct(*(item[key].alias(key) for key in keys)))

    fallback = when(
        _parse_complete_object(text, ()).isNotNull(), struct(*map(parse_key, keys))
    )
    return coalesce(let(_parse_complete_object(text, keys), select_keys), fallback)


def extract_nested_field(text: Column, outer_key: str, inner_key: str) -> Column:
    """Extract ``outer_key.inner_key`` from valid JSON as a variant, or null if it is missing."""
    schema = StructType().add(outer_key, StructType().add(inner_key, VariantType()))
    return from_json(text, schema)[outer_key][inner_key]


def variant_to_double(value: Column) -> Column:
    """Convert a numeric variant to a double. The JSON text of any other type casts to null."""
    return to_json(value).try_cast("double")


def variant_to_string(value: Column) -> Column:
    """Return a variant as a string if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _parse_complete_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse ``keys`` into a struct; null unless ``text`` is one complete object and they decode.

    Spark skips malformed fields and ignores trailing content after the first value. The text is
    therefore parsed as the first element of an array, and accepted only if the parser reports no
    error and finds the end sentinel immediately after it.
    """
    item_schema = StructType([StructField(key, VariantType()) for key in (*keys, _END)])
    schema = StructType().add(_ITEMS, ArrayType(item_schema)).add("error", "string")
    wrapped = concat(lit(f'{{"{_ITEMS}": ['), text, lit(f', {{"{_END}": true}}]}}'))

    def unwrap_object(parsed: Column) -> Column:
        items = parsed[_ITEMS]
        is_complete = (size(items) == 2) & get(items, 1)[_END].isNotNull()
        return when(parsed["error"].isNull() & is_complete, get(items, 0))

    return let(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_object)
