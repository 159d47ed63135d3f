"""Strict parsing of schemaless JSON using Spark's variant type.

``from_json`` accepts single quotes and loses the distinction between ``5`` and ``"5"``. Variants
preserve each value's JSON type, which type coercion and schema inference depend on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    forall,
    from_json,
    json_array_length,
    lit,
    regexp_replace,
    schema_of_variant,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from loadbay.functions.arrays import bind_once, map_lookup
from loadbay.functions.text import PLAIN_NUMBER, is_nested, matches, parse_text

JSON_KINDS = ("array", "boolean", "double", "integer", "object", "string")

# JSON type for each variant type that JSON can produce, keyed by its three-letter prefix.
_KIND_BY_TYPE = {
    "ARR": "array",
    "BIG": "integer",
    "BOO": "boolean",
    "DEC": "double",
    "DOU": "double",
    "OBJ": "object",
    "STR": "string",
}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_OR_LONG_DIGITS = r'("(?:[^"\\]++|\\.)*+"?)|([0-9]{2})[0-9]++'


def json_object(text: Column) -> Column:
    """Parse a JSON object as ``map<string,variant>``, returning null for any other input."""
    return _parse_strict_json(text, "map<string,variant>")


def json_fields(text: Column, names: Sequence[str]) -> Column:
    """Like :func:`json_object`, for callers that need only the named fields.

    Variants do not support objects with duplicate keys. If parsing fails, fall back to parsing only
    the named fields, so that such problems in other fields do not invalidate the record.
    """
    sentinel = xxhash64(text)
    fields_schema = StructType([StructField(name, VariantType()) for name in names])
    wrapper_schema = StructType().add("object", fields_schema).add("seal", "long")
    wrapped = concat(
        lit('{"object":'), text, lit(',"seal":'), sentinel.cast("string"), lit("}")
    )
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1

    def to_map(row: Column) -> Column:
        entries = (part for name in names for part in (lit(name), row["object"][name]))
        return when(
            (row["seal"] == sentinel) & row["object"].isNotNull(), create_map(*entries)
        )

    fallback = bind_once(from_json(wrapped, wrapper_schema, _STRICT_JSON), to_map)
    return coalesce(json_object(text), when(is_single_value, fallback))


def json_array(text: Column) -> Column:
    """Parse a JSON array as ``array<variant>``, returning null for any other input."""
    return _parse_strict_json(text, "array<variant>")


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type from :data:`JSON_KINDS`, or null for JSON null."""
    return map_lookup(_KIND_BY_TYPE, substring(schema_of_variant(value), 1, 3))


def truncate_json_numbers(text: Column) -> Column:
    """Truncate digit sequences outside strings to two digits, for callers that only need types.

    This does not affect JSON validity, and it prevents integers that overflow ``bigint`` from being
    inferred as doubles.
    """
    return regexp_replace(text, _STRING_OR_LONG_DIGITS, "$1$2")


def variant_text(value: Column, path: str = "$") -> Column:
    """Return the value at ``path`` as a string, or null if it is missing or JSON null."""
    return try_variant_get(value, path, "string")


def coerce_variant(value: Column, data_type: DataType) -> Column:
    """Cast a quoted or unquoted JSON value to ``data_type``, returning null for lossy casts."""
    kind, text = json_kind(value), variant_text(value)
    match data_type:
        case ArrayType(elementType=element_type):
            return _coerce_array(value, element_type)
        case IntegralType():
            return when(kind.isin("integer", "string"), parse_text(text, data_type))
        case FloatType() | DoubleType():
            is_number = kind.isin("integer", "double") | matches(text, PLAIN_NUMBER)
            return when(is_number, text.try_cast(data_type))
        case StringType():
            return when(kind == "string", text)
        case _ if is_nested(data_type):
            return try_variant_get(value, "$", data_type.simpleString())
    return parse_text(text, data_type)


def _coerce_array(value: Column, element_type: DataType) -> Column:
    def is_coercible(element: Column) -> Column:
        return (
            json_kind(element).isNull()
            | coerce_variant(element, element_type).isNotNull()
        )

    elements = try_variant_get(value, "$", "array<variant>")
    coerced = transform(elements, lambda element: coerce_variant(element, element_type))
    return when(forall(elements, is_coercible), coerced)


def _parse_strict_json(text: Column, schema: str) -> Column:
    """Parse exactly one JSON value, rejecting trailing content.

    Spark's parser stops after the first value, so the input is wrapped as ``[text,sentinel]``. The
    sentinel, a hash of the text, is parsed as the second element only if nothing follows the value.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    return bind_once(
        wrapped,
        lambda pair: when(
            variant_text(pair, "$[1]") == sentinel,
            try_variant_get(pair, "$[0]", schema),
        ),
    )
