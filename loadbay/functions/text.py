"""Strict conversion between text and typed values.

Spark's casts are lenient: they trim, round and complete partial dates. A sync must not alter
values, so text is validated against the canonical format for its type before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    rpad,
    split_part,
    substring_index,
    to_json,
    try_parse_json,
    try_to_binary,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

JSON_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
PLAIN_NUMBER = r"-?[0-9]+(\.[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def matches(text: Column, pattern: str) -> Column:
    """Check that ``text`` fully matches ``pattern``; unlike ``$``, reject a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, BinaryType):
        return try_to_binary(text, lit("hex"))
    if is_nested(data_type):
        return try_variant_get(try_parse_json(text), "$", data_type.simpleString())
    return when(matches(text, _text_pattern(data_type)), text.try_cast(data_type))


def format_text(value: Column, data_type: DataType) -> Column:
    """Format a value as text that round-trips through :func:`parse_text`."""
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if is_nested(data_type):
        return json_text(value)
    text = value.try_cast("string")
    if isinstance(data_type, TimestampNTZType | TimestampType):
        fraction = rpad(split_part(text, lit("."), lit(2)), 6, "0")
        return concat(substring_index(text, ".", 1), lit("."), fraction)
    return text


def json_text(value: Column, keep_nulls: bool = False) -> Column:
    """Serialize a struct, array or map to compact JSON with microsecond-precision timestamps."""
    return to_json(
        value, {"ignoreNullFields": str(not keep_nulls), **JSON_TIME_FORMATS}
    )


def is_nested(data_type: DataType) -> bool:
    """Return whether ``data_type`` is a struct, array or map."""
    return isinstance(data_type, StructType | ArrayType | MapType)


def _text_pattern(data_type: DataType) -> str:
    match data_type:
        case IntegralType():
            return r"-?[0-9]+"
        case DecimalType(precision=precision, scale=scale):
            fraction = rf"(\.[0-9]{{1,{scale}}})?" if scale else ""
            return rf"-?[0-9]{{1,{max(precision - scale, 1)}}}{fraction}"
        case FloatType() | DoubleType():
            return rf"{PLAIN_NUMBER}([eE][-+]?[0-9]+)?|NaN|-?Infinity"
        case BooleanType():
            return "true|false"
        case DateType():
            return _DATE
        case TimestampNTZType() | TimestampType():
            return f"{_DATE} {_TIME}"
    raise ValueError(f"{data_type.simpleString()} has no text form")
