"""Column type mapping between MySQL, StarRocks and the warehouse.

Each source type maps to a type family, and each family maps to one canonical type in the target
dialect. Types not listed for the source dialect fall back to the text family.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, lower, substring_index, when
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loadbay.functions.arrays import map_lookup
from loadbay.functions.text import format_text, is_nested, parse_text

MYSQL = "mysql"
STARROCKS = "starrocks"
WAREHOUSE = "hdfs"
DIALECTS = (MYSQL, STARROCKS, WAREHOUSE)

# Type names by source dialect and family. Text is the fallback, so it is not listed.
FAMILY_MEMBERS = {
    MYSQL: {
        "integer": ("tinyint", "smallint", "mediumint", "int", "bigint"),
        "fraction": ("float", "double", "decimal"),
        "time": ("date", "time", "datetime", "timestamp"),
        "flag": ("bit", "bool"),
        "bytes": ("tinyblob", "blob", "mediumblob", "longblob", "varbinary"),
    },
    STARROCKS: {
        "integer": ("tinyint", "smallint", "mediumint", "int", "bigint", "largeint"),
        "fraction": ("float", "double", "decimal"),
        "time": ("date", "time", "datetime", "timestamp"),
        "flag": ("bit", "bool", "boolean"),
        "bytes": ("tinyblob", "blob", "mediumblob", "longblob", "binary", "varbinary"),
    },
    WAREHOUSE: {
        "integer": ("tinyint", "smallint", "int", "bigint"),
        "fraction": ("float", "double"),
        "time": ("date", "timestamp"),
        "flag": ("boolean",),
    },
}

# Canonical type for each family in each target dialect.
FAMILY_TYPES = {
    "integer": {MYSQL: "int", STARROCKS: "largeint", WAREHOUSE: "bigint"},
    "fraction": {MYSQL: "double", STARROCKS: "double", WAREHOUSE: "double"},
    "time": {MYSQL: "datetime", STARROCKS: "datetime", WAREHOUSE: "timestamp"},
    "flag": {MYSQL: "bool", STARROCKS: "boolean", WAREHOUSE: "boolean"},
    "bytes": {MYSQL: "longblob", STARROCKS: "binary", WAREHOUSE: "string"},
    "text": {MYSQL: "longtext", STARROCKS: "string", WAREHOUSE: "string"},
}

# Spark data type for each canonical target type.
_SPARK_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "largeint": DecimalType(38, 0),
    "double": DoubleType(),
    "datetime": TimestampNTZType(),
    "timestamp": TimestampNTZType(),
    "bool": BooleanType(),
    "boolean": BooleanType(),
    "longblob": BinaryType(),
    "binary": BinaryType(),
    "longtext": StringType(),
    "string": StringType(),
}

_SPARK_FAMILIES = {
    "integer": IntegralType,
    "fraction": FractionalType,
    "time": DateType | TimestampType | TimestampNTZType,
    "flag": BooleanType,
    "bytes": BinaryType,
}


@dataclass(frozen=True)
class TypeConversion:
    """Column type mapping from a source dialect to a target dialect.

    Mapping by family narrows some types: decimals become doubles, and every integer becomes ``int``
    in MySQL. Set ``lossless`` to preserve decimal and ``bigint`` types.
    """

    source: str
    target: str
    lossless: bool = False

    def __post_init__(self) -> None:
        for side, dialect in (("source", self.source), ("target", self.target)):
            if dialect not in DIALECTS:
                raise ValueError(
                    f"unsupported {side} type {dialect!r}; expected one of {DIALECTS}"
                )

    def convert_type(self, data_type: DataType) -> DataType:
        """Return the target data type for a source data type."""
        if self.source == self.target:
            return data_type
        if self.lossless and isinstance(data_type, LongType | DecimalType):
            return data_type
        families = FAMILY_MEMBERS[self.source]
        family = next(
            (f for f in families if isinstance(data_type, _SPARK_FAMILIES[f])), "text"
        )
        return _SPARK_TYPES[FAMILY_TYPES[family][self.target]]

    def convert_schema(self, schema: StructType) -> StructType:
        """Convert every column's type, keeping names, order and comments."""
        return StructType(
            [
                StructField(
                    field.name, self.convert_type(field.dataType), True, field.metadata
                )
                for field in schema
            ]
        )


def convert_type_name(type_name: Column, source: Column, target: Column) -> Column:
    """Convert a type name such as ``DECIMAL(18,5)`` from the source to the target dialect."""
    family_map = {
        f"{dialect}/{member}": family
        for dialect, members_by_family in FAMILY_MEMBERS.items()
        for family, members in members_by_family.items()
        for member in members
    }
    type_map = {
        f"{dialect}/{family}": name
        for family, names in FAMILY_TYPES.items()
        for dialect, name in names.items()
    }
    base_type = substring_index(lower(type_name), "(", 1)
    family = coalesce(
        map_lookup(family_map, concat_ws("/", source, base_type)), lit("text")
    )
    converted = map_lookup(type_map, concat_ws("/", target, family))
    return when(source == target, type_name).otherwise(converted)


def checked_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value, returning null on overflow, truncation or malformed input."""
    if source_type.simpleString() == target_type.simpleString():
        return value
    if isinstance(source_type, StringType) and not isinstance(target_type, BinaryType):
        return parse_text(value, target_type)
    if is_nested(source_type) and isinstance(target_type, StringType):
        return format_text(value, source_type)
    converted = value.try_cast(target_type)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return when(converted == value, converted)
    return converted
