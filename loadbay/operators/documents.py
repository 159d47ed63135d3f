"""Convert nested and schemaless documents to table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from loadbay.functions.names import as_schema, column
from loadbay.functions.text import is_nested, json_text
from loadbay.functions.variants import (
    JSON_KINDS,
    coerce_variant,
    json_fields,
    json_kind,
    json_object,
    truncate_json_numbers,
    variant_text,
)
from loadbay.operators.evaluation import with_pushdown_barrier


def normalize_object_id(documents: DataFrame, id_column: str = "_id") -> DataFrame:
    """Convert the document id column, if present, to a plain string.

    Connectors and exports wrap an object id in a struct with a single ``oid`` or ``$oid`` field.
    Any other nested id is serialized as JSON.
    """
    if id_column not in documents.columns:
        return documents
    value = column(id_column)
    id_type = documents.schema[id_column].dataType
    if isinstance(id_type, StructType) and id_type.names in (["oid"], ["$oid"]):
        value = value[id_type.names[0]]
    elif is_nested(id_type):
        value = json_text(value)
    return documents.withColumn(id_column, value.cast("string"))


def nested_to_json(documents: DataFrame) -> DataFrame:
    """Serialize every top-level struct, array and map column as compact JSON."""
    nested_columns = [
        field.name for field in documents.schema if is_nested(field.dataType)
    ]
    return documents.withColumns(
        {name: json_text(column(name)) for name in nested_columns}
    )


def coerce_fields(
    documents: DataFrame, payload_column: str, schema: StructType | str
) -> DataFrame:
    """Add a typed column for each declared field of a JSON payload.

    Missing fields, JSON nulls and empty strings become null. Values that cannot be coerced also
    become null and are counted in ``bad_fields``. ``is_malformed`` flags payloads that aren't JSON
    objects.
    """
    schema = as_schema(schema)
    parsed_df = with_pushdown_barrier(
        documents, "_object", json_fields(column(payload_column), schema.names)
    )
    raw = {field.name: try_element_at("_object", lit(field.name)) for field in schema}
    typed = {
        field.name: coerce_variant(raw[field.name], field.dataType) for field in schema
    }
    invalid_conditions = [
        (variant_text(raw[name]) != "") & column(name).isNull() for name in schema.names
    ]
    flags = {
        "bad_fields": sum(
            (when(is_invalid, 1).otherwise(0) for is_invalid in invalid_conditions),
            lit(0),
        ),
        "is_malformed": column(payload_column).isNotNull() & col("_object").isNull(),
    }
    return parsed_df.withColumns(typed).withColumns(flags).drop("_object")


def infer_fields(documents: DataFrame, payload_column: str) -> DataFrame:
    """Profile every top-level field of a JSON payload, scanning all documents without sampling.

    Returns one row per field with its document count, JSON null count, observed value types and
    the inferred common type.
    """
    fields = json_object(truncate_json_numbers(column(payload_column)))
    kinds = transform_values(fields, lambda _, value: json_kind(value))
    observed_kinds = [when(bool_or(col("kind") == kind), kind) for kind in JSON_KINDS]
    inferred_kind = (
        when(col("kinds").isin(*JSON_KINDS), col("kinds"))
        .when(col("kinds") == "double,integer", "double")
        .otherwise("string")
    )
    return (
        documents.select(explode(kinds).alias("field_name", "kind"))
        .groupBy("field_name")
        .agg(
            count("*").alias("docs"),
            count_if(col("kind").isNull()).alias("null_docs"),
            concat_ws(",", *observed_kinds).alias("kinds"),
        )
        .withColumn("inferred_kind", inferred_kind)
    )
