"""Ingestion and type coercion for the firm profiles in ``firm_documents``."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.text import JSON_TIME_FORMATS
from loadbay.jobs.ingest import ingest_collection, ingest_search_index, parse_payloads
from loadbay.operators.documents import infer_fields
from loadbay.operators.references import ForeignKey, resolve_foreign_key
from loadbay.plans import ColumnRules, LoadMode, LoadWindow
from loadbay.queries import sql
from loadbay.queries.tables import LOAD_DATE, TASK_ID, dataset, read
from loadbay.sources import CollectionSource, Dataset, SearchIndexSource
from loadbay.warehouse import Warehouse
from loadbay.workspace import make_unique_path

PAYLOAD_FIELDS = "employees int, rating double, listed boolean, permits array<string>"

_FLAT_COLUMN_RULES = ColumnRules(
    select=["object_id", "firm_eid", "firm_name"]
    + ["address", "tags", "holders", "payload", "update_time"]
)


def _collection_source(data_dir: str) -> CollectionSource:
    return CollectionSource(
        dataset(data_dir, "firm_documents"), "update_time", "object_id"
    )


def _index(data_dir: str) -> SearchIndexSource:
    return SearchIndexSource(dataset(data_dir, "firm_documents"), "update_time")


# Merge-patching an empty object drops null fields at every nesting level.
_ADDRESS_JSON = "json_merge_patch('{}', to_json(address))::VARCHAR"
_HOLDERS_JSON = """
    to_json(list_transform(holders, lambda h: json_merge_patch('{}', to_json(h))))::VARCHAR
"""
_NESTED_COLUMNS = (
    "firm_eid, object_id, firm_name, address, tags, holders, payload, update_time"
)
# DuckDB accepts NaN, Infinity and trailing commas as valid JSON, so reject them explicitly.
_PAYLOAD_OBJECT = r"""
    CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
        regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]'
    ) THEN payload END
"""


def ingest_collection_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the collection, as of 31 January, into a flat table."""
    warehouse = Warehouse.scratch(spark)
    firms = warehouse.table("firms")
    window = LoadWindow.full(LOAD_DATE)
    source = _collection_source(data_dir)
    ingest_collection(
        warehouse, TASK_ID, source, firms.name, window, rules=_FLAT_COLUMN_RULES
    )
    return firms.read()


INGEST_COLLECTION_FULL_SQL = f"""
    SELECT object_id.oid AS object_id, firm_eid, firm_name, {_ADDRESS_JSON} AS address,
        to_json(tags)::VARCHAR AS tags, {_HOLDERS_JSON} AS holders, payload, update_time,
        {sql.AUDIT_COLUMNS}
    FROM firm_documents WHERE update_time < '2024-02-01'
"""


def ingest_collection_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents changed on 30 and 31 January, then force a rerun of 31 January."""
    warehouse = Warehouse.scratch(spark)
    firms = warehouse.table("firms")
    rules = replace(
        _FLAT_COLUMN_RULES,
        exclude=["payload", "holders"],
        rename={"firm_name": "title", "update_time": "changed_at"},
    )
    load = partial(
        ingest_collection, warehouse, TASK_ID, _collection_source(data_dir), firms.name
    )
    load(LoadWindow.daily("20240130"), rules=rules)
    load(LoadWindow.daily(LOAD_DATE), rules=rules)
    load(LoadWindow.daily(LOAD_DATE), rules=rules, force=True)
    return firms.read()


INGEST_COLLECTION_DAILY_SQL = f"""
    SELECT object_id.oid AS object_id, firm_eid, firm_name AS title, {_ADDRESS_JSON} AS address,
        to_json(tags)::VARCHAR AS tags, update_time AS changed_at,
        update_time::DATE + INTERVAL '1 day 5 minutes' AS cdc_sync_date,
        strftime(update_time, '%Y%m%d') AS partition_date
    FROM firm_documents WHERE update_time >= '2024-01-30' AND update_time < '2024-02-01'
"""


def ingest_collection_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collection as JSON Lines and backfill January from those files."""
    documents = read(spark, data_dir, "firm_documents")
    export = Dataset.json_lines(make_unique_path(spark, "export"), documents.schema)
    documents.write.options(**JSON_TIME_FORMATS).json(export.path)

    warehouse = Warehouse.scratch(spark)
    firms = warehouse.table("firms")
    window = LoadWindow.between("20240101", "20240201", LOAD_DATE)
    source = replace(_collection_source(data_dir), dataset=export)
    ingest_collection(
        warehouse, TASK_ID, source, firms.name, window, rules=_FLAT_COLUMN_RULES
    )
    return firms.read()


INGEST_COLLECTION_EXPORT_SQL = (
    f"{INGEST_COLLECTION_FULL_SQL} AND update_time >= '2024-01-01'"
)


def ingest_search_index_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the search index as of 31 January, preserving its nested schema."""
    warehouse = Warehouse.scratch(spark)
    firms = warehouse.table("firms")
    ingest_search_index(
        warehouse, TASK_ID, _index(data_dir), firms.name, LoadMode.FULL, LOAD_DATE
    )
    return firms.read()


INGEST_SEARCH_INDEX_FULL_SQL = f"""
    SELECT {_NESTED_COLUMNS}, '20240131' AS partition_date
    FROM firm_documents WHERE update_time <= '2024-02-01'
"""


def ingest_search_index_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 24 to 29 January from the search index, then append the next two daily loads."""
    warehouse = Warehouse.scratch(spark)
    firms = warehouse.table("firms")
    load = partial(
        ingest_search_index, warehouse, TASK_ID, _index(data_dir), firms.name
    )
    load(
        LoadMode.RANGE,
        "20240129",
        start="2024-01-24 09:30:00",
        end="2024-01-30 18:00:00",
    )
    load(LoadMode.DAILY, "20240130")
    load(LoadMode.DAILY, LOAD_DATE)
    return firms.read()


INGEST_SEARCH_INDEX_INCREMENTAL_SQL = f"""
    SELECT {_NESTED_COLUMNS},
        CASE WHEN update_time <= '2024-01-30' THEN '20240129'
            WHEN update_time <= '2024-01-31' THEN '20240130' ELSE '20240131' END AS partition_date
    FROM firm_documents WHERE update_time > '2024-01-24' AND update_time <= '2024-02-01'
"""


def coerce_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse four typed fields from each payload, flagging invalid values and malformed JSON."""
    documents = read(spark, data_dir, "firm_documents").select(
        "object_id.oid", "payload"
    )
    quarantine = Warehouse.scratch(spark).quarantine
    return parse_payloads(
        documents, "payload", PAYLOAD_FIELDS, quarantine, "firm_payloads"
    )


COERCE_VALUES_SQL = rf"""
    WITH parsed AS (
        SELECT object_id.oid, payload, {_PAYLOAD_OBJECT} AS doc FROM firm_documents
    ), typed AS (
        SELECT *,
            CASE WHEN json_type(doc, '$.employees') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                AND regexp_full_match(doc ->> '$.employees', '-?[0-9]+')
                THEN try_cast(doc ->> '$.employees' AS INTEGER) END AS employees,
            CASE WHEN json_type(doc, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(doc ->> '$.rating', '-?[0-9]+(\.[0-9]+)?')
                THEN try_cast(doc ->> '$.rating' AS DOUBLE) END AS rating,
            CASE doc ->> '$.listed' WHEN 'true' THEN true WHEN 'false' THEN false END AS listed,
            CASE WHEN json_type(doc, '$.permits') = 'ARRAY'
                AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.permits[*]'))
                THEN doc ->> '$.permits[*]' END AS permits
        FROM parsed
    )
    SELECT oid, employees, rating, listed, permits,
        coalesce((doc ->> '$.employees') <> '' AND employees IS NULL, false)::INTEGER
        + coalesce((doc ->> '$.rating') <> '' AND rating IS NULL, false)::INTEGER
        + coalesce((doc ->> '$.listed') <> '' AND listed IS NULL, false)::INTEGER
        + coalesce((doc ->> '$.permits') <> '' AND permits IS NULL, false)::INTEGER AS bad_fields,
        payload IS NOT NULL AND doc IS NULL AS is_malformed
    FROM typed
"""


def infer_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the payload schema, listing every field with its observed JSON types."""
    return infer_fields(read(spark, data_dir, "firm_documents"), "payload")


INFER_DOCUMENT_FIELDS_SQL = f"""
    WITH fields AS (
        SELECT field.key AS field_name,
            CASE WHEN regexp_full_match(field.value::VARCHAR, '-?[0-9]+') THEN 'integer'
                WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type <> 'NULL' THEN lower(field.type) END AS kind
        FROM (SELECT {_PAYLOAD_OBJECT} AS doc FROM firm_documents), json_each(doc) field
    ), described AS (
        SELECT field_name, count(*) AS docs, count(*) - count(kind) AS null_docs,
            coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds
        FROM fields GROUP BY field_name
    )
    SELECT *,
        CASE WHEN kinds = 'double,integer' THEN 'double'
            WHEN kinds = '' OR contains(kinds, ',') THEN 'string' ELSE kinds END AS inferred_kind
    FROM described
"""


def resolve_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each change with its firm's latest name and set dangling foreign keys to null."""
    changes = read(spark, data_dir, "branch_changes")
    firms = read(spark, data_dir, "firm_documents")
    firm_fk = ForeignKey(
        "firm_eid", firms, attributes=["firm_name"], newest_by=["update_time"]
    )
    change_keys = changes.select("unq_id", "partition_date", "md5_id", "firm_eid")
    return resolve_foreign_key(change_keys, firm_fk, dangling_flag="is_dangling")


RESOLVE_REFERENCES_SQL = """
    WITH firms AS (
        SELECT firm_eid, firm_name FROM firm_documents
        QUALIFY row_number() OVER (
            PARTITION BY firm_eid ORDER BY update_time DESC NULLS LAST, firm_name DESC NULLS LAST
        ) = 1
    )
    SELECT c.unq_id, c.partition_date, c.md5_id, f.firm_eid, f.firm_name,
        c.firm_eid IS NOT NULL AND f.firm_eid IS NULL AS is_dangling
    FROM branch_changes c LEFT JOIN firms f ON c.firm_eid = f.firm_eid
"""
