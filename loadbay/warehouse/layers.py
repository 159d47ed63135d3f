"""Merge-on-read tables with atomic commits and a write cost proportional to batch size."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from loadbay.functions.names import as_schema, quote, quote_table, sql_string
from loadbay.warehouse.tables import Buckets, Table, describe_table

LAYER = "loadbay_layer"
DELETED = "loadbay_deleted"
FILED_UNDER = "loadbay_filed_under"

_STATE_PROPERTY = "loadbay.layers"


@dataclass(frozen=True)
class LayerState:
    """Metadata describing a layered table's current base and change layers.

    ``base`` is the active base table's name suffix; layers ``first`` to ``last`` apply on top.
    ``clears`` maps a layer ID to a SQL predicate matching the older rows that the layer deletes.
    """

    keys: list[str]
    base: str = "a"
    first: int = 0
    last: int = -1
    clears: dict[str, str] = field(default_factory=dict)

    @property
    def count(self) -> int:
        return self.last - self.first + 1


class LayeredTable(ABC):
    """A base table, one change layer per subsequent batch, and a catalog view that merges them.

    Readers query the view. Its definition references the base and the layers, so replacing it
    commits a change atomically, and failed or interrupted writes are never visible.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name
        self._changes = Table(spark, f"{name}__changes")

    @property
    def layers(self) -> LayerState:
        """The current layer state, read from the catalog."""
        state = (
            describe_table(self.spark, self.name)
            .get("table_properties", {})
            .get(_STATE_PROPERTY)
        )
        if state is None:
            raise ValueError(
                f"{self.name} exists, but not as a view over a base and its layers"
            )
        return LayerState(**json.loads(state))

    @property
    def base(self) -> Table:
        """The base table, which holds the rows as of the last compaction."""
        return self._base(self.layers.base)

    @property
    def schema(self) -> StructType:
        """The schema exposed to readers, excluding internal metadata columns."""
        return StructType(
            [
                f
                for f in self._changes.schema
                if f.name not in (LAYER, DELETED, FILED_UNDER)
            ]
        )

    def read(self) -> DataFrame:
        """Read the current snapshot, which stays valid until the second subsequent compaction."""
        # Another process may have written since this session last listed the files.
        self.spark.catalog.refreshTable(quote_table(self.name))
        return self.spark.table(quote_table(self.name))

    def compact(self, buckets: int | None = None) -> None:
        """Merge the active base and its layers into the standby base table, then switch to it.

        Changing ``buckets`` starts a new active/standby pair, and the old pair can then be dropped.
        """
        self.replace(self.spark.sql(self._merge_sql(self.layers)), buckets)

    def replace(self, df: DataFrame, buckets: int | None = None) -> None:
        """Atomically overwrite the table's contents with ``df``."""
        state = self.layers
        standby_suffix = (
            f"{'b' if state.base[0] == 'a' else 'a'}{buckets or state.base[1:]}"
        )
        active = self._base(state.base)
        standby = self._base(standby_suffix)
        bucket_spec = (
            Buckets(state.keys, buckets) if buckets and state.keys else active.buckets
        )
        standby.create(active.schema, active.partition_by, buckets=bucket_spec)
        standby.refill(standby.co_partition(df))
        self._commit(LayerState(state.keys, standby_suffix, state.last + 1, state.last))
        if state.first:
            partitions = self._changes.partitions()
            self._changes.drop_partitions(
                p for p in partitions if int(p[LAYER]) < state.first
            )

    @abstractmethod
    def _merge_sql(self, state: LayerState) -> str:
        """Build the query that merges the base and layers, returning all base table columns."""

    def _create(
        self,
        schema_ddl: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        buckets: Buckets | None = None,
    ) -> None:
        if not self.spark.catalog.tableExists(quote_table(self.name)):
            self._base(LayerState.base).create(
                schema_ddl, partition_by, buckets=buckets
            )
            self._changes.create(
                f"{schema_ddl}, {DELETED} boolean, {LAYER} bigint", [LAYER]
            )
            self._commit(LayerState(list(keys)))

    def _write_layer(self, df: DataFrame, layer_id: int) -> None:
        """Write an uncommitted layer, overwriting any output from an interrupted write."""
        self._changes.clear_partition({LAYER: layer_id})
        self._changes.append(df, {LAYER: layer_id})

    def _base(self, suffix: str) -> Table:
        return Table(self.spark, f"{self.name}__{suffix}")

    def _from_base(self, state: LayerState) -> str:
        return f"FROM {quote_table(self._base(state.base).name)}"

    def _from_changes(self, state: LayerState) -> str:
        return (
            f"FROM {quote_table(self._changes.name)} "
            f"WHERE {LAYER} BETWEEN {state.first} AND {state.last}"
        )

    def _commit(self, state: LayerState) -> None:
        property_sql = (
            f"{sql_string(_STATE_PROPERTY)} = {sql_string(json.dumps(asdict(state)))}"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quote_table(self.name)} TBLPROPERTIES ({property_sql}) AS "
            f"SELECT {column_list(self.schema.names)} FROM ({self._merge_sql(state)})"
        )


class ServingTable(LayeredTable):
    """A table supporting upserts, overwrites by predicate (e.g. a time window) and full overwrites.

    Each load writes only its own rows. Until :meth:`compact` merges the layers, reads incur an
    anti-join against the changed keys, which does not shuffle a bucketed base.
    """

    def create(
        self,
        schema: StructType | str,
        keys: Sequence[str] = (),
        buckets: int | None = None,
    ) -> ServingTable:
        """Create an empty table. An existing table keeps its definition and data."""
        schema_ddl = f"{as_schema(schema).toNullable().toDDL()}, {FILED_UNDER} string"
        self._create(
            schema_ddl,
            keys,
            buckets=Buckets(keys, buckets) if keys and buckets else None,
        )
        return self

    def change(
        self,
        df: DataFrame,
        keys: Sequence[str] = (),
        delete_condition: str | None = None,
        load_id: str | None = None,
        max_layers: int = 32,
    ) -> None:
        """Delete rows matching the SQL ``delete_condition``, then write ``df``, evaluating it once.

        With ``keys``, rows are upserted, and a row flagged in :data:`DELETED` only deletes its
        match; null keys never match. Without keys, the rows replace those previously written with
        the same ``load_id``. The initial load becomes the base, and the table is compacted once it
        has more than ``max_layers`` layers.
        """
        state = self.layers
        if state.keys != list(keys) and state.count:
            self.compact()
            state = self.layers
        conditions = [f"({delete_condition})"] if delete_condition else []
        if load_id and not keys:
            df = df.withColumn(FILED_UNDER, lit(load_id))
            conditions.append(f"{FILED_UNDER} = {sql_string(load_id)}")
        if not state.count and not self._base(state.base).read().inputFiles():
            self.replace(
                df.filter(f"{DELETED} IS NOT TRUE") if DELETED in df.columns else df
            )
            return
        layer_id = state.last + 1
        self._write_layer(df, layer_id)
        deletes = {str(layer_id): " OR ".join(conditions)} if conditions else {}
        self._commit(
            replace(
                state, keys=list(keys), last=layer_id, clears=state.clears | deletes
            )
        )
        if state.count >= max_layers:
            self.compact()

    def _merge_sql(self, state: LayerState) -> str:
        select = f"SELECT {column_list([*self.schema.names, FILED_UNDER])}"
        if not state.count:
            return f"{select} {self._from_base(state)}"

        def is_retained(row_layer: str) -> str:
            deletes = (
                f"({row_layer} < {layer} AND ({sql}))"
                for layer, sql in state.clears.items()
            )
            return f"({' OR '.join(deletes) or 'false'}) IS NOT TRUE"

        base_sql = self._from_base(state)
        changes_sql = f"SELECT * {self._from_changes(state)}"
        if state.keys:
            keys = column_list(state.keys)
            base_sql += (
                f" ANTI JOIN (SELECT {keys} {self._from_changes(state)}) USING ({keys})"
            )
        if state.keys and state.count > 1:
            has_key = " AND ".join(f"{quote(key)} IS NOT NULL" for key in state.keys)
            latest_sql = build_latest_records_sql(
                f"{changes_sql} AND {has_key}", state.keys, [LAYER]
            )
            changes_sql = f"{latest_sql} UNION ALL {changes_sql} AND NOT ({has_key})"
        return (
            f"{select} {base_sql} WHERE {is_retained('-1')} UNION ALL "
            f"{select} FROM ({changes_sql}) WHERE {DELETED} IS NOT TRUE AND {is_retained(LAYER)}"
        )


def column_list(names: Sequence[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quote, names))


def build_latest_records_sql(
    query: str, keys: Sequence[str], order_by: Sequence[str]
) -> str:
    """Build SQL that deduplicates ``query`` by key, keeping the latest row by ``order_by``."""
    order_by_sql = ", ".join(f"{quote(name)} DESC NULLS LAST" for name in order_by)
    rank_expr = (
        f"row_number() OVER (PARTITION BY {column_list(keys)} ORDER BY {order_by_sql})"
    )
    ranked_sql = f"SELECT *, {rank_expr} AS _rank FROM ({query})"
    return f"SELECT * EXCEPT (_rank) FROM ({ranked_sql}) WHERE _rank = 1"
