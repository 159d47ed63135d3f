"""A task's window, column rules, types and key, applied to records as data.

Each expression takes a ``record`` and the struct ``run`` with the settings of the run that reads
it, so that one job serves tasks of every shape.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    concat_ws,
    lit,
    map_contains_key,
    map_entries,
    map_filter,
    map_from_arrays,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType

from loadbay.functions.arrays import (
    bind_once,
    map_from_entries_keep_first,
    null_safe_contains,
)
from loadbay.functions.dialects import WAREHOUSE
from loadbay.functions.names import normalized
from loadbay.functions.text import format_text, parse_text
from loadbay.operators.tasks import in_run_window, target_column_name
from loadbay.plans import LoadMode, LoadWindow


def update_time(record: Column, run: Column) -> Column:
    """Return the text of the record's update column."""
    return try_element_at(record, run["update_column"])


def lacks_update_column(record: Column, run: Column) -> Column:
    """Tell whether the run's window cannot be tested, because the record has no such column."""
    is_timed = (run["source_type"] != WAREHOUSE) & (run["update_column"] != "")
    return is_timed & ~map_contains_key(record, run["update_column"])


def is_selected_by_run(record: Column, run: Column, partition_date: Column) -> Column:
    """Read a warehouse source by partition, all of them in a full load, and others by time."""
    by_partition = (run["execute_way"] == LoadMode.FULL) | (
        partition_date == run["partition_date"]
    )
    by_time = in_run_window(update_time(record, run).try_cast("timestamp_ntz"), run)
    return when(run["source_type"] == WAREHOUSE, by_partition).otherwise(
        by_time | lacks_update_column(record, run)
    )


def conform_record(record: Column, run: Column, window: LoadWindow) -> Column:
    """Exclude and rename a record's columns, and stamp the load's sync time and partition."""

    def entry(name: Column, value: Column) -> Column:
        return struct(name.alias("name"), value.alias("value"))

    kept = map_filter(
        record, lambda name, _: ~null_safe_contains(name, run["exclude_columns"])
    )
    renamed = transform(
        map_entries(kept),
        lambda old: entry(target_column_name(old.key, run["renames"]), old.value),
    )
    partition_column = when(run["target_type"] == WAREHOUSE, run["partition_column"])
    stamps = array(
        entry(normalized(run["sync_time_column"]), lit(str(window.synced_at))),
        entry(normalized(partition_column), lit(window.partition_date)),
    )
    return map_from_entries_keep_first(
        F.filter(concat(stamps, renamed), lambda item: item["name"] != "")
    )


def typed(record: Column, run: Column, types: Mapping[str, DataType]) -> Column:
    """Align a record to the run's target; return the new ``record`` and the ``misfits`` in it.

    ``types`` parses the type names that targets use. A target that declares no columns takes all.
    """

    def converted(text: Column, type_name: Column) -> Column:
        value = text
        for name, kind in types.items():
            parsed = parse_text(text, kind)
            if isinstance(kind, TimestampNTZType):
                parsed = coalesce(parsed, parse_text(text, DateType()).cast(kind))
            value = when(type_name == name, format_text(parsed, kind)).otherwise(value)
        return value

    def aligned(source: Column) -> Column:
        def cell(target: Column) -> Column:
            name = target["col_name"]
            kind = target["col_type"]
            return bind_once(
                try_element_at(source, name),
                lambda text: struct(
                    name.alias("name"),
                    converted(text, kind).alias("value"),
                    when(text.isNotNull(), kind).alias("wanted"),
                ),
            )

        def result(cells: Column) -> Column:
            lost = F.filter(
                cells, lambda one: one["value"].isNull() & one["wanted"].isNotNull()
            )
            reasons = transform(
                lost,
                lambda one: concat_ws(" does not fit ", one["name"], one["wanted"]),
            )
            values = map_from_arrays(cells["name"], cells["value"])
            return struct(
                coalesce(values, source).alias("record"), reasons.alias("misfits")
            )

        return bind_once(transform(run["target_columns"], cell), result)

    return bind_once(record, aligned)


def key_values(record: Column, run: Column) -> Column:
    """List the values of the target's key in an aligned record; null if the target has no key."""
    is_keyed = (run["target_type"] != WAREHOUSE) & (array_size(run["key_columns"]) > 0)
    return when(
        is_keyed, transform(run["key_columns"], lambda key: try_element_at(record, key))
    )
