"""Helpers for Spark's array and map functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    coalesce,
    expr,
    lit,
    map_from_entries,
    transform,
    try_element_at,
    when,
)

from loadbay.functions.names import sql_string


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    entries = ", ".join(sql_string(text) for entry in mapping.items() for text in entry)
    return try_element_at(expr(f"map({entries})"), key)


def double_array_lit(numbers: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal in one JVM call; ``lit`` makes one call per element."""
    return expr(f"array({', '.join(f'{number!r}D' for number in numbers)})")


def count_below(sorted_values: Sequence[float], value: Column) -> Column:
    """Count the ``sorted_values`` (ascending) that are less than ``value``, by binary search."""
    constants = double_array_lit(sorted_values)
    steps = lit(
        [2**power for power in reversed(range(len(sorted_values).bit_length()))]
    )

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            is_below = try_element_at(constants, count + step) < target
            return when(is_below, count + step).otherwise(count)

        return aggregate(steps, lit(0), advance)

    return bind_once(value, binary_search)


def array_or_empty(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def null_safe_contains(item: Column, items: Column) -> Column:
    """Check whether ``items`` contains ``item``, returning false instead of null."""
    return coalesce(array_contains(items, item), lit(False))


def map_from_entries_keep_first(entries: Column) -> Column:
    """Build a map from structs of a non-null ``name`` and a value, keeping the first per name."""

    def deduplicate(items: Column) -> Column:
        return bind_once(
            items["name"],
            lambda names: F.filter(
                items, lambda e, i: array_position(names, e["name"]) == i + 1
            ),
        )

    return map_from_entries(bind_once(entries, deduplicate))
