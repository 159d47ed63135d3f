"""Compute the upserts and merge actions that a batch applies to a keyed table.

Targets and batches have at most one row per key, so none of these joins can be skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from loadbay.functions.names import column
from loadbay.operators.versions import Versioning, has_key

MERGE_ACTION = "merge_action"
MERGE_ACTIONS = ("inserted", "replaced", "deleted", "unchanged")


def build_upsert_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the target-only columns to each batch row from the matching target row, if any.

    :data:`MERGE_ACTION` is ``replaced`` for a match and ``inserted`` otherwise. Rows with null keys
    never match, so they bypass the join to avoid skewing a single partition.
    """
    has_join_key = has_key(keys)
    target_only_columns = [name for name in target.columns if name not in batch.columns]
    existing_df = target.select(
        *map(column, [*keys, *target_only_columns]), lit("replaced").alias(MERGE_ACTION)
    )
    return (
        batch.filter(has_join_key)
        .join(existing_df, list(keys), "left")
        .unionByName(batch.filter(~has_join_key), allowMissingColumns=True)
        .fillna({MERGE_ACTION: "inserted"})
    )


def classify_changes(
    target: DataFrame, latest_changes: DataFrame, versioning: Versioning
) -> DataFrame:
    """Return the :data:`MERGE_ACTION` for each key, along with its latest change, if any.

    A change applies unless the target row has a later timestamp. Only the target's key and time
    columns are read.
    """
    old, new = col("_old"), col("_new")
    old_time = old[versioning.time]
    new_time = new[versioning.time]
    is_outdated = coalesce(old_time > new_time, old_time.isNotNull())
    action = (
        when(new.isNull() | is_outdated, "unchanged")
        .when(versioning.is_deleted(new), when(old.isNotNull(), "deleted"))
        .when(old.isNull(), "inserted")
        .otherwise("replaced")
    )
    target_versions = target.select(*map(column, [*versioning.keys, versioning.time]))
    classified_df = full_outer_join_by_key(
        target_versions, latest_changes, versioning.keys
    ).select("_new.*", action.alias(MERGE_ACTION))
    return classified_df.filter(col(MERGE_ACTION).isNotNull())


def full_outer_join_by_key(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys``, with each side as struct ``_old`` or ``_new``, null if absent."""

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(*map(column, keys), struct("*").alias(name))

    return pack_as_struct(old, "_old").join(
        pack_as_struct(new, "_new"), list(keys), "full"
    )
