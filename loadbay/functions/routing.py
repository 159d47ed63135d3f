"""Mapping of routing ids to shards in the 16 by 16 layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import conv, shiftright, substring, when

SHARD_COLUMNS = ("db_id", "table_id")
SHARDS_PER_LEVEL = 16
SHARD_COUNT = SHARDS_PER_LEVEL**2


def shard_number(routing_id: Column) -> Column:
    """Parse the id's last two characters as hex, or return null if they aren't two hex digits."""
    suffix = substring(routing_id.cast("string"), -2, 2)
    return when(suffix.rlike(r"\A[0-9a-fA-F]{2}\z"), conv(suffix, 16, 10).cast("int"))


def shard_columns(shard: Column) -> dict[str, Column]:
    """Split a shard number into its two hex digits, ``db_id`` and ``table_id``."""
    return {"db_id": shiftright(shard, 4), "table_id": shard.bitwiseAND(0xF)}
