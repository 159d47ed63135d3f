"""Declarative load definitions: the time window, the shards to read and the columns to keep."""

from loadbay.plans.columns import ColumnRules
from loadbay.plans.runs import RUN_KEY, RunResult, RunState
from loadbay.plans.shards import DatedShardRule, NumberRange, Shard, ShardRule
from loadbay.plans.task import Sink, Source, SyncTask
from loadbay.plans.window import (
    PARTITION_COLUMN,
    SYNC_TIME_COLUMN,
    Closed,
    LoadMode,
    LoadWindow,
    UpdateClock,
)

__all__ = [
    "PARTITION_COLUMN",
    "RUN_KEY",
    "SYNC_TIME_COLUMN",
    "Closed",
    "ColumnRules",
    "DatedShardRule",
    "LoadMode",
    "LoadWindow",
    "NumberRange",
    "RunResult",
    "RunState",
    "Shard",
    "ShardRule",
    "Sink",
    "Source",
    "SyncTask",
    "UpdateClock",
]
