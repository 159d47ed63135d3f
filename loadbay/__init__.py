"""Table synchronisation and warehouse loading on Apache Spark."""

from loadbay.jobs.sync import run_stages, run_task
from loadbay.operators.versions import Versioning
from loadbay.plans import (
    Closed,
    ColumnRules,
    DatedShardRule,
    LoadMode,
    LoadWindow,
    NumberRange,
    ShardRule,
    SyncTask,
    UpdateClock,
)
from loadbay.warehouse import Warehouse

__all__ = [
    "Closed",
    "ColumnRules",
    "DatedShardRule",
    "LoadMode",
    "LoadWindow",
    "NumberRange",
    "ShardRule",
    "SyncTask",
    "UpdateClock",
    "Versioning",
    "Warehouse",
    "run_stages",
    "run_task",
]
