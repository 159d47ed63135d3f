"""JSON task definitions, so tables can be added to the nightly load without code changes.

The JSON structure mirrors the constructors. An object with ``"$type"`` is deserialized into the
named source, sink or rule, with its other fields as arguments. ``{"$env": "NAME"}`` resolves to an
environment variable, which keeps passwords out of the file.
"""

from __future__ import annotations

import json
import os
from pathlib import Path
from typing import Any

from loadbay import sinks, sources
from loadbay.functions.ddl import ColumnDeclaration
from loadbay.functions.dialects import TypeConversion
from loadbay.jdbc import Database
from loadbay.operators.versions import Versioning
from loadbay.plans import (
    ColumnRules,
    DatedShardRule,
    NumberRange,
    ShardRule,
    SyncTask,
    UpdateClock,
)

_BUILDERS = {
    builder.__qualname__: builder
    for builder in (
        *(
            getattr(package, name)
            for package in (sources, sinks)
            for name in package.__all__
        ),
        sources.Dataset.text,
        sources.Dataset.json_lines,
        sources.Dataset.mongodb,
        sources.Dataset.elasticsearch,
        sinks.ConnectorSink.starrocks,
        ColumnDeclaration,
        ColumnRules,
        Database,
        DatedShardRule,
        NumberRange,
        ShardRule,
        TypeConversion,
        UpdateClock,
        Versioning,
    )
}


def read_task(path: str | Path) -> SyncTask:
    """Read a :class:`SyncTask` from a JSON file whose top-level object holds its fields."""
    return SyncTask(**json.loads(Path(path).read_text("utf-8"), object_hook=_build))


def _build(fields: dict[str, Any]) -> Any:
    if "$env" in fields:
        if fields["$env"] not in os.environ:
            raise ValueError(f"the environment variable {fields['$env']} is not set")
        return os.environ[fields["$env"]]
    name = fields.pop("$type", None)
    if name is None:
        return fields
    if name not in _BUILDERS:
        raise ValueError(
            f"unknown $type {name!r}; expected one of {', '.join(sorted(_BUILDERS))}"
        )
    return _BUILDERS[name](**fields)
