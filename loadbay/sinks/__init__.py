"""Data sinks. Each sink creates its target table if it does not exist."""

from loadbay.sinks.text import DelimitedSink
from loadbay.sinks.warehouse import ShardLayoutSink, WarehouseSink, WriteMode

__all__ = [
    "DelimitedSink",
    "ShardLayoutSink",
    "WarehouseSink",
    "WriteMode",
]
