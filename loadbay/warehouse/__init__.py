"""Catalog tables, the run ledger and the quarantine table."""

from loadbay.warehouse.database import Warehouse
from loadbay.warehouse.layers import ServingTable
from loadbay.warehouse.ledger import Ledger
from loadbay.warehouse.quarantine import Quarantine
from loadbay.warehouse.run_store import RunStore
from loadbay.warehouse.tables import AtomicTable, Buckets, Table
from loadbay.warehouse.text_tables import TextTable

__all__ = [
    "AtomicTable",
    "Buckets",
    "Ledger",
    "Quarantine",
    "RunStore",
    "ServingTable",
    "Table",
    "TextTable",
    "Warehouse",
]
