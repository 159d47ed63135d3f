"""Data sources. Each source implements ``read(spark, window)``, which returns a lazy DataFrame."""

from loadbay.sources.dataset import Dataset
from loadbay.sources.documents import CollectionSource, SearchIndexSource
from loadbay.sources.logs import read_log_archive
from loadbay.sources.scripts import ScriptSource, TransformedSource
from loadbay.sources.tables import (
    CombinedSource,
    FolderShards,
    LabelledShards,
    PrefixedFolders,
    ShardedSource,
    TableSource,
)
from loadbay.sources.warehouse import (
    CatalogSource,
    DelimitedSource,
    ShardLayoutSource,
    WarehouseSource,
)

__all__ = [
    "CatalogSource",
    "CollectionSource",
    "CombinedSource",
    "Dataset",
    "DelimitedSource",
    "FolderShards",
    "LabelledShards",
    "PrefixedFolders",
    "ScriptSource",
    "SearchIndexSource",
    "ShardLayoutSource",
    "ShardedSource",
    "TableSource",
    "TransformedSource",
    "WarehouseSource",
    "read_log_archive",
]
