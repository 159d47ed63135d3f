"""Built-in jobs and reports over the standard tables, each a function of ``(spark, data_dir)``.

They also serve as usage examples for the library. Queries that write data create a new warehouse
under the shared directory and return the stored rows. Where a result can be expressed in SQL, the
``<NAME>_SQL`` constant next to the function holds the DuckDB equivalent, and tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SHARED_MODULES = ("sql", "tables")


def all_queries() -> dict[str, Query]:
    """Discover the public functions in this package's query modules and return them by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        if module_info.name not in _SHARED_MODULES:
            module = importlib.import_module(f"{__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries
