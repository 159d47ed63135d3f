"""Spark reader configuration for files and connector-backed systems."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay.operators.delimited import LINE_COLUMN

_FILE_FORMATS = ("avro", "binaryFile", "csv", "json", "orc", "parquet", "text", "xml")


@dataclass(frozen=True)
class Dataset:
    """Arguments for a ``DataFrameReader``. No I/O happens until :meth:`load` is called.

    ``path`` may be a glob, such as ``dwd.db/booking*``. An explicit ``schema`` skips schema
    inference. ``options`` may contain credentials, so it is omitted from ``repr`` to keep them out
    of logs.
    """

    format: str
    path: str | None = None
    schema: StructType | str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def text(cls, path: str) -> Dataset:
        """Create a dataset of lines from plain or compressed text files, optionally partitioned."""
        return cls("text", path, f"{LINE_COLUMN} string")

    @classmethod
    def json_lines(cls, path: str, schema: StructType | str | None = None) -> Dataset:
        """Create a dataset for a collection or index export. Malformed JSON lines fail the read."""
        return cls("json", path, schema, {"mode": "FAILFAST"})

    @classmethod
    def mongodb(
        cls,
        uri: str,
        database: str,
        collection: str,
        schema: StructType | str | None = None,
    ) -> Dataset:
        """Create a dataset for a MongoDB collection. Its connector must be on the classpath."""
        options = {
            "connection.uri": uri,
            "database": database,
            "collection": collection,
        }
        return cls("mongodb", None, schema, options)

    @classmethod
    def elasticsearch(
        cls,
        nodes: str,
        index: str,
        schema: StructType | str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> Dataset:
        """Create a dataset for an Elasticsearch index. Its connector must be on the classpath."""
        reader_options = {"es.nodes": nodes, **(options or {})}
        return cls("org.elasticsearch.spark.sql", index, schema, reader_options)

    @property
    def is_live(self) -> bool:
        """Whether the data is read from a live system through a connector instead of from files."""
        return self.format not in _FILE_FORMATS

    def load(self, spark: SparkSession) -> DataFrame:
        """Load the dataset as a DataFrame."""
        return spark.read.load(self.path, self.format, self.schema, **self.options)
