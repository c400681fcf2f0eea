"""Loading the raw inventory tables.

A table is either a Parquet dataset ``<root>/<name>.parquet`` (one file or a
folder of part files) or, when no root is given, a table of the session
catalog.  Every table is read with its declared schema; columns are pruned and
filters pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.sources.schemas import TABLE_SCHEMAS


class MissingColumnsError(ValueError):
    """A source table lacks columns that the jobs read."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stored_columns(spark: SparkSession, root: str | None, name: str) -> list[str]:
    """Column names as stored, read from the file footers or the catalog only."""
    if root is None:
        return spark.table(name).columns
    return spark.read.parquet(table_path(root, name)).columns


def missing_columns(present: list[str], schema: StructType) -> list[str]:
    """Declared columns absent from ``present``, compared ignoring case, sorted."""
    have = {c.lower() for c in present}
    return sorted(f.name for f in schema.fields if f.name.lower() not in have)


def load_table(spark: SparkSession, root: str | None, name: str, check: bool = True) -> DataFrame:
    """Reads one inventory table with its declared schema.

    With ``check`` the stored columns are compared with the declared ones first,
    and a missing column raises :class:`MissingColumnsError` instead of turning
    into a column of NULLs.
    """
    schema = TABLE_SCHEMAS[name]
    if check:
        missing = missing_columns(stored_columns(spark, root, name), schema)
        if missing:
            raise MissingColumnsError(f"table {name} lacks required columns {missing}")
    if root is None:
        return spark.table(name).select(*schema.fieldNames())
    return spark.read.schema(schema).parquet(table_path(root, name))


class Tables:
    """Lazy access to the inventory tables under one root (or the catalog)."""

    def __init__(self, spark: SparkSession, root: str | None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.root, name)
        return self._cache[name]


def stream_table(spark: SparkSession, root: str, name: str, batch_bytes: int = 64 << 30) -> DataFrame:
    """Reads a Parquet table as a stream, in micro-batches of about ``batch_bytes`` of files.

    A table stored as a single file is streamed from its folder with a file
    name filter, since the file source watches folders.
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(root, name)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if [file.rsplit("/", 1)[-1] for file in files] == [f"{name}.parquet"]:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
