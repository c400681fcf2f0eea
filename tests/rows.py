"""Building small inventory tables in tests: rows as dicts, absent columns NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.schemas import TABLE_SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, f"{name} has no columns {unknown}"
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def collect(df: DataFrame, *cols: str) -> list[tuple]:
    """Rows of ``cols`` (all columns if none), sorted with NULLs first."""
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=lambda r: [(v is not None, v) for v in r])
