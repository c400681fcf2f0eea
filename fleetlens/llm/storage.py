"""Reading the corpus tables and storing intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.sinks import shared_dir
from fleetlens.sources.tables import table_path


def corpus_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name)).select(*columns)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once to the session's shared checkpoint folder and reads it back.

    This cuts the lineage like a checkpoint, survives lost executors, keeps
    columns prunable and tells the optimizer the real size.  Each call takes a
    folder of its own; the files go with the checkpoint folder.
    """
    path = shared_dir(df.sparkSession, "llm", f"{purpose}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
