"""Writing job results.

Outputs are Parquet tables in a shared folder that every executor can reach.
Jobs that need a place of their own take it from the session's
``spark.checkpoint.dir`` (see :func:`shared_dir`), so a cluster run never
writes to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When the setting is absent and Spark runs in local mode (a single machine,
    as in tests), a fresh folder is created and registered; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="fleetlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared checkpoint folder for one job's outputs."""
    return "/".join([checkpoint_root(spark), "fleetlens", *parts])


def source_tag(source: str | None) -> str:
    """Short stable tag of an input location, so outputs of different inputs never mix."""
    return hashlib.sha1((source or "catalog").encode()).hexdigest()[:12]


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Fully replaces the table at ``path`` with ``df`` and returns the stored table.

    Spark's overwrite clears the target and commits the new files through its
    output committer, so a rerun after a stopped write leaves exactly one
    complete copy.  The result is read back, which also cuts the lineage.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_slices(df: DataFrame, path: str, slice_column: str) -> None:
    """Writes ``df`` into a table partitioned by ``slice_column``, replacing only its slices.

    Dynamic partition overwrite stages the new files and swaps in only the
    partitions present in ``df``; other slices are never touched, even when the
    run stops part-way.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(slice_column)
       .parquet(path))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Registers ``df`` as a temporary view, evaluated afresh on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
