"""Session settings the jobs are designed for.

:func:`configure` adds them to a ``SparkSession.Builder``; settings the caller
has already made are kept.  They switch on adaptive execution (runtime
broadcast decisions from measured sizes, partition coalescing, splitting of
skewed join partitions), size shuffle partitions by bytes rather than by a
fixed count, and keep streaming state in RocksDB on local disk instead of the
executor heap, so the set of seen reading ids can grow with the stream.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, overrides: dict[str, str] | None = None,
              cluster_cores: int | None = None) -> SparkSession.Builder:
    """Adds the recommended settings (and ``overrides``) to ``builder``.

    With ``cluster_cores`` shuffles start from three partitions per core, and
    adaptive execution merges them down to the advisory partition size, so
    a partition stays near 128 MB whether a stage moves megabytes or terabytes.
    """
    settings = dict(RECOMMENDED)
    if cluster_cores:
        settings["spark.sql.shuffle.partitions"] = str(3 * cluster_cores)
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(3 * cluster_cores)
    for key, value in {**settings, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder
