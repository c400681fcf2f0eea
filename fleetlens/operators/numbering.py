"""Numbering the rows of each group in order, without sending a hot group to one task.

Rows are range partitioned on (group, order), which cuts a big group into
consecutive slices on several tasks.  Each slice is numbered from a per-task
id, and the slice's offset is the number of rows of its group in earlier
slices, a small table of one row per (task, group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.sources.sinks import checkpoint_root


def number_rows(df: DataFrame, by: str, order: Sequence[Column], alias: str) -> DataFrame:
    """Adds ``alias`` = 1, 2, ... per group of ``by`` in ``order``, as ``row_number()`` would.

    NULL is a group of its own.  Rows equal in ``by`` and every ``order``
    column may be numbered in either order.
    """
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(F.col(by), *order).sortWithinPartitions(F.col(by), *order)
              .withColumn("_id", F.monotonically_increasing_id()).withColumn("_slice", F.spark_partition_id())
              .checkpoint())
    per_slice = ranged.groupBy("_slice", by).agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy(by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(F.col("_slice").alias("_s"), F.col(by).alias("_by"), "_first",
                               F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = ranged.join(offsets, (F.col("_slice") == F.col("_s")) & F.col(by).eqNullSafe(F.col("_by")))
    value = (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int")
    return numbered.select(*df.columns, value.alias(alias))
