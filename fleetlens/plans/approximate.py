"""Approximate reports for very large exports: sketches instead of exact distinct counts and sorts.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's percentile summaries or KLL sketches.  All of them are mergeable
aggregates: each task builds a fixed-size summary and only summaries are
shuffled, however the rows are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.keys import name_key
from fleetlens.operators.dedupe import dedupe_vms
from fleetlens.sources.tables import Tables

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_vms_per_cluster(vm_info: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct VM names per hypervisor cluster (all export rows)."""
    return (vm_info.groupBy(name_key("Cluster").alias("_ck"))
            .agg(F.min("Cluster").alias("Cluster"),
                 F.approx_count_distinct(name_key("VMName"), rsd).cast("double").alias("vms_estimate"))
            .drop("_ck"))


def approx_vm_memory_quantiles_per_cluster(vm_info: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of VM memory (MiB) per hypervisor cluster."""
    q = F.percentile_approx("VM_Memory", [0.5, 0.9, 0.99], accuracy)
    per = (dedupe_vms(vm_info).where(F.col("VM_Memory").isNotNull())
           .groupBy(name_key("Cluster").alias("_ck"))
           .agg(F.min("Cluster").alias("Cluster"), F.count("*").alias("vm_count"), q.alias("_q")))
    return per.select("Cluster", "vm_count", *[F.col("_q")[i].cast("bigint").alias(n)
                                               for i, n in enumerate(["p50_mib", "p90_mib", "p99_mib"])])


def approx_heavy_hitter_resources(readings: DataFrame, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Resources producing at least ``min_share`` of all readings, found in one aggregation with bounded memory.

    At most ``1 / min_share`` resources qualify, and a frequent-items sketch of
    ``tracked`` counters ranks twice as many.  Resources a little below the
    share may appear too.
    """
    name = name_key("resource_name")
    top = F.expr(f"approx_top_k(_name, {int(2 / min_share)}, {tracked})")
    found = readings.select(name.alias("_name")).agg(F.filter(top, lambda t: t["item"].isNotNull()).alias("top"), F.count("*").alias("n"))
    share = F.col("t.count") / F.col("n")
    return (found.select(F.explode("top").alias("t"), "n").where(share >= min_share * 0.9)
            .select(F.col("t.item").alias("resource"), share.alias("share_estimate")))


def approx_daily_active_resources(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day: readings (exact) and the approximate number of distinct resources reporting."""
    return (readings.groupBy(F.to_date("reading_time").alias("day"))
            .agg(F.count("*").alias("readings"),
                 F.approx_count_distinct(name_key("resource_name"), rsd).cast("double").alias("resources_estimate")))


def run_approx_distinct_vms_per_cluster(spark: SparkSession, source: str | None) -> DataFrame:
    return approx_distinct_vms_per_cluster(Tables(spark, source).vm_info)


def run_approx_vm_memory_quantiles_per_cluster(spark: SparkSession, source: str | None) -> DataFrame:
    return approx_vm_memory_quantiles_per_cluster(Tables(spark, source).vm_info)


def run_approx_heavy_hitter_resources(spark: SparkSession, source: str | None) -> DataFrame:
    return approx_heavy_hitter_resources(Tables(spark, source).sustainability_readings)


def run_approx_daily_active_resources(spark: SparkSession, source: str | None) -> DataFrame:
    return approx_daily_active_resources(Tables(spark, source).sustainability_readings)
