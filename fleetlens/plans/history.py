"""Reports over the stored inventory history: changes, periods without change, and memory growth.

The history holds one slice per import, all rows with one ImportDate.  Each
slice is first cut to one row per VM.  A VM's rows then stand in the order of
the slices, and every report compares them with their neighbours in a single
pass, however many slices there are.  All steps share one partitioning by VM
and one sort by VM and ImportDate, so a task holds its rows in memory once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlens.functions.keys import asc_nulls_last, name_key
from fleetlens.operators.dedupe import keep_first
from fleetlens.sources.schemas import VM_HISTORY
from fleetlens.sources.tables import Tables

STATE = [f.name for f in VM_HISTORY.fields if f.name not in ("ImportDate", "VMName")]
TEXTS = {f.name for f in VM_HISTORY.fields if f.dataType.typeName() == "string"}
MIN_GROWTH_GB_PER_DAY = 1e-6


def slices(history: DataFrame) -> DataFrame:
    """One row per slice: its number from 1, the next slice's date and its place in time.

    ``off_mean`` is the slice's distance in days from the mean of all slices,
    ``spread`` the sum of their squares and ``slices`` their number.
    """
    dates = history.select("ImportDate").where(F.col("ImportDate").isNotNull()).distinct()
    # One row per import, so one task orders them.
    in_order, everything = Window.orderBy("ImportDate"), Window.partitionBy(F.lit(0))
    days = F.timestamp_diff("MICROSECOND", F.min("ImportDate").over(everything), "ImportDate") / F.lit(86_400e6)
    numbered = dates.select("ImportDate", F.row_number().over(in_order).alias("slice"), F.lead("ImportDate").over(in_order).alias("next_date"), days.alias("_days"))
    placed = numbered.withColumn("off_mean", F.col("_days") - F.avg("_days").over(everything))
    return placed.select("ImportDate", "slice", "next_date", "off_mean", F.sum(F.col("off_mean") * F.col("off_mean")).over(everything).alias("spread"),
                         F.count("*").over(everything).alias("slices"))


def vm_states(history: DataFrame) -> DataFrame:
    """One row per slice and VM, with the slice's columns and ``vm``, the name in lower case without surrounding spaces.

    The greatest PowerState wins, NULL last; ties go to the least row by the
    other columns, NULLs last.
    """
    named = history.withColumn("vm", F.lower(F.trim("VMName"))).where(F.col("vm").isNotNull()).repartition("vm")
    order = [F.col("PowerState").desc_nulls_last(), *asc_nulls_last(STATE[1:])]
    return keep_first(named, [F.col("vm"), F.col("ImportDate")], order).join(F.broadcast(slices(history)), "ImportDate")


def _by_vm() -> WindowSpec:
    """A VM's slices in time, the order in which :func:`vm_states` leaves its rows, so windows over it sort nothing."""
    return Window.partitionBy("vm").orderBy("ImportDate")


def _compared(states: DataFrame) -> DataFrame:
    """Adds ``is_next`` (the VM was in the slice before), ``differing`` (columns that differ from there) and ``next_slice``."""
    def differs(c: str) -> Column:
        old, new = F.col(f"_before.{c}"), F.col(c)
        return ~(name_key(old).eqNullSafe(name_key(new)) if c in TEXTS else old.eqNullSafe(new))

    return (states.withColumn("_before", F.lag(F.struct("slice", *STATE)).over(_by_vm())).withColumn("next_slice", F.lead("slice").over(_by_vm()))
            .withColumn("is_next", F.coalesce(F.col("_before.slice") == F.col("slice") - 1, F.lit(False)))
            .withColumn("differing", F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in sorted(STATE)]))))


def vm_inventory_changes(history: DataFrame) -> DataFrame:
    """VMs added, removed or changed from each slice to the next, with the names of the changed columns.

    Text counts as equal ignoring case and trailing spaces, NULL only to NULL.
    """
    found = _compared(vm_states(history))
    none = F.array().cast("array<string>")

    def event(date: str, change: str, columns: Column) -> Column:
        return F.struct(F.col(date).alias("ImportDate"), F.lit(change).alias("change"), columns.alias("changed_columns"))

    arrival = (F.when(~F.col("is_next") & (F.col("slice") > 1), event("ImportDate", "added", none))
               .when(F.col("is_next") & (F.size("differing") > 0), event("ImportDate", "changed", F.col("differing"))))
    departure = F.when(F.col("next_date").isNotNull() & ~F.col("next_slice").eqNullSafe(F.col("slice") + 1), event("next_date", "removed", none))
    return (found.select("vm", F.explode(F.array_compact(F.array(arrival, departure))).alias("e"))
            .select("e.ImportDate", F.col("vm").alias("VMName"), "e.change", "e.changed_columns"))


def vm_state_periods(history: DataFrame) -> DataFrame:
    """The history compacted into periods of successive slices in which a VM did not change.

    ``valid_to`` is the date of the slice after the period, NULL while it lasts;
    the other columns are those of the period's first slice.
    """
    begins = ~F.col("is_next") | (F.size("differing") > 0)
    found = _compared(vm_states(history)).select("vm", "ImportDate", "next_date", *STATE, begins.alias("begins"))
    # Of each period only the first and the last row stay, so the row after a first one is its period's last.
    edges = found.withColumn("ends", F.coalesce(F.lead("begins").over(_by_vm()), F.lit(True))).where(F.col("begins") | F.col("ends"))
    valid_to = F.when(F.col("ends"), F.col("next_date")).otherwise(F.lead("next_date").over(_by_vm()))
    return edges.withColumn("valid_to", valid_to).where("begins").select(F.col("vm").alias("VMName"), F.col("ImportDate").alias("valid_from"), "valid_to", *STATE)


def cluster_memory_forecast(history: DataFrame, host_info: DataFrame) -> DataFrame:
    """Growth of VM memory per hypervisor cluster, and the days until it exceeds the memory of its hosts.

    The trend is the least-squares line through all slices of the history; a
    slice without VMs of the cluster counts as 0.  Since such slices add
    nothing to the sums, slope and mean come from one aggregation of the VMs.
    ``days_left`` is NULL for clusters that don't grow or have no known host.
    """
    memory = F.coalesce(F.col("VM_Memory_GB"), F.lit(0))
    per_cluster = (vm_states(history).withColumn("_ck", name_key("Cluster")).where(F.col("_ck").isNotNull()).groupBy("_ck")
                   .agg((F.sum(memory * F.col("off_mean")) / F.nullif(F.max("spread"), F.lit(0.0))).alias("growth_gb_per_day"),
                        (F.sum(memory) / F.max("slices")).alias("_mean"),
                        F.sum(F.when(F.col("next_date").isNull(), memory).otherwise(0)).alias("latest_memory_gb")))
    last = slices(history).where(F.col("next_date").isNull()).agg(F.max("off_mean")).scalar()
    hosts = (host_info.select(name_key("HostCluster").alias("_ck"), name_key("HostName").alias("_hk"), "MemoryMB").groupBy("_ck", "_hk")
             .agg(F.max("MemoryMB").alias("_mb")).groupBy("_ck").agg((F.sum("_mb") / F.lit(1024.0)).alias("_gb")))
    physical, growth = F.coalesce(F.col("_gb"), F.lit(0.0)), F.col("growth_gb_per_day")
    left = (physical - F.col("_mean") - growth * last) / growth
    return per_cluster.join(hosts, "_ck", "left").select(
        F.col("_ck").alias("Cluster"), "growth_gb_per_day", F.col("latest_memory_gb").cast("bigint").alias("latest_memory_gb"), physical.alias("physical_gb"),
        F.when((physical != 0) & (growth > MIN_GROWTH_GB_PER_DAY), F.greatest(left, F.lit(0.0))).alias("days_left"))


def run_vm_inventory_changes(spark: SparkSession, source: str | None) -> DataFrame:
    return vm_inventory_changes(Tables(spark, source).vm_history)


def run_vm_state_periods(spark: SparkSession, source: str | None) -> DataFrame:
    return vm_state_periods(Tables(spark, source).vm_history)


def run_cluster_memory_forecast(spark: SparkSession, source: str | None) -> DataFrame:
    t = Tables(spark, source)
    return cluster_memory_forecast(t.vm_history, t.host_info)
