"""What depends on running hosts and VMs: impact of a host's outage, and retired items that are still in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.keys import name_key
from fleetlens.functions.text import short_host
from fleetlens.operators.dedupe import dedupe_vms
from fleetlens.plans.services import service_hierarchy_closure
from fleetlens.plans.sustainability import REPORT_COLUMNS, clean_readings
from fleetlens.sources.sinks import checkpoint_root
from fleetlens.sources.tables import Tables

MOST_CRITICAL = "1 - most critical"
#: From so many members in one range of 32,768 services on, a set travels as a bitmap of 4 KB.
BITMAP_MEMBERS = 1024


def running_vms(vm_info: DataFrame) -> DataFrame:
    """Deduplicated VMs that are powered on: the name, and VMHost as in the inventory."""
    return dedupe_vms(vm_info).where(F.col("PowerState") == "poweredOn").select("VMName", short_host("HostName").alias("VMHost"))


def stopped_services(vm_info: DataFrame, services: DataFrame) -> DataFrame:
    """(VMHost, ServiceID, critical) of the services recorded on a host or on one of its running VMs."""
    vms = running_vms(vm_info).where(F.col("VMHost").isNotNull())
    servers = vms.select("VMHost", name_key("VMName").alias("_vk")).union(vms.select("VMHost", name_key("VMHost"))).distinct()
    critical = F.coalesce(F.col("ServiceCriticality") == MOST_CRITICAL, F.lit(False))
    records = (services.select(name_key("ServerName").alias("_vk"), "ServiceID", critical.alias("critical"))
               .where(F.col("_vk").isNotNull() & F.col("ServiceID").isNotNull())
               .groupBy("_vk", "ServiceID").agg(F.max("critical").alias("critical")))
    return servers.join(records, "_vk").groupBy("VMHost", "ServiceID").agg(F.max("critical").alias("critical"))


def merged_set_sizes(owners: DataFrame, members: DataFrame, owner: str, key: str, member: str,
                     bitmap_members: int = BITMAP_MEMBERS) -> DataFrame:
    """Per ``owner`` the exact number of distinct members (``count``) of all sets that it holds.

    ``owners`` lists distinct (owner, key) pairs and ``members`` distinct (key,
    member) pairs.  Members are numbered.  A large set, as of a service that a
    tenth of all others depend on, is packed into bitmaps before it meets its
    owners, so it isn't repeated member by member for each of them.  Small sets
    stay rows, which are counted where no bitmap of the owner holds them.
    """
    checkpoint_root(members.sparkSession)
    numbers = members.select(member).distinct().withColumn("_n", F.monotonically_increasing_id() + 1).checkpoint()
    placed = (members.join(numbers, member)
              .select(key, F.bitmap_bucket_number("_n").alias("_range"), F.bitmap_bit_position("_n").alias("_bit")))
    sizes = placed.groupBy(key, "_range").agg(F.count("*").alias("_size")).where(F.col("_size") >= bitmap_members).select(key, "_range")
    large = (placed.join(sizes, [key, "_range"]).groupBy(key, "_range").agg(F.bitmap_construct_agg("_bit").alias("_map")))
    maps = owners.select(owner, key).join(large, key).groupBy(owner, "_range").agg(F.bitmap_or_agg("_map").alias("_map"))
    small = owners.select(owner, key).join(placed.join(sizes, [key, "_range"], "left_anti"), key).select(owner, "_range", "_bit").distinct()
    byte = F.conv(F.hex(F.substring("_map", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1, cast(_bit % 8 as int))")) != 0, F.lit(False))
    extra = small.join(maps, [owner, "_range"], "left").where(~held).groupBy(owner).agg(F.count("*").alias("count"))
    return (maps.groupBy(owner).agg(F.sum(F.bitmap_count("_map")).alias("count")).unionByName(extra)
            .groupBy(owner).agg(F.sum("count").alias("count")))


def host_outage_impact(vm_info: DataFrame, services: DataFrame, bitmap_members: int = BITMAP_MEMBERS) -> DataFrame:
    """Per ESXi host its running VMs, the services that stop with it, the most critical ones, and all services affected.

    A service is affected if it stops or depends, directly or not, on one that
    does.
    """
    hosts = running_vms(vm_info).where(F.col("VMHost").isNotNull()).groupBy("VMHost").agg(F.count("*").alias("vms"))
    stopped = stopped_services(vm_info, services)
    counts = stopped.groupBy("VMHost").agg(F.count("*").alias("stopped_services"), F.count_if("critical").alias("critical_services"))
    dependents = service_hierarchy_closure(services).select(F.col("AncestorID").alias("ServiceID"), F.col("ServiceID").alias("member"))
    themselves = services.select("ServiceID", F.col("ServiceID").alias("member")).where(F.col("ServiceID").isNotNull())
    affected = merged_set_sizes(stopped, dependents.union(themselves).distinct(), "VMHost", "ServiceID", "member", bitmap_members)
    joined = hosts.join(counts, "VMHost", "left").join(affected.withColumnRenamed("count", "affected_services"), "VMHost", "left")
    return joined.select("VMHost", "vms", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                            for c in ("stopped_services", "critical_services", "affected_services")])


def retired_items_still_active(ci_inventory: DataFrame, vm_info: DataFrame, readings: DataFrame) -> DataFrame:
    """Retired CMDB items that run, host running VMs or report energy, with both figures.

    VMs and readings are counted per name before they meet the items.
    """
    retired = ci_inventory.where((name_key("InstallStatus") == "retired") & F.col("name").isNotNull())
    names = F.array_distinct(F.array_compact(F.array(name_key(F.trim("VMName")), name_key("VMHost"))))
    running = running_vms(vm_info).select(F.explode(names).alias("_nk")).groupBy("_nk").agg(F.count("*").alias("running_vms"))
    energy = (clean_readings(readings, REPORT_COLUMNS).groupBy(name_key("resource_name").alias("_nk"))
              .agg(F.count("*").alias("readings"), F.sum("energy_kwh").alias("energy_kwh"), F.max("reading_time").alias("last_reading")))
    found = retired.withColumn("_nk", name_key("name")).join(running, "_nk", "left").join(energy, "_nk", "left")
    return (found.where(F.col("running_vms").isNotNull() | F.col("readings").isNotNull())
            .select("sys_id", "name", "ci_class", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("running_vms", "readings")],
                    "energy_kwh", "last_reading"))


def run_host_outage_impact(spark: SparkSession, source: str | None) -> DataFrame:
    t = Tables(spark, source)
    return host_outage_impact(t.vm_info, t.service_records)


def run_retired_items_still_active(spark: SparkSession, source: str | None) -> DataFrame:
    t = Tables(spark, source)
    return retired_items_still_active(t.ci_inventory, t.vm_info, t.sustainability_readings)
