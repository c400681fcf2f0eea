"""Chargeback and consolidation reports: cost per client and under-used VMs.

Both rest on the deduplicated VMs and on CMDB ownership.  The rates, factors
and thresholds are parameters of the jobs; the defaults are illustrative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.keys import name_key
from fleetlens.functions.text import gb
from fleetlens.operators.dedupe import dedupe_vms
from fleetlens.operators.lookup import attach, one_row_lookup
from fleetlens.plans.inventory import hardware_items, server_items
from fleetlens.plans.sustainability import REPORT_COLUMNS, clean_readings, server_owner_names
from fleetlens.plans.vm_reports import disk_totals_per_vm
from fleetlens.sources.tables import Tables

DEFAULT_RATES = {"vcpu": 10.0, "memory_gb": 2.0, "provisioned_gb": 0.05}
DUAL_SITE_FACTOR = 2.0


def vm_owners(vm_info: DataFrame, ci_inventory: DataFrame, companies: DataFrame) -> DataFrame:
    """Deduplicated VMs with their owning client and the weight of that ownership.

    The VM's CMDB server item is chosen as in the inventory (least row per
    name).  Where it gives no client, the least hardware item of that name
    with a known company does.  An owner may match several companies, which
    then share the VM equally (``_weight``), so allocated totals add up to the
    fleet's.
    """
    named = companies.where(F.col("name").isNotNull())
    by_name = named.groupBy(name_key("name").alias("_owner")).agg(F.collect_list("name").alias("_server_clients"))
    by_id = named.groupBy(name_key("sys_id").alias("_company")).agg(F.collect_list("name").alias("_hardware_clients"))
    server = one_row_lookup(server_owner_names(ci_inventory, companies), "name", "_vk", {"_owner": name_key("_owner")})
    owned = hardware_items(ci_inventory).join(by_id, name_key("company") == by_id["_company"], "left_semi")
    hardware = one_row_lookup(owned, "name", "_vk", {"_company": name_key("company")})
    vms = attach(attach(dedupe_vms(vm_info, "_vk"), server, "_vk"), hardware, "_vk")
    clients = F.coalesce("_server_clients", "_hardware_clients", F.array(F.lit(None).cast("string")))
    return (vms.join(by_name, "_owner", "left").join(by_id, "_company", "left").withColumn("_clients", clients)
            .withColumn("_weight", F.lit(1.0) / F.size("_clients")).withColumn("Client", F.explode("_clients")))


def cost_allocation_by_client(vm_info: DataFrame, ci_inventory: DataFrame, companies: DataFrame,
                              cluster_info: DataFrame, rates: dict[str, float] | None = None,
                              dual_site_factor: float = DUAL_SITE_FACTOR) -> DataFrame:
    """Monthly infrastructure cost allocated to clients from the VMs they own.

    A VM costs ``vcpu * CPUs + memory_gb * memory + provisioned_gb * storage``,
    multiplied by ``dual_site_factor`` on a dual-site cluster.  VMs without an
    owner are reported under a NULL client.  ``cost_share`` is each client's
    part of the whole fleet's cost.
    """
    r = {**DEFAULT_RATES, **(rates or {})}
    ha = one_row_lookup(cluster_info, "Name", "_ck", {"_ha": F.col("HighAvailability")})
    vms = attach(vm_owners(vm_info, ci_inventory, companies).withColumn("_ck", name_key("Cluster")), ha, "_ck")
    factor = F.when(F.col("_ha") == "1", F.lit(dual_site_factor)).otherwise(F.lit(1.0))
    unit = (F.lit(r["vcpu"]) * F.coalesce("CPUs", F.lit(0))
            + F.lit(r["memory_gb"]) * F.coalesce(gb("VM_Memory"), F.lit(0))
            + F.lit(r["provisioned_gb"]) * F.coalesce(gb("VM_Provisioned"), F.lit(0))) * factor
    per = (vms.groupBy("Client")
           .agg(F.count("*").alias("vm_rows"), F.sum(F.col("_weight")).alias("vms_allocated"),
                F.sum(F.col("CPUs") * F.col("_weight")).alias("vcpus"),
                F.sum(gb("VM_Memory") * F.col("_weight")).alias("memory_gb"),
                F.sum(unit * F.col("_weight")).alias("cost")))
    total = per.agg(F.sum("cost")).scalar()
    return per.withColumn("cost_share", F.when(total != 0, F.col("cost") / total))


def underused_vms(vm_info: DataFrame, vm_disk: DataFrame, ci_inventory: DataFrame, readings: DataFrame,
                  low_energy_fraction: float = 0.25, min_kwh_per_vcpu_reading: float | None = None) -> DataFrame:
    """Deduplicated VMs that look under-used, with the reasons, as consolidation candidates.

    Reasons: ``powered_off``; ``no_readings`` (powered on, but no energy
    reading names the VM); ``low_energy`` (powered on, with an average energy
    per reading and vCPU below a threshold: ``min_kwh_per_vcpu_reading`` if
    given, else ``low_energy_fraction`` of the fleet's median, so a fleet in
    which all VMs draw the same has none); ``retired_in_cmdb`` (its CMDB server
    item is retired although the VM still exists).
    """
    energy = (clean_readings(readings, REPORT_COLUMNS).groupBy(name_key("resource_name").alias("_vk"))
              .agg(F.count("*").alias("readings"), F.sum("energy_kwh").alias("energy_kwh")))
    status = one_row_lookup(server_items(ci_inventory), "name", "_vk", {"_status": name_key("InstallStatus")})
    vms = dedupe_vms(vm_info, "_vk")
    for side in (energy, status, disk_totals_per_vm(vm_disk)):
        vms = attach(vms, side, "_vk")
    per_vcpu = F.when(F.col("CPUs") > 0, F.col("energy_kwh") / F.col("readings") / F.col("CPUs"))
    on = F.col("PowerState") == "poweredOn"
    vms = vms.withColumn("kwh_per_vcpu_reading", per_vcpu)
    if min_kwh_per_vcpu_reading is None:
        threshold = vms.where(on).agg(low_energy_fraction * F.percentile_approx("kwh_per_vcpu_reading", 0.5)).scalar()
    else:
        threshold = F.lit(min_kwh_per_vcpu_reading)
    checks = [
        (F.col("PowerState") == "poweredOff", "powered_off"),
        (on & F.col("readings").isNull(), "no_readings"),
        (on & (F.col("kwh_per_vcpu_reading") < threshold), "low_energy"),
        (F.col("_status") == "retired", "retired_in_cmdb"),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(label)) for c, label in checks]))
    return (vms.select("VMName", "Cluster", "PowerState", "CPUs", gb("VM_Memory").alias("memory_gb"),
                       gb(F.coalesce("_disk", F.lit(0))).alias("disk_gb"),
                       F.coalesce("readings", F.lit(0)).alias("readings"), "energy_kwh", "kwh_per_vcpu_reading",
                       reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def run_cost_allocation_by_client(spark: SparkSession, source: str | None) -> DataFrame:
    t = Tables(spark, source)
    return cost_allocation_by_client(t.vm_info, t.ci_inventory, t.company_master, t.cluster_info)


def run_underused_vms(spark: SparkSession, source: str | None) -> DataFrame:
    t = Tables(spark, source)
    return underused_vms(t.vm_info, t.vm_disk, t.ci_inventory, t.sustainability_readings)
