"""The asset register: one row per name found in any source, with what the others know about it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import host_short_name
from fleetlens.plans.projects import project_ids
from fleetlens.plans.sustainability import REPORT_COLUMNS, ci_owner_resolution, clean_readings
from fleetlens.sources.tables import Tables

KINDS = ["vm", "host", "cmdb", "other"]
FACTS = {"cluster": "string", "server_client": "string", "hardware_client": "string", "project": "string", "services": "bigint", "energy": "double"}


def asset_name(c: str) -> Column:
    """Text before the first dot in lower case, without surrounding spaces."""
    return F.lower(F.trim(host_short_name(c)))


def asset_register(vm_info: DataFrame, host_info: DataFrame, ci_inventory: DataFrame, companies: DataFrame, services: DataFrame,
                   readings: DataFrame) -> DataFrame:
    """Every VM, host, CMDB item, service's server and metered resource with its clusters, clients, projects, services and energy.

    Each source is reduced per name and contributes one kind of fact; a single
    aggregation over all of them builds the rows, so no source is joined with
    another and a name that is common in one of them is no burden.
    """
    def facts(df: DataFrame, kind: str, column: str, **known: Column) -> DataFrame:
        values = [known.get(fact, F.lit(None)).cast(dtype).alias(fact) for fact, dtype in FACTS.items()]
        return df.select(asset_name(column).alias("name"), F.lit(KINDS.index(kind)).alias("kind"), *values).where(F.col("name").isNotNull())

    def tidy(c: str) -> Column:
        return F.lower(F.trim(c))

    names = ci_inventory.select("sys_id", "name")
    owners = ci_owner_resolution(ci_inventory, companies).join(names, "sys_id")
    projects = project_ids(ci_inventory).where("LIOS != '-'").join(names, "sys_id")
    distinct_services = services.select(asset_name("ServerName").alias("server"), "ServiceID").distinct().groupBy("server").agg(F.count("ServiceID").alias("n"))
    energy = clean_readings(readings, REPORT_COLUMNS).groupBy("resource_name").agg(F.sum("energy_kwh").alias("kwh"))
    everything = reduce(DataFrame.unionByName, [
        facts(vm_info, "vm", "VMName", cluster=tidy("Cluster")).distinct(),
        facts(host_info, "host", "HostName", cluster=tidy("HostCluster")).distinct(),
        facts(owners, "cmdb", "name", server_client=F.when(F.col("ci_class") == "server", F.col("company_name")),
              hardware_client=F.when(F.col("ci_class") == "hardware", F.col("company_name"))),
        facts(projects, "cmdb", "name", project=F.col("LIOS")),
        facts(distinct_services, "other", "server", services=F.col("n")),
        facts(energy, "other", "resource_name", energy=F.col("kwh"))])
    sets = [F.sort_array(F.collect_set(c)).alias(c) for c in ("cluster", "server_client", "hardware_client", "project")]
    found = everything.groupBy("name").agg(F.min("kind").alias("kind"), *sets, F.coalesce(F.sum("services"), F.lit(0)).alias("services"),
                                           F.coalesce(F.sum("energy"), F.lit(0.0)).alias("energy_kwh"))
    return found.select("name", F.element_at(F.array(*[F.lit(k) for k in KINDS]), F.col("kind") + 1).alias("kind"), F.col("cluster").alias("clusters"),
                        F.when(F.size("server_client") > 0, F.col("server_client")).otherwise(F.col("hardware_client")).alias("clients"),
                        F.col("project").alias("projects"), "services", "energy_kwh")


def run_asset_register(spark: SparkSession, source: str | None) -> DataFrame:
    t = Tables(spark, source)
    return asset_register(t.vm_info, t.host_info, t.ci_inventory, t.company_master, t.service_records, t.sustainability_readings)
