"""The VM inventory snapshot: deduplicated VMs enriched from seven lookups.

The snapshot keeps one VM export row per VM name, attaches disk, CPU layout,
tools, network, datastore, cluster and CMDB lifecycle data, and is written as
a table that each run replaces.  A history variant keeps one dated slice per
run.  The five lookups keyed by VM name share the VM side's partitioning, so
the VMs shuffle once for deduplication and the lookups join without moving
them again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.keys import name_key
from fleetlens.functions.text import datastore_name, gb, short_host, storage_bay
from fleetlens.operators.dedupe import dedupe_vms
from fleetlens.operators.lookup import attach, one_row_lookup
from fleetlens.sources.publishing import publish_bucketed
from fleetlens.sources.schemas import VM_INVENTORY_COLUMNS
from fleetlens.sources.sinks import replace_table, shared_dir, source_tag
from fleetlens.sources.tables import Tables

SLICE = "snapshot_slice"
#: Tables that the inventory matches by VM name, and their name column.
KEYED_TABLES = {"vm_info": "VMName", "vm_disk": "VMName", "vm_config": "VMName", "vm_network": "VMName", "ci_inventory": "name"}

# The snapshot stated in DuckDB SQL over the raw tables, for checking the job;
# {as_of} stands for the snapshot time.
VM_INVENTORY_SQL = """\
WITH vms AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(VMName)) ORDER BY PowerState DESC NULLS LAST, VMName ASC NULLS LAST, TemplateFlag ASC NULLS LAST, ConfigStatus ASC NULLS LAST, ChangeVersion ASC NULLS LAST, CreateDate ASC NULLS LAST, CPUs ASC NULLS LAST, Memory ASC NULLS LAST, BootTime ASC NULLS LAST, NICs ASC NULLS LAST, MinRequiredEVC ASC NULLS LAST, PrimaryIPAddress ASC NULLS LAST, ResourcePool ASC NULLS LAST, Folder ASC NULLS LAST, Version ASC NULLS LAST, Path ASC NULLS LAST, DataCenter ASC NULLS LAST, Cluster ASC NULLS LAST, NumVirtualDisks ASC NULLS LAST, InUseFlag ASC NULLS LAST, VMMonitoring ASC NULLS LAST, Network1 ASC NULLS LAST, ObjectID ASC NULLS LAST, ConnectionState ASC NULLS LAST, GuestState ASC NULLS LAST, HostName ASC NULLS LAST, OS ASC NULLS LAST, OSTools ASC NULLS LAST, VISDKServer ASC NULLS LAST, Tag_Environment ASC NULLS LAST, Tag_Location ASC NULLS LAST, Tag_Monitoring ASC NULLS LAST, Tag_Customer ASC NULLS LAST, VM_Unshared ASC NULLS LAST, VM_Memory ASC NULLS LAST, VM_Provisioned ASC NULLS LAST) AS _rn FROM vm_info) WHERE _rn = 1),
disk AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(VMName)) ORDER BY Disk ASC NULLS LAST, DiskCapacity ASC NULLS LAST, Thin ASC NULLS LAST, DiskPath ASC NULLS LAST) AS _rn FROM vm_disk) WHERE _rn = 1),
cfg AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(VMName)) ORDER BY CoresPerSocket ASC NULLS LAST, Sockets ASC NULLS LAST, ToolsVersion ASC NULLS LAST, ToolsStatus ASC NULLS LAST) AS _rn FROM vm_config) WHERE _rn = 1),
net AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(VMName)) ORDER BY Adapter ASC NULLS LAST, NetworkName ASC NULLS LAST, IPv4Address ASC NULLS LAST, MacAddress ASC NULLS LAST, Connected ASC NULLS LAST) AS _rn FROM vm_network) WHERE _rn = 1),
srv AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(name)) ORDER BY sys_id ASC NULLS LAST, ci_class ASC NULLS LAST, company ASC NULLS LAST, environment ASC NULLS LAST, display_company ASC NULLS LAST, user_company ASC NULLS LAST, InstallStatus ASC NULLS LAST, ProjectRef ASC NULLS LAST, HighAvailability ASC NULLS LAST, VM_CPUs ASC NULLS LAST, VM_Memory_GB ASC NULLS LAST, CheckedOutDate ASC NULLS LAST, HardwareStatus ASC NULLS LAST, CreatedDate ASC NULLS LAST, SupportGroup ASC NULLS LAST) AS _rn FROM (SELECT * FROM ci_inventory WHERE ci_class = 'server')) WHERE _rn = 1),
ds AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(Name)) ORDER BY Address ASC NULLS LAST, Capacity ASC NULLS LAST, FreeSpace ASC NULLS LAST, FreePct ASC NULLS LAST, Type ASC NULLS LAST) AS _rn FROM datastore_info) WHERE _rn = 1),
cl AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(Name)) ORDER BY BillingFunction ASC NULLS LAST, HighAvailability ASC NULLS LAST, Datacenter ASC NULLS LAST) AS _rn FROM cluster_info) WHERE _rn = 1)
SELECT CAST('{as_of}' AS TIMESTAMP) AS ImportDate, trim(v.VMName) AS VMName, v.PowerState, v.TemplateFlag, v.ConfigStatus, v.ChangeVersion, v.CreateDate, v.CPUs, v.Memory, v.BootTime, v.NICs, v.MinRequiredEVC, v.PrimaryIPAddress, v.ResourcePool, v.Folder, v.Version, v.Path, v.DataCenter, v.Cluster, v.NumVirtualDisks, v.InUseFlag, CASE WHEN instr(v.HostName, '.') > 0 THEN upper(split_part(v.HostName, '.', 1)) END AS VMHost, v.OS, v.OSTools, v.VMMonitoring, v.Network1, v.ObjectID, v.ConnectionState, v.GuestState, CASE WHEN instr(v.VISDKServer, '.') > 0 THEN upper(split_part(v.VISDKServer, '.', 1)) END AS VISDKServer, v.Tag_Environment, v.Tag_Location, v.Tag_Monitoring, v.Tag_Customer, v.VM_Unshared // 1024 AS VM_Unshared_GB, v.VM_Memory // 1024 AS VM_Memory_GB, v.VM_Provisioned // 1024 AS VM_Provisioned_GB, disk.DiskCapacity // 1024 AS DiskCapacity_GB, cfg.CoresPerSocket AS CPUCoresPerSocket, cfg.Sockets AS CPUSockets, ds.Address AS DatastoreAddress, ds.Capacity // 1024 AS DatastoreCapacity_GB, ds.FreeSpace // 1024 AS DatastoreFreeSpace_GB, ds.FreePct AS DatastoreFreePct, substring(ds.Address, 21, 4) AS Bay, net.IPv4Address AS NetworkIP, cfg.ToolsVersion, cl.BillingFunction AS ClusterBillingFunction, cl.HighAvailability AS ClusterHighAvailability, srv.CheckedOutDate AS Server_CheckedOutDate, srv.HardwareStatus AS Server_HardwareStatus, srv.CreatedDate AS Server_CreatedDate, srv.SupportGroup AS Server_SupportGroup
FROM vms v
LEFT JOIN disk ON lower(rtrim(disk.VMName)) = lower(rtrim(v.VMName))
LEFT JOIN cfg ON lower(rtrim(cfg.VMName)) = lower(rtrim(v.VMName))
LEFT JOIN net ON lower(rtrim(net.VMName)) = lower(rtrim(v.VMName))
LEFT JOIN srv ON lower(rtrim(srv.name)) = lower(rtrim(v.VMName))
LEFT JOIN ds ON lower(rtrim(ds.Name)) = lower(rtrim((CASE WHEN instr(v.Path, '[') > 0 AND instr(v.Path, ']') > instr(v.Path, '[') THEN substring(v.Path, instr(v.Path, '[') + 1, instr(v.Path, ']') - instr(v.Path, '[') - 1) END)))
LEFT JOIN cl ON lower(rtrim(cl.Name)) = lower(rtrim(v.Cluster))
"""


def server_items(ci_inventory: DataFrame) -> DataFrame:
    """CMDB configuration items of the server class."""
    return ci_inventory.where(F.col("ci_class") == "server")


def hardware_items(ci_inventory: DataFrame) -> DataFrame:
    """CMDB configuration items of the hardware class."""
    return ci_inventory.where(F.col("ci_class") == "hardware")


def import_stamp(as_of: dt.datetime | str | None) -> Column:
    """ImportDate: the given as-of time, or one current local time for the whole query."""
    if as_of is None:
        return F.localtimestamp()
    text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def _enrich(vms: DataFrame, source: DataFrame | None, name_col: str, key_alias: str,
            assignments: dict[str, Column], types: dict[str, str]) -> DataFrame:
    """Attaches one lookup; without a source table the columns are typed NULLs."""
    if source is None:
        return vms.withColumns({c: F.lit(None).cast(types[c]) for c in assignments})
    return attach(vms, one_row_lookup(source, name_col, key_alias, assignments), key_alias)


def enrich_disk(vms: DataFrame, vm_disk: DataFrame | None) -> DataFrame:
    """DiskCapacity_GB of one disk of the VM (the least disk row), not the sum of its disks."""
    return _enrich(vms, vm_disk, "VMName", "_vk", {"DiskCapacity_GB": gb("DiskCapacity")}, {"DiskCapacity_GB": "bigint"})


def enrich_cpu(vms: DataFrame, vm_config: DataFrame | None) -> DataFrame:
    """CPU layout and guest tools version from the VM's configuration row."""
    return _enrich(vms, vm_config, "VMName", "_vk", {
        "CPUCoresPerSocket": F.col("CoresPerSocket"), "CPUSockets": F.col("Sockets"),
        "ToolsVersion": F.col("ToolsVersion")},
        {"CPUCoresPerSocket": "int", "CPUSockets": "int", "ToolsVersion": "string"})


def enrich_network(vms: DataFrame, vm_network: DataFrame | None) -> DataFrame:
    """NetworkIP: the IPv4 address of the VM's least adapter row."""
    return _enrich(vms, vm_network, "VMName", "_vk", {"NetworkIP": F.col("IPv4Address")}, {"NetworkIP": "string"})


def enrich_lifecycle(vms: DataFrame, ci_inventory: DataFrame | None) -> DataFrame:
    """Lifecycle columns of the VM's CMDB server item, prefixed ``Server_``."""
    items = None if ci_inventory is None else server_items(ci_inventory)
    return _enrich(vms, items, "name", "_vk", {
        "Server_CheckedOutDate": F.col("CheckedOutDate"), "Server_HardwareStatus": F.col("HardwareStatus"),
        "Server_CreatedDate": F.col("CreatedDate"), "Server_SupportGroup": F.col("SupportGroup")},
        {"Server_CheckedOutDate": "timestamp_ntz", "Server_HardwareStatus": "string",
         "Server_CreatedDate": "timestamp_ntz", "Server_SupportGroup": "string"})


def enrich_datastore(vms: DataFrame, datastore_info: DataFrame | None) -> DataFrame:
    """Address, sizes (GiB), free percentage and storage bay of the datastore named in the VM's path."""
    return _enrich(vms, datastore_info, "Name", "_dk", {
        "DatastoreAddress": F.col("Address"), "DatastoreCapacity_GB": gb("Capacity"),
        "DatastoreFreeSpace_GB": gb("FreeSpace"), "DatastoreFreePct": F.col("FreePct"),
        "Bay": storage_bay("Address")},
        {"DatastoreAddress": "string", "DatastoreCapacity_GB": "bigint", "DatastoreFreeSpace_GB": "bigint",
         "DatastoreFreePct": "int", "Bay": "string"})


def enrich_cluster(vms: DataFrame, cluster_info: DataFrame | None) -> DataFrame:
    """Billing function and availability flag of the VM's listed cluster."""
    return _enrich(vms, cluster_info, "Name", "_ck", {
        "ClusterBillingFunction": F.col("BillingFunction"), "ClusterHighAvailability": F.col("HighAvailability")},
        {"ClusterBillingFunction": "string", "ClusterHighAvailability": "string"})


def vm_inventory(vm_info: DataFrame, vm_disk: DataFrame | None, vm_config: DataFrame | None,
                 datastore_info: DataFrame | None, vm_network: DataFrame | None, cluster_info: DataFrame | None,
                 ci_inventory: DataFrame | None, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The enriched VM snapshot, 53 columns, one row per VM name.

    Names match ignoring case and trailing spaces; the published VMName is
    trimmed only at the end, so names differing by a leading space stay two
    rows.  Every lookup contributes one whole row per key; no match gives
    NULL, and a lookup table passed as None leaves its columns NULL.
    """
    vms = (dedupe_vms(vm_info, "_vk")
           .withColumn("_dk", name_key(datastore_name("Path")))
           .withColumn("_ck", name_key("Cluster")))
    vms = enrich_lifecycle(enrich_network(enrich_cpu(enrich_disk(vms, vm_disk), vm_config), vm_network), ci_inventory)
    vms = enrich_cluster(enrich_datastore(vms, datastore_info), cluster_info)
    derived = {
        "ImportDate": import_stamp(as_of),
        "VMName": F.trim("VMName"),
        "VMHost": short_host("HostName"),
        "VISDKServer": short_host("VISDKServer"),
        "VM_Unshared_GB": gb("VM_Unshared"),
        "VM_Memory_GB": gb("VM_Memory"),
        "VM_Provisioned_GB": gb("VM_Provisioned"),
    }
    return vms.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in VM_INVENTORY_COLUMNS])


def append_inventory_slice(snapshot: DataFrame, history_path: str, slice_label: str) -> DataFrame:
    """Stores ``snapshot`` as the slice ``slice_label`` of the history table and returns that slice.

    Each slice is a folder of its own, as of a table partitioned by slice.
    Other slices stay untouched; writing the same label again replaces the
    slice, also by an empty one.
    """
    return replace_table(snapshot, f"{history_path}/{SLICE}={slice_label}")


def inventory_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """VMs added, removed or changed between two inventory snapshots (for example two history slices).

    A VM is identified by its name (ignoring case and trailing spaces) and its
    ObjectID, so a VM registered again under a new id counts as removed and
    added.  ``changed_columns`` lists, in snapshot order, the columns whose
    values differ (NULL equal to NULL); ImportDate is not compared.
    """
    compared = [c for c in VM_INVENTORY_COLUMNS if c not in ("ImportDate", "VMName", "ObjectID")]

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(name_key("VMName").alias("_k"), F.col("ObjectID").alias("_id"),
                         F.struct(*["VMName", *compared]).alias(tag))

    both = side(previous, "_old").join(side(current, "_new"), ["_k", "_id"], "full")
    diffs = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c))
                                      for c in compared]))
    change = (F.when(F.col("_old").isNull(), F.lit("added")).when(F.col("_new").isNull(), F.lit("removed"))
              .when(F.size(diffs) > 0, F.lit("changed")))
    return (both.select(F.coalesce("_new.VMName", "_old.VMName").alias("VMName"), F.col("_id").alias("ObjectID"),
                        change.alias("change"),
                        F.when(change == "changed", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .where(F.col("change").isNotNull()))


def inventory_by_billing_function(inventory: DataFrame) -> DataFrame:
    """VM count, vCPUs and memory of the inventory per cluster billing function."""
    return inventory.groupBy("ClusterBillingFunction").agg(
        F.count("*").alias("vm_count"),
        F.sum("CPUs").cast("bigint").alias("vcpus"),
        F.coalesce(F.sum("VM_Memory_GB"), F.lit(0)).cast("bigint").alias("memory_gb"))


def inventory_snapshot(t: Tables, as_of: dt.datetime | str | None) -> DataFrame:
    """The snapshot over a set of loaded tables."""
    return vm_inventory(t.vm_info, t.vm_disk, t.vm_config, t.datastore_info, t.vm_network, t.cluster_info,
                        t.ci_inventory, as_of)


def store_in_buckets(t: Tables, prefix: str, buckets: int, folder: str) -> None:
    """Stores the tables that the inventory matches by VM name in ``buckets`` of the comparison key, as ``<prefix><table>``.

    For estates whose exports are read often: :func:`bucketed_inventory` then
    deduplicates and enriches all VMs without moving them.
    """
    for name, column in KEYED_TABLES.items():
        rows = server_items(t.ci_inventory) if name == "ci_inventory" else getattr(t, name)
        publish_bucketed(rows.withColumn("_vk", name_key(column)), f"{prefix}{name}", "_vk", buckets, folder)


def bucketed_inventory(t: Tables, prefix: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The snapshot over the tables of :func:`store_in_buckets`; datastores and clusters come from ``t``."""
    keyed = {name: t.spark.table(f"{prefix}{name}") for name in KEYED_TABLES}
    return vm_inventory(datastore_info=t.datastore_info, cluster_info=t.cluster_info, as_of=as_of, **keyed)


def run_vm_inventory(spark: SparkSession, source: str | None, as_of: dt.datetime | str | None = None,
                     target: str | None = None) -> DataFrame:
    """Builds the snapshot and replaces the stored table; returns the stored rows."""
    stamp = as_of or dt.datetime.now().replace(microsecond=0)
    path = target or shared_dir(spark, "vm_inventory", source_tag(source))
    return replace_table(inventory_snapshot(Tables(spark, source), stamp), path)


def run_vm_inventory_history_append(spark: SparkSession, source: str | None,
                                    as_of: dt.datetime | str | None = None,
                                    target: str | None = None) -> DataFrame:
    """Adds (or replaces) this run's dated slice of the inventory history; returns the slice."""
    stamp = dt.datetime.fromisoformat(str(as_of)) if as_of else dt.datetime.now().replace(microsecond=0)
    label = stamp.isoformat().replace(":", "-")
    path = target or shared_dir(spark, "vm_inventory_history", source_tag(source))
    return append_inventory_slice(inventory_snapshot(Tables(spark, source), stamp), path, label)


def billing_view(vm_info: DataFrame, cluster_info: DataFrame) -> DataFrame:
    """The inventory columns that billing reports read, without the lookups they do not need.

    Lookups never add or remove inventory rows, so the deduplicated VMs with
    the cluster lookup give exactly the inventory's rows for these columns.
    """
    vms = dedupe_vms(vm_info, "_vk").withColumn("_ck", name_key("Cluster"))
    return enrich_cluster(vms, cluster_info).select(
        "ClusterBillingFunction", "CPUs", gb("VM_Memory").alias("VM_Memory_GB"))


def run_vm_inventory_by_billing_function(spark: SparkSession, source: str | None) -> DataFrame:
    t = Tables(spark, source)
    return inventory_by_billing_function(billing_view(t.vm_info, t.cluster_info))
