"""Declared schemas of the raw inventory tables, as the collectors export them.

The jobs read every table with these schemas instead of inferring types, so
a changed export shows up as a missing column rather than as a silent type
change further down.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, L, D, TS = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CLUSTER_INFO = _schema(("Name", S), ("BillingFunction", S), ("HighAvailability", S), ("Datacenter", S))

COMPANY_MASTER = _schema(("sys_id", S), ("name", S), ("cluster", S), ("company_code", S))

HOST_INFO = _schema(
    ("HostName", S), ("HostCluster", S), ("NumCPU", S), ("Manufacturer", S), ("Model", S),
    ("CpuNum", I), ("CpuCore", I), ("ESXVersion", S), ("MemoryMB", L),
)

HOST_HBA = _schema(("HostName", S), ("Device", S), ("WorldwideName", S), ("Status", S), ("Type", S))

DATASTORE_INFO = _schema(
    ("Name", S), ("Address", S), ("Capacity", L), ("FreeSpace", L), ("FreePct", I), ("Type", S),
)

VM_INFO = _schema(
    ("VMName", S), ("PowerState", S), ("TemplateFlag", S), ("ConfigStatus", S), ("ChangeVersion", S),
    ("CreateDate", TS), ("CPUs", I), ("Memory", L), ("BootTime", TS), ("NICs", I),
    ("MinRequiredEVC", S), ("PrimaryIPAddress", S), ("ResourcePool", S), ("Folder", S), ("Version", S),
    ("Path", S), ("DataCenter", S), ("Cluster", S), ("NumVirtualDisks", I), ("InUseFlag", S),
    ("VMMonitoring", S), ("Network1", S), ("ObjectID", S), ("ConnectionState", S), ("GuestState", S),
    ("HostName", S), ("OS", S), ("OSTools", S), ("VISDKServer", S), ("Tag_Environment", S),
    ("Tag_Location", S), ("Tag_Monitoring", S), ("Tag_Customer", S), ("VM_Unshared", L),
    ("VM_Memory", L), ("VM_Provisioned", L),
)

VM_DISK = _schema(("VMName", S), ("Disk", S), ("DiskCapacity", L), ("Thin", S), ("DiskPath", S))

VM_CONFIG = _schema(("VMName", S), ("CoresPerSocket", I), ("Sockets", I), ("ToolsVersion", S), ("ToolsStatus", S))

VM_NETWORK = _schema(
    ("VMName", S), ("Adapter", S), ("NetworkName", S), ("IPv4Address", S), ("MacAddress", S), ("Connected", S),
)

CI_INVENTORY = _schema(
    ("sys_id", S), ("name", S), ("ci_class", S), ("company", S), ("environment", S),
    ("display_company", S), ("user_company", S), ("InstallStatus", S), ("ProjectRef", S),
    ("HighAvailability", S), ("VM_CPUs", S), ("VM_Memory_GB", S), ("CheckedOutDate", TS),
    ("HardwareStatus", S), ("CreatedDate", TS), ("SupportGroup", S),
)

SERVICE_RECORDS = _schema(
    ("ServerName", S), ("AppName", S), ("ServiceName", S), ("ServiceID", S), ("ChildServiceRef", S),
    ("ParentServiceRef", S), ("AppID", S), ("AppClassName", S), ("AppSubtype", S),
    ("ServiceCriticality", S), ("ParentOfferingID", S), ("ServiceSysID", S),
)

SUSTAINABILITY_READINGS = _schema(
    ("reading_id", L), ("resource_name", S), ("reading_time", TS), ("ingested_at", TS),
    ("energy_kwh", D), ("carbon_kg", D), ("unit", S), ("source_system", S),
)

SERVICE_OFFERINGS = _schema(
    ("OfferingID", S), ("OfferingName", S), ("ServiceTier", S), ("OfferingStatus", S), ("MonthlyPrice", D),
)

VM_HISTORY = _schema(
    ("ImportDate", TS), ("VMName", S), ("PowerState", S), ("CPUs", I), ("VM_Memory_GB", L), ("VM_Provisioned_GB", L),
    ("Cluster", S), ("VMHost", S), ("OS", S), ("ToolsVersion", S), ("Server_HardwareStatus", S),
)

INVENTORY_SCHEMAS: dict[str, StructType] = {
    "cluster_info": CLUSTER_INFO,
    "company_master": COMPANY_MASTER,
    "host_info": HOST_INFO,
    "host_hba": HOST_HBA,
    "datastore_info": DATASTORE_INFO,
    "vm_info": VM_INFO,
    "vm_disk": VM_DISK,
    "vm_config": VM_CONFIG,
    "vm_network": VM_NETWORK,
    "ci_inventory": CI_INVENTORY,
    "service_records": SERVICE_RECORDS,
    "sustainability_readings": SUSTAINABILITY_READINGS,
}

# All tables that jobs load: the inventory exports, the service catalogue and the stored inventory slices.
TABLE_SCHEMAS = INVENTORY_SCHEMAS | {"service_offerings": SERVICE_OFFERINGS, "vm_history": VM_HISTORY}

# The 53 published columns of the VM inventory snapshot, in order.
VM_INVENTORY_COLUMNS = [
    "ImportDate", "VMName", "PowerState", "TemplateFlag", "ConfigStatus", "ChangeVersion", "CreateDate",
    "CPUs", "Memory", "BootTime", "NICs", "MinRequiredEVC", "PrimaryIPAddress", "ResourcePool", "Folder",
    "Version", "Path", "DataCenter", "Cluster", "NumVirtualDisks", "InUseFlag", "VMHost", "OS", "OSTools",
    "VMMonitoring", "Network1", "ObjectID", "ConnectionState", "GuestState", "VISDKServer",
    "Tag_Environment", "Tag_Location", "Tag_Monitoring", "Tag_Customer", "VM_Unshared_GB", "VM_Memory_GB",
    "VM_Provisioned_GB", "DiskCapacity_GB", "CPUCoresPerSocket", "CPUSockets", "DatastoreAddress",
    "DatastoreCapacity_GB", "DatastoreFreeSpace_GB", "DatastoreFreePct", "Bay", "NetworkIP", "ToolsVersion",
    "ClusterBillingFunction", "ClusterHighAvailability", "Server_CheckedOutDate", "Server_HardwareStatus",
    "Server_CreatedDate", "Server_SupportGroup",
]
