"""Hand-derived cases for the six core jobs, on small tables built here (names and values are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.text import project_id
from fleetlens.operators.lookup import one_row_lookup
from fleetlens.plans.services import offerings_of, services_with_offering
from fleetlens.plans.adapters import hba_attribute_rows, host_hba_pivot
from fleetlens.plans.chargeback import cost_allocation_by_client
from fleetlens.plans.inventory import inventory_changes, vm_inventory
from fleetlens.plans.projects import project_resources
from fleetlens.plans.services import unique_services
from fleetlens.plans.sustainability import sustainability_mapping
from tests.rows import collect, table


def test_adapter_pivot_orders_slots_as_text_and_drops_empty_rows(spark):
    hba = table(spark, "host_hba", [
        {"HostName": "h1", "Device": "vmhba2", "WorldwideName": "w2", "Status": "online"},
        {"HostName": "h1", "Device": "vmhba10", "WorldwideName": "w10"},
        {"HostName": "h1", "WorldwideName": "w0", "Status": "offline"},
        {"HostName": "h2", "Device": "vmhba1", "WorldwideName": "w1", "Status": "online"},
        {"HostName": "h3"},
    ])
    wide = host_hba_pivot(hba)
    assert wide.columns[:4] == ["HostName", "vHBADevice_1", "vHBAWorldwideName_1", "vHBAStatus_1"]
    assert len(wide.columns) == 10
    assert collect(wide) == [
        ("h1", None, "w0", "offline", "vmhba10", "w10", None, "vmhba2", "w2", "online"),
        ("h2", "vmhba1", "w1", "online", None, None, None, None, None, None),
    ]
    long = hba_attribute_rows(hba)
    assert long.count() == 12
    spread = {(r.HostName, r.Col): r.Value for r in long.collect()}
    for row in wide.collect():
        for col in wide.columns[1:]:
            assert spread.get((row.HostName, col)) == row[col]


def test_unique_services_keeps_lowest_sys_id_null_first(spark):
    services = table(spark, "service_records", [
        {"ServerName": "s1", "AppName": "a1", "ServiceName": "web", "ServiceSysID": "b"},
        {"ServerName": "S1", "AppName": "a1", "ServiceName": "web ", "ServiceSysID": "a"},
        {"ServerName": "s2", "AppName": None, "ServiceName": "db", "ServiceSysID": "c"},
        {"ServerName": "s2", "AppName": None, "ServiceName": "db", "ServiceSysID": None},
        {"ServerName": "s2", "AppName": None, "ServiceName": "db", "ServiceSysID": None},
    ])
    kept = unique_services(services)
    assert collect(kept, "ServerName", "ServiceName", "ServiceSysID") == [("S1", "web ", "a"), ("s2", "db", None)]
    assert collect(unique_services(kept)) == collect(kept)


def test_sustainability_mapping_prefers_server_owner_and_keeps_fan_out(spark):
    companies = table(spark, "company_master", [
        {"sys_id": "c0", "name": "Hosting", "company_code": "HOST0"},
        {"sys_id": "c1", "name": "Acme", "cluster": "North"},
        {"sys_id": "c2", "name": "Beta", "cluster": "South"},
        {"sys_id": "c3", "name": "Gamma", "cluster": None},
    ])
    ci = table(spark, "ci_inventory", [
        {"sys_id": "1", "ci_class": "hardware", "name": "r1", "company": "c1"},
        {"sys_id": "2", "ci_class": "hardware", "name": "r2", "company": "c1"},
        {"sys_id": "3", "ci_class": "hardware", "name": "r3", "company": "c1"},
        {"sys_id": "4", "ci_class": "hardware", "name": "r6", "company": "c1"},
        {"sys_id": "5", "ci_class": "hardware", "name": "R6 ", "company": "c2"},
        {"sys_id": "6", "ci_class": "server", "name": "r2", "company": "c0", "environment": "shared",
         "display_company": "Acme", "user_company": "Beta"},
        {"sys_id": "7", "ci_class": "server", "name": "r3", "company": "c0", "environment": "Production",
         "display_company": "Gamma", "user_company": "Beta"},
        {"sys_id": "8", "ci_class": "server", "name": "r4", "company": "c0", "environment": "Shared",
         "display_company": "Acme", "user_company": None},
    ])
    readings = table(spark, "sustainability_readings", [
        {"reading_id": i, "resource_name": f"r{i}", "energy_kwh": 1.0} for i in range(1, 7)] + [
        {"reading_id": 7, "resource_name": None, "energy_kwh": 1.0}])
    got = collect(sustainability_mapping(readings, ci, companies), "resource_name", "Client", "Cluster")
    assert got == [
        (None, None, None),
        ("r1", "Acme", "North"),
        ("r2", "Beta", "South"),
        ("r3", "Gamma", "North"),
        ("r4", None, None),
        ("r5", None, None),
        ("r6", "Acme", "North"),
        ("r6", "Beta", "South"),
    ]


def test_vm_inventory_dedup_lookups_and_gb_truncation(spark):
    vm_info = table(spark, "vm_info", [
        {"VMName": "v1", "PowerState": "poweredOff", "HostName": "esx1.example.net", "Path": "[ds1] v1/v1.vmx", "VM_Memory": 1024},
        {"VMName": "v1", "PowerState": "poweredOn", "HostName": "esx2.example.net", "Path": "[ds1] v1/v1.vmx", "VM_Memory": 1536},
        {"VMName": " v1", "PowerState": "poweredOn", "HostName": "esx3", "Path": "v1.vmx", "VM_Memory": 512},
        {"VMName": "v2", "PowerState": "poweredOn", "HostName": "esx1.example.net", "Path": "[ds1] v2/v2.vmx", "VM_Memory": 4096},
        {"VMName": "V2 ", "PowerState": "suspended", "HostName": "esx4.example.net", "Path": "[ds9] v2/v2.vmx", "VM_Memory": 4096},
    ])
    vm_disk = table(spark, "vm_disk", [{"VMName": "v1", "Disk": "Hard disk 2", "DiskCapacity": 40960},
                                       {"VMName": "V1", "Disk": "Hard disk 1", "DiskCapacity": 10240}])
    stores = table(spark, "datastore_info", [
        {"Name": "DS1", "Address": "naa.600601601234567890ABCDEF", "Capacity": 2097152, "FreeSpace": 524288, "FreePct": 25}])
    empty = {n: table(spark, n, []) for n in ["vm_config", "vm_network", "cluster_info", "ci_inventory"]}
    inv = vm_inventory(vm_info, vm_disk, empty["vm_config"], stores, empty["vm_network"], empty["cluster_info"],
                       empty["ci_inventory"], as_of=dt.datetime(2026, 7, 1, 6, 0))
    assert len(inv.columns) == 53
    got = collect(inv, "VMName", "PowerState", "VMHost", "VM_Memory_GB", "DiskCapacity_GB", "DatastoreCapacity_GB", "Bay")
    assert got == [
        ("V2", "suspended", "ESX4", 4, None, None, None),
        ("v1", "poweredOn", None, 0, None, None, None),
        ("v1", "poweredOn", "ESX2", 1, 10, 2048, "90AB"),
    ]
    assert {r.ImportDate for r in inv.collect()} == {dt.datetime(2026, 7, 1, 6, 0)}


def test_project_ids_and_totals(spark):
    rows = [
        ("a-b-c-P1-01", "0", "2", "4.0", "Installed"),
        ("x-y-z-P1-01 ", "0", " 4", "8.5", "Installed"),
        ("a-b-c-P1-01", "1", "8", "16", "Installed"),
        ("a-b-c-P1-01", "1", "8", "16", "Retired "),
        ("a-b-c-P1-01", "1", "8", "16", None),
        (None, "2", "1", "1", "Installed"),
        ("a-b", "N/A", "", "unknown", "Installed"),
    ]
    ci = table(spark, "ci_inventory", [
        {"sys_id": str(i), "ci_class": "server", "ProjectRef": p, "HighAvailability": h, "VM_CPUs": c,
         "VM_Memory_GB": m, "InstallStatus": s} for i, (p, h, c, m, s) in enumerate(rows)])
    assert collect(project_resources(ci)) == [
        (None, None, 0, None), ("-", None, 1, 1.0), ("P1-01", "Bisite", 8, 16.0), ("P1-01", "Monosite", 6, 12.5)]
    refs = spark.createDataFrame([("a-b-c-d-e",), ("a-b-c-d-e-f",), ("a-b-c",), (None,), ("a",), ("a-b",), ("a-b-c-d",)], "r string")
    assert [r[0] for r in refs.select(project_id("r")).collect()] == ["d-e", "d-e-f", "a-b-c", "-", None, None, None]


def test_vm_inventory_without_lookup_tables_has_typed_null_columns(spark):
    vm_info = table(spark, "vm_info", [{"VMName": "v1", "PowerState": "poweredOn", "HostName": "esx1.example.net"}])
    inv = vm_inventory(vm_info, None, None, None, None, None, None, as_of="2026-07-01 00:00:00")
    full = vm_inventory(vm_info, *[table(spark, n, []) for n in ["vm_disk", "vm_config", "datastore_info", "vm_network",
                                                                  "cluster_info", "ci_inventory"]],
                        as_of="2026-07-01 00:00:00")
    assert inv.schema == full.schema
    assert collect(inv) == collect(full)


def test_lookup_with_a_custom_order_keeps_one_whole_row(spark):
    disks = table(spark, "vm_disk", [{"VMName": "v1", "Disk": "Hard disk 1", "DiskCapacity": 10},
                                     {"VMName": "V1 ", "Disk": "Hard disk 2", "DiskCapacity": 90},
                                     {"VMName": "v2", "Disk": "Hard disk 1", "DiskCapacity": None}])
    biggest = one_row_lookup(disks, "VMName", "_vk", {"Disk": F.col("Disk"), "GB": F.col("DiskCapacity")},
                             order=[F.col("DiskCapacity").desc_nulls_last()])
    assert collect(biggest) == [("v1", "Hard disk 2", 90), ("v2", "Hard disk 1", None)]


def test_pivot_with_too_few_slots_fails_instead_of_dropping_adapters(spark):
    hba = table(spark, "host_hba", [{"HostName": "h1", "Device": f"vmhba{i}"} for i in range(3)])
    assert len(host_hba_pivot(hba, slots=3).columns) == 10
    with pytest.raises(Exception, match="more than 2 adapters"):
        host_hba_pivot(hba, slots=2).collect()


def test_pivot_of_a_host_with_very_many_adapters(spark):
    hba = table(spark, "host_hba", [{"HostName": "h1", "Device": f"vmhba{i:03d}"} for i in range(300)])
    row = host_hba_pivot(hba).first()
    assert len(row) == 901 and row["vHBADevice_300"] == "vmhba299"


def test_offering_attributes(spark):
    rows = [{"ParentOfferingID": "o1", "ServerName": n, "AppID": "a", "ServiceCriticality": c}
            for n, c in (("srv1", "4 - not critical"), ("SRV1 ", "1 - most critical"), ("srv2", None))]
    got = services_with_offering(table(spark, "service_records", rows), offerings_of(table(spark, "service_records", rows)))
    assert {(r.OfferingServices, r.OfferingServers, r.OfferingTopCriticality) for r in got.collect()} == {(3, 2, "1 - most critical")}


def test_cost_allocation_splits_a_vm_between_companies_sharing_a_name(spark):
    vms = table(spark, "vm_info", [
        {"VMName": "v1", "PowerState": "poweredOn", "CPUs": 2, "VM_Memory": 4096, "VM_Provisioned": 0, "Cluster": "c1"},
        {"VMName": "v2", "PowerState": "poweredOn", "CPUs": 4, "VM_Memory": 0, "VM_Provisioned": 0, "Cluster": "c2"},
        {"VMName": "v3", "PowerState": "poweredOff", "CPUs": 1, "VM_Memory": 0, "VM_Provisioned": 0, "Cluster": "c1"}])
    companies = table(spark, "company_master", [{"sys_id": "a", "name": "Acme"}, {"sys_id": "b", "name": "ACME "},
                                                {"sys_id": "c", "name": "Beta"}])
    ci = table(spark, "ci_inventory", [
        {"sys_id": "1", "ci_class": "server", "name": "v1", "display_company": "acme"},
        {"sys_id": "2", "ci_class": "server", "name": "V2", "display_company": "Beta"}])
    clusters = table(spark, "cluster_info", [{"Name": "c1", "HighAvailability": "1"}, {"Name": "c2", "HighAvailability": "0"}])
    rates = {"vcpu": 10.0, "memory_gb": 1.0, "provisioned_gb": 0.0}
    got = {r.Client: (r.vms_allocated, r.cost) for r in
           cost_allocation_by_client(vms, ci, companies, clusters, rates, dual_site_factor=2.0).collect()}
    assert got == {"Acme": (0.5, 24.0), "ACME ": (0.5, 24.0), "Beta": (1.0, 40.0), None: (1.0, 20.0)}


def test_cost_allocation_falls_back_to_the_hardware_owner(spark):
    vms = table(spark, "vm_info", [{"VMName": f"v{i}", "CPUs": 1, "Cluster": "c1"} for i in range(1, 6)])
    companies = table(spark, "company_master", [{"sys_id": "a", "name": "Acme"}, {"sys_id": "b", "name": "Beta"}])
    ci = table(spark, "ci_inventory", [
        {"sys_id": "1", "ci_class": "server", "name": "v1", "display_company": "Acme"},
        {"sys_id": "2", "ci_class": "hardware", "name": "v1", "company": "b"},
        {"sys_id": "3", "ci_class": "hardware", "name": "V2 ", "company": "B"},
        {"sys_id": "4", "ci_class": "server", "name": "v3", "display_company": "unknown"},
        {"sys_id": "5", "ci_class": "hardware", "name": "v3", "company": "a"},
        {"sys_id": "0", "ci_class": "hardware", "name": "v4"},
        {"sys_id": "6", "ci_class": "hardware", "name": "v4", "company": "b"}])
    got = {r.Client: r.vms_allocated for r in cost_allocation_by_client(vms, ci, companies, table(spark, "cluster_info", [])).collect()}
    assert got == {"Acme": 2.0, "Beta": 2.0, None: 1.0}


def test_inventory_changes_between_two_snapshots(spark):
    def snapshot(rows, stamp):
        vm_info = table(spark, "vm_info", rows)
        return vm_inventory(vm_info, None, None, None, None, None, None, as_of=stamp)

    before = snapshot([{"VMName": "v1", "ObjectID": "vm-1", "CPUs": 2, "PowerState": "poweredOn"},
                       {"VMName": "v2", "ObjectID": "vm-2", "CPUs": 4, "PowerState": "poweredOn"},
                       {"VMName": "v3", "ObjectID": "vm-3", "CPUs": 1}], "2026-01-01 00:00:00")
    after = snapshot([{"VMName": "V1 ", "ObjectID": "vm-1", "CPUs": 2, "PowerState": "poweredOn"},
                      {"VMName": "v2", "ObjectID": "vm-2", "CPUs": 8, "PowerState": "poweredOff"},
                      {"VMName": "v4", "ObjectID": "vm-4", "CPUs": 1}], "2026-02-01 00:00:00")
    got = {r.ObjectID: (r.change, r.changed_columns) for r in inventory_changes(before, after).collect()}
    assert got == {"vm-2": ("changed", ["PowerState", "CPUs"]), "vm-3": ("removed", []), "vm-4": ("added", [])}
