"""Capacity, clean-up and coverage reports against results worked out by hand; all names and sizes are made up."""

from __future__ import annotations

import datetime as dt

from fleetlens.operators.dedupe import distinct_rows
from fleetlens.plans import inventory, services, sustainability
from tests.rows import collect, table

GB = 1024
ON = {"PowerState": "poweredOn"}


def fleet(spark):
    """Two clusters: c1 with hosts of 64 and 32 GB, c2 with one of 16 GB; the host export repeats h1."""
    hosts = table(spark, "host_info", [
        {"HostCluster": "c1", "HostName": "h1.example", "MemoryMB": 64 * GB, "ESXVersion": "8.0", "NumCPU": "16"},
        {"HostCluster": "C1 ", "HostName": "H1.example", "MemoryMB": 60 * GB, "ESXVersion": "8.0", "NumCPU": "16"},
        {"HostCluster": "c1", "HostName": "h2.example", "MemoryMB": 32 * GB, "ESXVersion": "7.0", "NumCPU": "8"},
        {"HostCluster": "c2", "HostName": "h3.example", "MemoryMB": 16 * GB, "ESXVersion": "7.0", "NumCPU": " 4"}])
    vms = table(spark, "vm_info", [
        {"VMName": "a", "HostName": "h1.example", "Cluster": "c1", "VM_Memory": 24 * GB, "CPUs": 8, **ON},
        {"VMName": "b", "HostName": "h1.example", "Cluster": "C1", "VM_Memory": 8 * GB, "CPUs": 24, **ON},
        {"VMName": "c", "HostName": "h3.example", "Cluster": "c2", "VM_Memory": 4 * GB, "CPUs": 2, **ON},
        {"VMName": "d", "HostName": "h2.example", "Cluster": "c1", "VM_Memory": 99 * GB, "CPUs": 4, "PowerState": "poweredOff"},
        {"VMName": "e", "HostName": "h9.example", "Cluster": "c9", "VM_Memory": 2 * GB, "CPUs": 1, **ON}])
    return hosts, vms


def test_references_to_services_that_do_not_exist(spark):
    records = table(spark, "service_records", [
        {"ServiceID": "S1", "ParentServiceRef": None, "ChildServiceRef": "S2"}, {"ServiceID": "S2", "ParentServiceRef": "S1", "ChildServiceRef": "S8"},
        {"ServiceID": "S3", "ParentServiceRef": "S9", "ChildServiceRef": "S8"}, {"ServiceID": "S4", "ParentServiceRef": "s1"}])
    assert collect(services.dangling_service_references(records), "ServiceID", "missing") == [("S2", ["child"]), ("S3", ["child", "parent"]), ("S4", ["parent"])]


def test_days_without_readings(spark):
    """Day 1 is full, day 2 has one hour twice, day 3 none, day 4 one."""
    hours = [dt.datetime(2026, 1, 1, h) for h in range(24)] + [dt.datetime(2026, 1, 2, 5), dt.datetime(2026, 1, 2, 5, 30), dt.datetime(2026, 1, 4, 7)]
    readings = table(spark, "sustainability_readings", [
        {"reading_id": i, "resource_name": "Vm1" if i % 2 else "vm1 ", "reading_time": t, "ingested_at": t, "energy_kwh": 1.0, "carbon_kg": 0.5, "unit": "kWh", "source_system": "s"}
        for i, t in enumerate(hours)])
    found = sustainability.resource_reading_gaps(readings).collect()
    assert [tuple(r)[1:] for r in found] == [(dt.date(2026, 1, 1), dt.date(2026, 1, 4), 3, 1, 2)]


def test_every_lookup_of_the_inventory(spark):
    """One VM with a row in each lookup table, matched whatever the case, and one without any."""
    created = dt.datetime(2020, 5, 1)
    vms = table(spark, "vm_info", [{"VMName": "Web1 ", "Path": "[ds1] web1/web1.vmx", "Cluster": "c1"}, {"VMName": "bare"}])
    config = table(spark, "vm_config", [{"VMName": "web1", "CoresPerSocket": 4, "Sockets": 2, "ToolsVersion": "12345", "ToolsStatus": "toolsOk"}])
    network = table(spark, "vm_network", [{"VMName": "WEB1", "Adapter": "nic1", "IPv4Address": "192.0.2.7"}])
    listed = table(spark, "cluster_info", [{"Name": "C1 ", "BillingFunction": "Shared", "HighAvailability": "1"}])
    items = table(spark, "ci_inventory", [
        {"sys_id": "1", "name": "web1", "ci_class": "server", "HardwareStatus": "in use", "SupportGroup": "Unix", "CreatedDate": created, "CheckedOutDate": created},
        {"sys_id": "0", "name": "web1", "ci_class": "hardware", "HardwareStatus": "spare"}])
    found = inventory.vm_inventory(vms, None, config, None, network, listed, items, as_of="2026-07-01 00:00:00")
    columns = ["CPUCoresPerSocket", "CPUSockets", "ToolsVersion", "NetworkIP", "ClusterBillingFunction", "ClusterHighAvailability",
               "Server_HardwareStatus", "Server_SupportGroup", "Server_CreatedDate", "Server_CheckedOutDate"]
    assert collect(found, "VMName", *columns) == [("Web1", 4, 2, "12345", "192.0.2.7", "Shared", "1", "in use", "Unix", created, created), ("bare", *[None] * 10)]


def test_exact_repeats_of_vm_rows_go(spark):
    vms = table(spark, "vm_info", [{"VMName": "a", "CPUs": 1}] * 3 + [{"VMName": "a", "CPUs": 2}, {"VMName": "A", "CPUs": 1}])
    assert collect(distinct_rows(vms), "VMName", "CPUs") == [("A", 1), ("a", 1), ("a", 2)]
