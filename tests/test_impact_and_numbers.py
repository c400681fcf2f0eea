"""Outage impact, retired items, numbers stored as text and the fixed-width adapter pivot, on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.closure import transitive_closure
from fleetlens.plans import adapters, impact
from tests.rows import collect, table


def vm(name: str, host: str, state: str = "poweredOn") -> dict:
    return {"VMName": name, "HostName": host, "PowerState": state}


@pytest.mark.parametrize("bitmap_members", [1, 2, 1000])
def test_outage_impact_counts_each_service_once(spark, bitmap_members):
    """db carries app, app carries web, and web and mail depend on each other; the bitmap limit changes nothing."""
    vms = table(spark, "vm_info", [vm("vm1", "esx1.x"), vm("VM1 ", "esx1.x"), vm("vm2", "esx1.x"), vm("vm3", "esx2.x"), vm("off", "esx3.x", "poweredOff"),
                                   vm("vm4", "esx4.x"), vm("nohost", "plain")])
    records = [("vm1", "db", None, "1 - most critical"), ("VM2 ", "app", "db", "3 - low"), ("vm2", "app", "db", "3 - low"), ("vm3", "web", "app", None),
               ("vm3", "mail", "web", None), ("x", "web", "mail", None), ("esx2", "host agent", None, "1 - most critical"), ("off", "old", "db", None), (None, "lost", "db", None)]
    services = table(spark, "service_records", [dict(zip(("ServerName", "ServiceID", "ParentServiceRef", "ServiceCriticality"), r)) for r in records])
    assert collect(impact.host_outage_impact(vms, services, bitmap_members)) == [("ESX1", 2, 2, 1, 6), ("ESX2", 1, 3, 1, 3), ("ESX4", 1, 0, 0, 0)]


@pytest.mark.parametrize("bitmap_members", [1, 20, 10**6])
def test_merged_sets_are_counted_exactly(spark, bitmap_members):
    draw = random.Random(3)
    sets = {k: draw.sample(range(300), draw.choice([1, 5, 30, 250])) for k in range(40)}
    held = {o: draw.sample(range(40), draw.choice([1, 2, 6])) for o in range(25)}
    owners = spark.createDataFrame([(o, k) for o, keys in held.items() for k in keys], "owner int, key int")
    members = spark.createDataFrame([(k, f"m{m}") for k, ms in sets.items() for m in ms], "key int, member string")
    found = collect(impact.merged_set_sizes(owners, members, "owner", "key", "member", bitmap_members))
    assert found == [(o, len({m for k in keys for m in sets[k]})) for o, keys in held.items()]


def test_closure_doubles_its_reach_and_ends_on_cycles(spark):
    chain = [(f"n{i:02}", f"n{i + 1:02}") for i in range(13)] + [("n13", "n10"), ("n00", "n05")]
    found = {(r["node"], r["ancestor"]): r["depth"] for r in transitive_closure(spark.createDataFrame(chain, "child string, parent string")).collect()}
    parents: dict = {}
    for child, parent in chain:
        parents.setdefault(child, []).append(parent)
    expected = {}
    for start in parents:
        reached, level, depth = {}, parents[start], 1
        while level:
            reached |= {n: depth for n in level if n not in reached}
            level, depth = [p for n in set(level) for p in parents.get(n, []) if p not in reached], depth + 1
        expected |= {(start, n): d for n, d in reached.items()}
    assert found == expected


def test_retired_items_that_are_still_active(spark):
    items = [("1", "VM1", "hardware", "Retired"), ("2", "esx1 ", "server", "retired "), ("3", "vm1", "server", "Installed"), ("4", "array", "hardware", "retired"),
             ("5", "idle", "server", "retired"), ("6", None, "server", "retired"), ("7", "vm1", None, "retired")]
    ci = table(spark, "ci_inventory", [dict(zip(("sys_id", "name", "ci_class", "InstallStatus"), r)) for r in items])
    vms = table(spark, "vm_info", [vm("vm1", "ESX1.x"), vm("esx1", "esx1.x"), vm("idle", "esx9.x", "poweredOff")])
    hours = [(1, "array", 2.0, 5), (1, "array", 2.0, 5), (2, "ARRAY ", 1.5, 9), (3, "array", -1.0, 10), (4, "array", None, 11)]
    readings = table(spark, "sustainability_readings", [{"reading_id": i, "resource_name": n, "energy_kwh": e, "reading_time": dt.datetime(2026, 1, 1, h)} for i, n, e, h in hours])
    assert collect(impact.retired_items_still_active(ci, vms, readings)) == [
        ("1", "VM1", "hardware", 1, 0, None, None), ("2", "esx1 ", "server", 2, 0, None, None), ("4", "array", "hardware", 0, 2, 3.5, dt.datetime(2026, 1, 1, 9)),
        ("7", "vm1", None, 1, 0, None, None)]


def test_fixed_width_pivot_adds_pages(spark):
    devices = [("h1", f"vmhba{i}", f"w{i}", "online") for i in range(5)] + [("h1", None, "w", None), ("h1", None, None, None), ("h2", "", None, None), ("h3", None, None, None)]
    hba = table(spark, "host_hba", [dict(zip(("HostName", "Device", "WorldwideName", "Status"), r)) for r in devices])
    wide = adapters.host_hba_pivot_fixed_width(hba, slots=4)
    assert collect(wide, "HostName", "page", "vHBADevice_1", "vHBAWorldwideName_2", "vHBAStatus_3", "vHBADevice_4") == [
        ("h1", 1, None, "w0", "online", "vmhba2"), ("h1", 2, "vmhba3", "w4", None, None), ("h2", 1, "", None, None, None)]
    empty = adapters.host_hba_pivot_fixed_width(hba.where(F.lit(False)))
    assert empty.count() == 0 and len(empty.columns) == 50 and empty.columns[-1] == "vHBAStatus_16"
