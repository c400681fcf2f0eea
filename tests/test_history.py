"""Inventory history reports on small slices, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import history
from fleetlens.sources.tables import Tables
from tests.conftest import tables_dir
from tests.rows import collect, table

DAYS = [dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 11), dt.datetime(2026, 1, 31)]


def slice_row(day: int, name: str, **values) -> dict:
    return {"ImportDate": DAYS[day], "VMName": name, "PowerState": "poweredOn", "CPUs": 2, "VM_Memory_GB": 8, "VM_Provisioned_GB": 50, "Cluster": "CL1",
            "VMHost": "ESX1", **values}


@pytest.fixture(scope="module")
def slices(spark):
    return table(spark, "vm_history", [
        slice_row(0, "steady"), slice_row(1, " STEADY ", Cluster="cl1 "), slice_row(2, "steady"),
        slice_row(0, "grown"), slice_row(1, "grown", CPUs=4, OS="Linux"), slice_row(2, "grown", CPUs=4),
        slice_row(0, "missed once"), slice_row(2, "missed once", VMHost="ESX2"),
        slice_row(2, "new", Cluster=None), slice_row(0, "gone", VM_Memory_GB=None),
        slice_row(0, "twice", PowerState="poweredOff"), slice_row(0, "twice", CPUs=1), slice_row(0, "twice", PowerState=None),
        slice_row(1, "twice", CPUs=1), slice_row(1, "twice", CPUs=1), slice_row(2, "twice", CPUs=1)])


def test_changes_from_slice_to_slice(slices):
    assert collect(history.vm_inventory_changes(slices)) == sorted([
        (DAYS[1], "grown", "changed", ["CPUs", "OS"]), (DAYS[2], "grown", "changed", ["OS"]), (DAYS[1], "gone", "removed", []),
        (DAYS[1], "missed once", "removed", []), (DAYS[2], "missed once", "added", []), (DAYS[2], "new", "added", [])])


def test_periods_without_change(slices):
    found = collect(history.vm_state_periods(slices), "VMName", "valid_from", "valid_to", "CPUs", "VMHost")
    assert found == sorted([("steady", DAYS[0], None, 2, "ESX1"), ("grown", DAYS[0], DAYS[1], 2, "ESX1"), ("grown", DAYS[1], DAYS[2], 4, "ESX1"),
                            ("grown", DAYS[2], None, 4, "ESX1"), ("missed once", DAYS[0], DAYS[1], 2, "ESX1"), ("missed once", DAYS[2], None, 2, "ESX2"),
                            ("new", DAYS[2], None, 2, "ESX1"), ("gone", DAYS[0], DAYS[1], 2, "ESX1"), ("twice", DAYS[0], None, 1, "ESX1")], key=lambda r: r[:2])


def test_periods_of_long_histories_match_a_walk_over_the_slices(spark):
    """Made-up VMs over 12 slices, each with spells of 1 to 12 slices and gaps."""
    dates, chance = [dt.datetime(2026, 1, 1) + dt.timedelta(days=7 * k) for k in range(12)], random.Random(5)
    rows, expected = [], []
    for vm in (f"vm{i}" for i in range(60)):
        cpus, stays, before = 1, chance.random(), None
        for k, date in enumerate(dates):
            if chance.random() > stays:
                cpus = chance.choice([None, 1, 2])
            if chance.random() < 0.1:
                before = None
                continue
            rows.append({"ImportDate": date, "VMName": vm, "CPUs": cpus})
            following = dates[k + 1] if k + 1 < len(dates) else None
            if before == (cpus,):
                expected[-1] = (*expected[-1][:2], following, cpus)
            else:
                expected.append((vm, date, following, cpus))
            before = (cpus,)
    chance.shuffle(rows)
    assert collect(history.vm_state_periods(table(spark, "vm_history", rows)), "VMName", "valid_from", "valid_to", "CPUs") == sorted(expected, key=lambda r: r[:2])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_and_periods_lead_from_every_slice_to_the_next(spark, scale):
    stored = Tables(spark, tables_dir(scale)).vm_history
    members: dict = {}
    for r in stored.select("ImportDate", F.lower(F.trim("VMName")).alias("vm")).distinct().collect():
        members.setdefault(r["ImportDate"], set()).add(r["vm"])
    changes = history.vm_inventory_changes(stored).collect()
    periods = history.vm_state_periods(stored).select("VMName", "valid_from", "valid_to").collect()
    dates = sorted(members)
    for day, following in zip(dates, dates[1:]):
        added, removed = ({r["VMName"] for r in changes if r["ImportDate"] == following and r["change"] == kind} for kind in ("added", "removed"))
        assert members[following] == (members[day] | added) - removed and not added & members[day] and removed <= members[day]
    for day in dates:
        valid = [r["VMName"] for r in periods if r["valid_from"] <= day and (r["valid_to"] is None or r["valid_to"] > day)]
        assert len(valid) == len(set(valid)) and set(valid) == members[day]


def test_memory_forecast(spark):
    """CL1 grows by 1 GB a day to 40 GB of 100; CL2 is flat; CL3 shrinks and is gone; CL4 grows without a known host."""
    memory = {"CL1": [10, 20, 40], "CL2": [7, 7, 7], "cl3": [30, 10, None], "CL4": [None, None, 9]}
    rows = [slice_row(day, f"{cluster}-{part}", Cluster=cluster, VM_Memory_GB=value) for cluster, values in memory.items()
            for day, total in enumerate(values) if total for part, value in enumerate((total - 3, 3, None))]
    hosts = [("H1", "CL1", 40 * 1024), ("h1 ", "cl1", 60 * 1024), ("H2", "CL1 ", 40 * 1024), ("H3", "CL2", 1024), ("H4", "CL3", 512)]
    info = table(spark, "host_info", [{"HostName": name, "HostCluster": cluster, "MemoryMB": mb} for name, cluster, mb in hosts])
    found = {r["Cluster"]: r for r in history.cluster_memory_forecast(table(spark, "vm_history", rows), info).collect()}
    assert [found["cl1"][c] for c in ("growth_gb_per_day", "latest_memory_gb", "physical_gb", "days_left")] == pytest.approx([1, 40, 100, 60])
    assert [found["cl2"][c] for c in ("latest_memory_gb", "physical_gb", "days_left")] == [7, 1, None] and abs(found["cl2"]["growth_gb_per_day"]) < 1e-9
    assert found["cl3"]["growth_gb_per_day"] < 0 and found["cl3"]["latest_memory_gb"] == 0 and found["cl3"]["days_left"] is None
    assert found["cl4"]["growth_gb_per_day"] > 0 and found["cl4"]["physical_gb"] == 0 and found["cl4"]["days_left"] is None


def test_memory_forecast_of_a_single_slice(spark):
    info = table(spark, "host_info", [{"HostName": "H", "HostCluster": "CL1", "MemoryMB": 1024}])
    found = collect(history.cluster_memory_forecast(table(spark, "vm_history", [slice_row(0, "a")]), info))
    assert found == [("cl1", None, 8, 1.0, None)]
    assert history.cluster_memory_forecast(table(spark, "vm_history", []), info).count() == 0
