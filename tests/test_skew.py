"""One key holding a third of all rows: results stay exact (all rows here are made up for the test)."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.operators.dedupe import dedupe_vms
from fleetlens.operators.numbering import number_rows
from fleetlens.plans import services, sustainability
from tests.rows import table


def test_hot_vm_name_dedups_to_the_greatest_state(spark):
    states = ["poweredOff", "poweredOn", None]
    rows = [{"VMName": "hot" if i % 3 == 0 else f"vm{i % 500}", "PowerState": states[i % 3 if i % 3 else (i // 3) % 3],
             "CPUs": i % 7, "Cluster": "c"} for i in range(6000)]
    vms = table(spark, "vm_info", rows).repartition(12)
    kept = {r.VMName: r for r in dedupe_vms(vms).collect()}
    assert len(kept) == 1 + len({r["VMName"] for r in rows if r["VMName"] != "hot"})
    hot = [r for r in rows if r["VMName"] == "hot"]
    best_state = max(r["PowerState"] for r in hot if r["PowerState"])
    assert kept["hot"].PowerState == best_state
    assert kept["hot"].CPUs == min(r["CPUs"] for r in hot if r["PowerState"] == best_state)


def test_hot_resource_attribution_is_exact(spark):
    companies = table(spark, "company_master", [{"sys_id": "c1", "name": "Acme", "cluster": "North"},
                                                {"sys_id": "c2", "name": "Beta", "cluster": "South"}])
    ci = table(spark, "ci_inventory", [
        {"sys_id": "1", "ci_class": "hardware", "name": "array", "company": "c1"},
        {"sys_id": "2", "ci_class": "hardware", "name": "ARRAY ", "company": "c2"},
        {"sys_id": "3", "ci_class": "hardware", "name": "srv7", "company": "c2"}])
    start = dt.datetime(2026, 1, 1)
    rows = [{"reading_id": i, "resource_name": "array" if i % 3 == 0 else f"srv{i % 50}",
             "reading_time": start + dt.timedelta(hours=i % 72), "ingested_at": start + dt.timedelta(hours=i % 72, minutes=5),
             "energy_kwh": float(i % 5), "carbon_kg": 0.5} for i in range(9000)]
    rows += rows[:300]
    readings = table(spark, "sustainability_readings", rows).repartition(9)
    got = {(r.Client, r.day): (r.readings, r.energy_kwh)
           for r in sustainability.client_daily_energy(readings, ci, companies).collect()}
    expected = collections.defaultdict(lambda: [0, 0.0])
    for r in {r["reading_id"]: r for r in rows}.values():
        owners = {"array": ["Acme", "Beta"], "srv7": ["Beta"]}.get(r["resource_name"], [None])
        for owner in owners:
            e = expected[(owner, r["reading_time"].date())]
            e[0] += 1
            e[1] += r["energy_kwh"]
    assert set(got) == set(expected)
    for k, (n, energy) in expected.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(energy)


def bfs_closure(edges):
    parents = collections.defaultdict(set)
    for child, parent in edges:
        parents[child].add(parent)
    out = {}
    for start in list(parents):
        seen, frontier, depth = set(), {start}, 0
        while frontier:
            depth += 1
            nxt = set()
            for node in frontier:
                for p in parents.get(node, ()):
                    if (start, p) not in out:
                        out[(start, p)] = depth
                        if p not in seen:
                            nxt.add(p)
            seen |= frontier
            frontier = nxt - seen
    return out


def test_closure_with_a_hub_and_a_cycle_matches_breadth_first_search(spark):
    edges = [(f"s{i}", "hub") for i in range(1, 400)] + [("hub", "root"), ("root", "top"), ("top", "hub")]
    edges += [(f"s{i}", f"s{i - 1}") for i in range(2, 10)]
    records = table(spark, "service_records", [{"ServiceID": c, "ParentServiceRef": p, "ServiceName": "n",
                                                "AppID": "a", "AppClassName": "x"} for c, p in edges + edges[:50]])
    got = {(r.ServiceID, r.AncestorID): r.depth for r in services.service_hierarchy_closure(records).collect()}
    assert got == bfs_closure(set(edges))
    assert got[("hub", "hub")] == 3
    deps = {r.ServiceID: (r.dependents, r.direct) for r in services.service_dependents_count(
        services.service_hierarchy_closure(records)).collect()}
    assert deps["hub"] == (402, 400)
    assert services.service_hierarchy_closure(records).where(F.col("depth") < 1).count() == 0


def test_numbering_a_hot_group_over_several_tasks_equals_the_window(spark):
    rows = [("hot" if i % 3 == 0 else None if i % 40 == 1 else f"h{i % 40}", f"d{i % 17:02d}", i % 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "host string, dev string, n int").repartition(6)
    order = [F.col("dev").asc(), F.col("n").asc()]
    plain = df.withColumn("slot", F.row_number().over(Window.partitionBy("host").orderBy(*order)))
    split = number_rows(df, "host", order, "slot")
    assert split.columns == plain.columns == ["host", "dev", "n", "slot"]

    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    hot = sorted(r.slot for r in split.where(F.col("host") == "hot").collect())
    assert hot == list(range(1, 1001))
