"""The consolidation plan keeps its laws on random clusters and on the stored tables."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.plans.consolidation import host_consolidation_plan, merged_hosts
from fleetlens.sources.tables import Tables
from tests.conftest import tables_dir
from tests.rows import collect, table


def assert_packed(loads: dict, capacities: dict, moves: dict) -> None:
    after = dict(loads)
    for giver, taker in moves.items():
        assert taker not in moves
        after[taker] += after.pop(giver)
    for taker in set(moves.values()):
        assert after[taker] <= capacities[taker]
    assert not [(a, b) for a in after for b in after if a != b and after[a] + after[b] <= capacities[b]]


@pytest.mark.parametrize("seed", range(60))
def test_random_clusters_are_packed(seed):
    draw = random.Random(seed)
    hosts = [f"h{i}" for i in range(draw.randint(1, 14))]
    loads = {h: draw.choice([0, 5, draw.randint(1, 90)]) for h in hosts}
    capacities = {h: draw.choice([50, 100, 200]) for h in hosts}
    assert_packed(loads, capacities, merged_hosts(hosts, list(loads.values()), list(capacities.values())))


def test_plan_of_a_small_cluster(spark):
    """b fits into a; c is in another cluster, d is unknown and e has no cluster."""
    vms = [("vm1", "a.x", "poweredOn", 60), ("vm2", "b.x", "poweredOn", 10), ("vm3", "B.x", "poweredOn", 20), ("off", "b.x", "poweredOff", 500),
           ("vm4", "c.x", "poweredOn", 1), ("vm5", "d.x", "poweredOn", 1), ("vm6", "e.x", "poweredOn", 1)]
    hosts = [("a.x", "CL ", 100), ("A", None, 90), ("b.x", "cl", 64), ("c.x", "other", 64), ("e.x", None, 64)]
    found = host_consolidation_plan(table(spark, "vm_info", [dict(zip(("VMName", "HostName", "PowerState", "Memory"), v)) for v in vms]),
                                    table(spark, "host_info", [dict(zip(("HostName", "HostCluster", "MemoryMB"), h)) for h in hosts]))
    assert collect(found) == [("vm2", "cl", "B", "A", 10), ("vm3", "cl", "B", "A", 20)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_tables_keep_the_laws(spark, scale):
    t = Tables(spark, tables_dir(scale))
    plan = host_consolidation_plan(t.vm_info, t.host_info).collect()
    everything = host_consolidation_plan(t.vm_info, t.host_info.withColumn("MemoryMB", F.lit(10**12))).collect()
    hosts = {r["k"]: (r["mb"], r["c"].lower().rstrip(" ")) for r in t.host_info.groupBy(F.upper(F.rtrim(F.substring_index("HostName", ".", 1))).alias("k"))
             .agg(F.max("MemoryMB").alias("mb"), F.min("HostCluster").alias("c")).collect() if r["c"] is not None}
    moves = defaultdict(dict)
    for r in plan:
        assert hosts[r["from_host"]][1] == hosts[r["to_host"]][1] == r["cluster"]
        assert moves[r["cluster"]].setdefault(r["from_host"], r["to_host"]) == r["to_host"]
    assert plan and len({r["to_host"] for r in everything}) <= len({c for _, c in hosts.values()})
