"""Packing running VMs onto fewer hosts, so that the emptied ones can be switched off or reused."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.keys import name_key
from fleetlens.functions.text import host_short_name, short_host
from fleetlens.operators.dedupe import dedupe_vms
from fleetlens.sources.tables import Tables


def merged_hosts(hosts: list[str], loads: list[int], capacities: list[int]) -> dict[str, str]:
    """Emptied host to the host that takes over its load, for the hosts of one cluster.

    The host with the least load moves to the one with the most room.  Where
    that is too little, it takes over the next smallest load itself if it can;
    if not, it keeps its load and takes no further part, since loads only grow
    and room only shrinks.  So in the end no host in use could take over
    another's load.
    """
    load, room, target = list(loads), [c - n for c, n in zip(capacities, loads)], {}
    smallest, widest = [(n, i) for i, n in enumerate(load)], [(-r, i) for i, r in enumerate(room)]
    heapq.heapify(smallest)
    heapq.heapify(widest)
    active = set(range(len(hosts)))

    def top(heap: list, current: list[int], sign: int, besides: int | None = None) -> int | None:
        held = None
        while heap and (heap[0][1] not in active or sign * heap[0][0] != current[heap[0][1]] or heap[0][1] == besides):
            entry = heapq.heappop(heap)
            if entry[1] == besides and entry[1] in active and sign * entry[0] == current[entry[1]]:
                held = entry
        found = heap[0][1] if heap else None
        if held:
            heapq.heappush(heap, held)
        return found

    while (least := top(smallest, load, 1)) is not None:
        into, second = top(widest, room, -1, least), top(smallest, load, 1, least)
        if into is not None and room[into] >= load[least]:
            giver, taker = least, into
        elif second is not None and room[least] >= load[second]:
            giver, taker = second, least
        else:
            active.remove(least)
            continue
        active.remove(giver)
        target[giver] = taker
        load[taker] += load[giver]
        room[taker] -= load[giver]
        heapq.heappush(smallest, (load[taker], taker))
        heapq.heappush(widest, (-room[taker], taker))
    final = {}
    for giver in reversed(target):  # who takes over later is known first
        final[giver] = final.get(target[giver], target[giver])
    return {hosts[giver]: hosts[taker] for giver, taker in final.items()}


def host_consolidation_plan(vm_info: DataFrame, host_info: DataFrame) -> DataFrame:
    """Moves of running VMs that empty as many hosts as merging whole hosts allows, within each cluster and its hosts' memory.

    Only one row per host is gathered per cluster; VMs join their host's move.
    """
    vms = (dedupe_vms(vm_info).where(F.col("PowerState") == "poweredOn")
           .select("VMName", short_host("HostName").alias("from_host"), F.col("Memory").alias("memory_mb")).where(F.col("from_host").isNotNull()))
    hosts = (host_info.groupBy(F.upper(F.rtrim(host_short_name("HostName"))).alias("from_host"))
             .agg(F.max("MemoryMB").alias("capacity"), name_key(F.min("HostCluster")).alias("cluster")).where(F.col("cluster").isNotNull()))
    used = vms.groupBy("from_host").agg(F.coalesce(F.sum("memory_mb"), F.lit(0)).alias("load")).join(hosts, "from_host")

    def plan(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("from_host")
        moves = merged_hosts(part["from_host"].tolist(), part["load"].tolist(), part["capacity"].fillna(0).astype("int64").tolist())
        return pd.DataFrame({"cluster": part["cluster"].iloc[0], "from_host": list(moves), "to_host": list(moves.values())}, dtype=object)

    moves = used.groupBy("cluster").applyInPandas(plan, "cluster string, from_host string, to_host string")
    return vms.join(moves, "from_host").select("VMName", "cluster", "from_host", "to_host", "memory_mb")


def run_host_consolidation_plan(spark: SparkSession, source: str | None) -> DataFrame:
    t = Tables(spark, source)
    return host_consolidation_plan(t.vm_info, t.host_info)
