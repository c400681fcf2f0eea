"""Sketch-based reports against exact brute-force answers computed in pandas."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlens.functions.keys import name_key
from fleetlens.operators.dedupe import dedupe_vms
from fleetlens.plans import approximate, sustainability
from fleetlens.sources.tables import Tables
from tests.conftest import tables_dir


def key(s: pd.Series) -> pd.Series:
    return s.str.rstrip(" ").str.lower()


@pytest.fixture(scope="module")
def frames(spark):
    folder = tables_dir("sf0.01")
    return (folder, pd.read_parquet(f"{folder}/vm_info.parquet"),
            pd.read_parquet(f"{folder}/sustainability_readings.parquet"))


def test_distinct_vms_per_cluster_within_five_percent(spark, frames):
    folder, vms, _ = frames
    got = approximate.run_approx_distinct_vms_per_cluster(spark, folder).toPandas()
    vms = vms.assign(ck=key(vms["Cluster"]), vk=key(vms["VMName"]))
    exact = vms.groupby("ck", dropna=False).agg(Cluster=("Cluster", "min"), n=("vk", "nunique")).reset_index()
    assert len(got) == len(exact)
    merged = exact.merge(got, on="Cluster", how="left")
    for n, est in zip(merged["n"], merged["vms_estimate"]):
        assert (est == 0) if n == 0 else abs(est - n) <= 0.05 * n


def test_daily_active_resources(spark, frames):
    folder, _, readings = frames
    got = approximate.run_approx_daily_active_resources(spark, folder).toPandas()
    readings = readings.assign(day=readings["reading_time"].dt.date, rk=key(readings["resource_name"]))
    exact = readings.groupby("day").agg(readings=("rk", "size"), n=("rk", "nunique")).reset_index()
    merged = exact.merge(got, on="day", suffixes=("", "_got"))
    assert len(merged) == len(exact) == len(got)
    assert (merged["readings"] == merged["readings_got"]).all()
    assert ((merged["resources_estimate"] - merged["n"]).abs() <= 0.05 * merged["n"]).all()


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(ranks) - n / 100 <= target <= max(ranks) + n / 100


def test_vm_memory_quantiles(spark, frames):
    folder, _, _ = frames
    got = approximate.run_approx_vm_memory_quantiles_per_cluster(spark, folder).collect()
    vms = dedupe_vms(Tables(spark, folder).vm_info).where(F.col("VM_Memory").isNotNull())
    exact = {r.Cluster: r.values for r in vms.groupBy(name_key("Cluster"))
             .agg(F.min("Cluster").alias("Cluster"), F.collect_list("VM_Memory").alias("values")).collect()}
    assert len(got) == len(exact)
    for row in got:
        values = exact[row.Cluster]
        assert row.vm_count == len(values)
        for q, v in [(0.5, row.p50_mib), (0.9, row.p90_mib), (0.99, row.p99_mib)]:
            assert _rank_ok(values, v, q)


def test_energy_quantiles_per_client(spark, frames):
    folder, _, _ = frames
    got = sustainability.run_approx_energy_quantiles_per_client(spark, folder).collect()
    t = Tables(spark, folder)
    mapped = sustainability.sustainability_mapping(sustainability.clean_readings(t.sustainability_readings),
                                                   t.ci_inventory, t.company_master)
    exact = {r.Client: r.values for r in mapped.groupBy("Client").agg(F.collect_list("energy_kwh").alias("values")).collect()}
    assert len(got) == len(exact)
    for row in got:
        values = exact[row.Client]
        assert row.readings == len(values)
        assert _rank_ok(values, row.p50_kwh, 0.5) and _rank_ok(values, row.p95_kwh, 0.95)


def test_heavy_hitters_bounds(spark, frames):
    folder, _, readings = frames
    got = {r.resource: r.share_estimate for r in approximate.run_approx_heavy_hitter_resources(spark, folder).collect()}
    share = key(readings["resource_name"]).value_counts(dropna=True) / len(readings)
    assert set(share[share >= 0.01].index) <= set(got)
    for res, est in got.items():
        assert share[res] >= 0.005 and abs(share[res] - est) <= 0.005


def test_heavy_hitters_among_far_more_names_than_counters(spark):
    # Made-up names: one holds a third of all rows, the rest are spread thin.
    rows = [("hot",)] * 10_000 + [(f"item{i}",) for i in range(20_000)] + [(None,)] * 100
    df = spark.createDataFrame(rows, "resource_name string").repartition(7)
    got = {r.resource: r.share_estimate for r in approximate.approx_heavy_hitter_resources(df, tracked=4096).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 10_000 / 30_100) <= 0.005
