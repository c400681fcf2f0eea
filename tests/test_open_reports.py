"""Jobs without a fixed output: checked by their laws over the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.dedupe import dedupe_vms
from fleetlens.plans import adapters, chargeback, projects, sustainability
from fleetlens.sources.tables import Tables
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, tables_dir("sf0.01"))


def test_cost_allocation_conserves_the_fleet(spark, t):
    out = chargeback.cost_allocation_by_client(t.vm_info, t.ci_inventory, t.company_master, t.cluster_info)
    totals = out.agg(F.sum("vms_allocated"), F.sum("cost_share"), F.sum("vcpus")).first()
    vms = dedupe_vms(t.vm_info)
    assert totals[0] == pytest.approx(vms.count())
    assert totals[1] == pytest.approx(1.0)
    assert totals[2] == pytest.approx(vms.agg(F.sum("CPUs")).first()[0])
    assert out.where(F.col("cost") < 0).count() == 0


def test_underused_vms_reasons_hold(spark, t):
    out = chargeback.underused_vms(t.vm_info, t.vm_disk, t.ci_inventory, t.sustainability_readings)
    rows = out.collect()
    assert rows and all(r.reasons for r in rows)
    for r in rows:
        if "powered_off" in r.reasons:
            assert r.PowerState == "poweredOff"
        if "no_readings" in r.reasons:
            assert r.readings == 0 and r.PowerState == "poweredOn"
    assert len({r.VMName for r in rows}) <= dedupe_vms(t.vm_info).count()


def test_pivot_spreads_the_long_form(spark, t):
    wide = adapters.host_hba_pivot(t.host_hba)
    slots = adapters.hba_slot_width(t.host_hba).first()["slots"]
    assert len(wide.columns) == 1 + 3 * slots
    spread = {(r.HostName, r.Col): r.Value for r in adapters.hba_attribute_rows(t.host_hba).collect()}
    for row in wide.collect():
        for col in wide.columns[1:]:
            assert spread.get((row.HostName, col)) == row[col]
    assert {h for h, _ in spread} == {r.HostName for r in wide.collect()}


def test_project_totals_repeat_the_grouped_totals(spark, t):
    per_item = projects.project_vm_totals(t.ci_inventory)
    grouped = projects.project_resources(t.ci_inventory)
    assert sorted(map(tuple, per_item.drop("sys_id").distinct().collect()), key=str) == \
        sorted(map(tuple, grouped.collect()), key=str)
    assert per_item.count() == projects.active_items(t.ci_inventory).count()


def test_fan_out_factor_explains_the_mapping_size(spark, t):
    mapped = sustainability.sustainability_mapping(t.sustainability_readings, t.ci_inventory, t.company_master).count()
    raw = t.sustainability_readings.count()
    extra = sustainability.sustainability_fanout_resources(t.sustainability_readings, t.ci_inventory, t.company_master)
    assert mapped - raw == extra.agg(F.sum(F.col("mapped_rows") - F.col("readings"))).first()[0]


def test_low_energy_flags_the_fleet_low_tail(spark, t):
    out = chargeback.underused_vms(t.vm_info, t.vm_disk, t.ci_inventory, t.sustainability_readings)
    low = out.where(F.array_contains("reasons", "low_energy"))
    running = out.where(F.col("PowerState") == "poweredOn")
    assert low.count() > 0
    assert low.where(F.col("PowerState") != "poweredOn").count() == 0
    fixed = chargeback.underused_vms(t.vm_info, t.vm_disk, t.ci_inventory, t.sustainability_readings,
                                     min_kwh_per_vcpu_reading=0.0)
    assert fixed.where(F.array_contains("reasons", "low_energy")).count() == 0
    assert running.count() >= low.count()
