"""Physical plans: no Cartesian products or row-at-a-time Python, and partial top-1 before shuffles."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest

from fleetlens.plans import adapters, history, inventory, projects, services
from fleetlens.sources.tables import Tables
from tests.conftest import tables_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_dedup_cuts_groups_before_the_shuffle(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    for df in [services.unique_services(t.service_records),
               inventory.vm_inventory(t.vm_info, t.vm_disk, t.vm_config, t.datastore_info, t.vm_network,
                                      t.cluster_info, t.ci_inventory, "2026-01-01 00:00:00")]:
        assert "WindowGroupLimit" in plan_of(df) and "Partial" in plan_of(df)


def test_adapter_pivot_main_job_shuffles_once(spark):
    hba = Tables(spark, tables_dir("sf0.001")).host_hba
    plan = plan_of(adapters.host_hba_pivot(hba, slots=16))
    assert plan.count("Exchange hashpartitioning") == 1


def test_history_reports_sort_the_vms_once(spark):
    """Every further sort would hold all rows of a task in memory again."""
    stored = Tables(spark, tables_dir("sf0.001")).vm_history
    for df in [history.vm_states(stored), history.vm_inventory_changes(stored), history.vm_state_periods(stored)]:
        plan = plan_of(df)
        assert plan.count("Sort [vm#") == 1 and plan.count("Exchange hashpartitioning(vm#") == 1


def test_inventory_vm_side_shuffles_once_for_name_lookups(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(inventory.vm_inventory(t.vm_info, t.vm_disk, t.vm_config, t.datastore_info, t.vm_network,
                                              t.cluster_info, t.ci_inventory, "2026-01-01 00:00:00"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning(_vk") == 5


def test_inventory_over_bucketed_tables_does_not_shuffle_on_names(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    as_of = "2026-01-01 00:00:00"
    inventory.store_in_buckets(t, "stored_", 4, tempfile.mkdtemp(prefix="buckets-"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        snapshot = inventory.bucketed_inventory(t, "stored_", as_of)
        assert "Exchange hashpartitioning(_vk" not in plan_of(snapshot)
        assert snapshot.exceptAll(inventory.inventory_snapshot(t, as_of)).isEmpty() and snapshot.count() == inventory.inventory_snapshot(t, as_of).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(projects.project_resources(Tables(spark, tables_dir("sf0.001")).ci_inventory))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "EqualTo(ci_class,server)" in scan
    read = scan[scan.index("ReadSchema:"):]
    for unused in ["display_company", "user_company", "CheckedOutDate", "SupportGroup"]:
        assert unused not in read
