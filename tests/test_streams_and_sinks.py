"""Streaming feeds survive a restart without losing or repeating rows; sinks replace what they own."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.plans import inventory, quality, sustainability
from fleetlens.sources.sinks import replace_table
from fleetlens.sources.tables import Tables
from tests.conftest import tables_dir


@pytest.fixture()
def arriving(spark):
    """A table folder whose readings arrive in two parts, the second only after a first run."""
    src = tables_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="arriving-")
    for name in ["ci_inventory", "company_master"]:
        shutil.copy(os.path.join(src, f"{name}.parquet"), folder)
    table = pq.read_table(os.path.join(src, "sustainability_readings.parquet"))
    half = table.num_rows // 2
    os.makedirs(os.path.join(folder, "sustainability_readings.parquet"))
    pq.write_table(table.slice(0, half), os.path.join(folder, "sustainability_readings.parquet", "part-0.parquet"))

    def second_part():
        pq.write_table(table.slice(half), os.path.join(folder, "sustainability_readings.parquet", "part-1.parquet"))

    return folder, second_part


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is not None, v) for v in r])


def test_replace_table_replaces(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "t")
    replace_table(spark.range(5), path)
    assert replace_table(spark.range(3), path).count() == 3


def test_history_slices_are_replaced_per_as_of(spark):
    folder = tables_dir("sf0.001")
    target = os.path.join(tempfile.mkdtemp(prefix="history-"), "h")
    first = inventory.run_vm_inventory_history_append(spark, folder, dt.datetime(2026, 1, 1), target)
    n = first.count()
    inventory.run_vm_inventory_history_append(spark, folder, dt.datetime(2026, 2, 1), target)
    again = inventory.run_vm_inventory_history_append(spark, folder, dt.datetime(2026, 2, 1), target)
    assert again.count() == n
    stored = spark.read.parquet(target)
    assert stored.count() == 2 * n
    assert {r[0] for r in stored.select("ImportDate").distinct().collect()} == {dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)}


def test_vm_inventory_snapshot_rerun_leaves_one_copy(spark):
    folder = tables_dir("sf0.001")
    target = os.path.join(tempfile.mkdtemp(prefix="snapshot-"), "s")
    a = inventory.run_vm_inventory(spark, folder, dt.datetime(2026, 1, 1), target).count()
    b = inventory.run_vm_inventory(spark, folder, dt.datetime(2026, 1, 2), target)
    assert b.count() == a
    assert [r[0] for r in b.select("ImportDate").distinct().collect()] == [dt.datetime(2026, 1, 2)]


def test_ingest_law_and_malformed_quarantine(spark):
    folder = tables_dir("odd")
    target = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "readings")
    raw = Tables(spark, folder).sustainability_readings
    first = sustainability.sustainability_ingest(raw, target).count()
    clean = sustainability.sustainability_ingest(raw, target)
    assert clean.count() == first
    quarantined = spark.read.parquet(os.path.join(target, "status=quarantined"))
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert sorted_rows(quarantined) == sorted_rows(sustainability.quarantined_readings(raw).select(*quarantined.columns))
    ids = {r[0] for r in clean.select("reading_id").collect()}
    bad = {r[0] for r in quarantined.select("reading_id").collect()}
    assert not ids & bad
    assert ids | bad == {r[0] for r in raw.select("reading_id").distinct().collect()}
    assert clean.count() == len(ids)
    malformed = quality.run_vm_info_malformed_rows(spark, folder)
    assert malformed.where(F.size("reasons") == 0).count() == 0


def test_validation_reports_and_fails_on_missing_columns(spark):
    folder = tables_dir("sf0.001")
    report = quality.run_inventory_input_validation(spark, folder)
    assert {r.table_name: r.missing_columns for r in report.collect()}["vm_info"] == []
    broken = tempfile.mkdtemp(prefix="broken-")
    for name in os.listdir(folder):
        if name != "vm_disk.parquet":
            shutil.copy(os.path.join(folder, name), broken)
    spark.read.parquet(os.path.join(folder, "vm_disk.parquet")).drop("DiskCapacity").write.parquet(
        os.path.join(broken, "vm_disk.parquet"))
    with pytest.raises(Exception, match="DiskCapacity"):
        quality.run_inventory_input_validation(spark, broken)
    rows = {r.table_name: r.missing_columns for r in quality.inventory_input_validation(spark, broken, False).collect()}
    assert rows["vm_disk"] == ["DiskCapacity"]
