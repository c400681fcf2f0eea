"""Reports under catalog names: complete replacement, failed runs, and what held a name before."""

from __future__ import annotations

import tempfile

import pytest
from fleetlens.plans import inventory
from tests.rows import collect


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="published-")


def test_a_slice_written_again_without_rows_is_empty(spark, folder):
    snapshot = spark.range(3)
    inventory.append_inventory_slice(snapshot, folder, "first")
    assert inventory.append_inventory_slice(snapshot, folder, "second").count() == 3
    assert inventory.append_inventory_slice(snapshot.limit(0), folder, "second").count() == 0
    assert spark.read.parquet(folder).count() == 3
