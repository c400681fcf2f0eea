"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from fleetlens.plans import inventory
from fleetlens.sources.tables import Tables
from tests.compare import compare, duckdb_over
from tests.conftest import tables_dir

PLANS = Path(__file__).resolve().parent.parent / "fleetlens" / "plans"
SQL = sorted(PLANS.glob("*.sql"))
SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def con(scale):
    return duckdb_over(tables_dir(scale))


def test_vm_inventory_matches_its_sql(spark, con, scale):
    as_of = "2026-07-01 06:00:00"
    t = Tables(spark, tables_dir(scale))
    df = inventory.vm_inventory(t.vm_info, t.vm_disk, t.vm_config, t.datastore_info, t.vm_network, t.cluster_info,
                                t.ci_inventory, as_of)
    problems = compare(df, con, inventory.VM_INVENTORY_SQL.format(as_of=as_of))
    assert not problems, "\n".join(problems)


def test_billing_view_equals_the_full_inventory(spark, scale):
    t = Tables(spark, tables_dir(scale))
    full = inventory.vm_inventory(t.vm_info, t.vm_disk, t.vm_config, t.datastore_info, t.vm_network, t.cluster_info,
                                  t.ci_inventory, "2026-07-01 06:00:00")
    assert sorted(inventory.inventory_by_billing_function(full).collect(), key=repr) == \
        sorted(inventory.inventory_by_billing_function(inventory.billing_view(t.vm_info, t.cluster_info)).collect(), key=repr)
