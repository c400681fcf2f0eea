"""Services with their catalogue entries, charges per client and energy outliers, on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.plans import services, sustainability
from tests.rows import collect, table


@pytest.fixture(scope="module")
def catalogue(spark):
    """SO2 is listed twice; the entry with the lesser name counts."""
    entries = [("SO1", "Backup", "Gold", 90.0), ("so2 ", "Desktop", "Silver", 40.0), ("SO2", "Email", "Gold", 70.0), ("SO3", "Free", None, None)]
    return table(spark, "service_offerings", [dict(zip(("OfferingID", "OfferingName", "ServiceTier", "MonthlyPrice"), e)) for e in entries])


@pytest.fixture(scope="module")
def records(spark):
    rows = [("srv1", "a", "SO1 ", "1"), ("SRV1", "a", "SO3", "2"), ("srv1", "b", "SO2", "1"), ("srv2", "c", "so2", "1"), ("srv2", "d", "SO9", "1"),
            ("srv3", "e", "SO3", "1"), ("srv4", "f", None, "1"), (None, "g", "SO1", "1")]
    return table(spark, "service_records", [dict(zip(("ServerName", "ServiceName", "ParentOfferingID", "ServiceSysID"), r)) for r in rows])


def test_offerings_are_attached_without_multiplying_services(records, catalogue):
    found = services.services_with_offering(records, catalogue)
    assert found.columns[:12] == records.columns and found.count() == records.count()
    assert {(r["ParentOfferingID"], r["OfferingName"], r["ServiceTier"]) for r in found.collect()} == {
        ("SO1 ", "Backup", "Gold"), ("SO1", "Backup", "Gold"), ("SO3", "Free", None), ("SO2", "Desktop", "Silver"), ("so2", "Desktop", "Silver"), ("SO9", None, None), (None, None, None)}


def test_every_price_is_charged_once(spark, records, catalogue):
    """srv1 belongs to Acme, srv2 to Acme and Blau in equal parts, the others to nobody."""
    companies = table(spark, "company_master", [{"sys_id": "c1", "name": "Acme", "company_code": "A"}, {"sys_id": "c2", "name": "ACME ", "company_code": "A2"},
                                                {"sys_id": "c3", "name": "Blau", "company_code": "B"}])
    items = table(spark, "ci_inventory", [{"sys_id": str(i), "ci_class": "server", "name": n, "display_company": c} for i, (n, c) in enumerate(
        [("srv1", "acme"), ("srv2", "Acme"), ("SRV2 ", "blau"), ("srv3", "unknown")])])
    assert collect(services.service_charges_by_client(records, catalogue, items, companies)) == [
        (None, 3, 2, 90.0), ("ACME ", 4, 1, 90.0 + 40.0 + 20.0), ("Blau", 2, 1, 20.0)]


def test_energy_outliers(spark):
    """Meter m reads 10, 11 or 12 but twice; s has too few readings; copies and unusable readings count for nothing."""
    values = [("m", 10.0 + i % 3) for i in range(30)] + [("M ", 90.0), ("m", 17.5), ("m", 17.0), ("m", -5.0), ("m", None), (None, 500.0), ("m", float("nan")), ("s", 1.0), ("s", 900.0), ("x", float("inf"))]
    rows = [{"reading_id": i, "resource_name": n, "energy_kwh": e, "reading_time": dt.datetime(2026, 1, 1)} for i, (n, e) in enumerate(values)]
    found = sustainability.energy_outliers(table(spark, "sustainability_readings", rows + rows[:31])).orderBy("reading_id").collect()
    assert [(r["reading_id"], r["usual_kwh"], r["spread_kwh"]) for r in found] == [(30, 11.0, 1.0), (31, 11.0, 1.0), (36, 11.0, 1.0), (39, None, None)]
