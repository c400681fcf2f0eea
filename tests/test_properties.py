"""Column rules against plain-Python statements of the same rules, and invariants of the table operators."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions.text import datastore_name, int_text, model_suffix, project_id, short_host, vendor_name
from fleetlens.operators.dedupe import dedupe_vms
from fleetlens.plans.services import unique_services
from tests.rows import collect, table

TEXT = st.one_of(st.none(), st.text(alphabet="ab-[]. 0123456789vmwareVMW+", max_size=14))
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_project_id(ref):
    if ref is None:
        return "-"
    r = ref.rstrip(" ")
    n = r.count("-")
    if n >= 4:
        return r.split("-", 3)[3]
    return r if n == 2 else None


def py_int_text(t):
    if t is None:
        return None
    s = t.strip(" ")
    if s == "":
        return 0
    if re.fullmatch(r"[+-]?[0-9]+", s) and -2**31 <= int(s) < 2**31:
        return int(s)
    return None


def py_datastore(p):
    if p is None:
        return None
    a, b = p.find("["), p.find("]")
    return p[a + 1:b] if a >= 0 and b > a else None


def py_vendor(m):
    return None if m is None or m.lower().startswith("vmware") else m.split(" ", 1)[0]


def py_suffix(m):
    return None if m is None or m.lower().startswith("vmware") else m.rsplit("-", 1)[-1]


def py_short_host(h):
    return h.split(".", 1)[0].upper() if h is not None and "." in h else None


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_text_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(project_id("v"), int_text("v"), datastore_name("v"), vendor_name("v"), model_suffix("v"),
                    short_host("v")).collect()
    for v, row in zip(values, got):
        assert tuple(row) == (py_project_id(v), py_int_text(v), py_datastore(v), py_vendor(v), py_suffix(v),
                              py_short_host(v)), v


NAMES = st.sampled_from(["v1", "V1", "v1 ", " v1", "v2", "V2 "])
STATES = st.sampled_from([None, "poweredOn", "poweredOff", "suspended"])


@SETTINGS
@given(st.lists(st.tuples(NAMES, STATES, st.integers(1, 4), st.sampled_from([None, "c1", "C1"])), min_size=1, max_size=25))
def test_vm_dedup_is_stable_idempotent_and_picks_the_greatest_state(spark, rows):
    vms = table(spark, "vm_info", [{"VMName": n, "PowerState": p, "CPUs": c, "Cluster": cl} for n, p, c, cl in rows])
    once = dedupe_vms(vms)
    assert collect(once) == collect(dedupe_vms(vms.repartition(5))) == collect(dedupe_vms(once))
    keys = {n.rstrip(" ").lower() for n, *_ in rows}
    assert once.count() == len(keys)
    for r in once.collect():
        states = [p for n, p, *_ in rows if n.rstrip(" ").lower() == r.VMName.rstrip(" ").lower() and p is not None]
        assert r.PowerState == (max(states) if states else None)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["s1", "S1 ", None]), st.sampled_from(["a", None]),
                          st.sampled_from(["web", "WEB", "db"]), st.sampled_from([None, "x", "y"]),
                          st.sampled_from(["High", "Low", None])), min_size=1, max_size=25))
def test_unique_services_survives_repartition_and_reruns(spark, rows):
    services = table(spark, "service_records", [
        {"ServerName": s, "AppName": a, "ServiceName": n, "ServiceSysID": i, "ServiceCriticality": c}
        for s, a, n, i, c in rows])
    once = unique_services(services)
    assert collect(once) == collect(unique_services(services.repartition(4))) == collect(unique_services(once))
    for r in once.collect():
        group = [i for s, a, n, i, _ in rows
                 if (s or "").rstrip().lower() == (r.ServerName or "").rstrip().lower() and (s is None) == (r.ServerName is None)
                 and (a is None) == (r.AppName is None) and n.lower() == r.ServiceName.lower()]
        assert r.ServiceSysID == (None if None in group else min(group))
    assert once.where(F.col("ServiceName").isNull()).count() == 0
