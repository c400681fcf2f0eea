"""The sustainability mapping against a plain-Python statement of its rule, on random small CMDB tables.

Company names, item names and readings here are made up for the test.
"""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.plans.sustainability import sustainability_mapping
from tests.rows import table

NAMES = ["r1", "R1 ", "r2", "r3", None]
COMPANY_NAMES = ["Acme", "acme ", "Beta", "Gamma", None]


def key(v):
    return None if v is None else v.rstrip(" ").lower()


def expected_rows(readings, items, companies):
    host_ids = {key(c["sys_id"]) for c in companies if c["company_code"] == "HOST0"}
    by_id = collections.defaultdict(list)
    by_name = collections.defaultdict(list)
    for c in companies:
        by_id[key(c["sys_id"])].append(c)
        if c["name"] is not None:
            by_name[key(c["name"])].append(c)
    hw, sv = collections.defaultdict(list), collections.defaultdict(list)
    for i in items:
        if i["name"] is None:
            continue
        if i["ci_class"] == "hardware":
            matches = by_id.get(key(i["company"]), []) if i["company"] is not None else []
            hw[key(i["name"])] += [(c["name"], c["cluster"]) for c in matches] or [(None, None)]
        elif i["ci_class"] == "server":
            shared = key(i["environment"]) == "shared" and key(i["company"]) in host_ids and i["company"] is not None
            owner = i["user_company"] if shared else i["display_company"]
            matches = by_name.get(key(owner), []) if owner is not None else []
            sv[key(i["name"])] += [(c["name"], c["cluster"]) for c in matches] or [(None, None)]
    out = []
    for r in readings:
        k = key(r["resource_name"])
        for h in (hw.get(k) or [(None, None)]) if k is not None else [(None, None)]:
            for s in (sv.get(k) or [(None, None)]) if k is not None else [(None, None)]:
                out.append((r["reading_id"], s[0] if s[0] is not None else h[0], s[1] if s[1] is not None else h[1]))
    return sorted(out, key=repr)


company = st.fixed_dictionaries({
    "name": st.sampled_from(COMPANY_NAMES), "cluster": st.sampled_from(["North", "South", None]),
    "company_code": st.sampled_from(["HOST0", "C1", "C2"])})
item = st.fixed_dictionaries({
    "name": st.sampled_from(NAMES), "ci_class": st.sampled_from(["hardware", "server"]),
    "company": st.sampled_from(["id0", "ID1 ", "id2", "nope", None]),
    "environment": st.sampled_from(["Shared", "shared ", "Production", None]),
    "display_company": st.sampled_from(COMPANY_NAMES), "user_company": st.sampled_from(COMPANY_NAMES)})


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(company, min_size=1, max_size=4), st.lists(item, max_size=8),
       st.lists(st.sampled_from(NAMES), min_size=1, max_size=6))
def test_mapping_matches_the_rule(spark, companies, items, names):
    companies = [{**c, "sys_id": f"id{i}"} for i, c in enumerate(companies)]
    items = [{**it, "sys_id": str(i)} for i, it in enumerate(items)]
    readings = [{"reading_id": i, "resource_name": n, "energy_kwh": 1.0} for i, n in enumerate(names)]
    got = sustainability_mapping(table(spark, "sustainability_readings", readings), table(spark, "ci_inventory", items),
                                 table(spark, "company_master", companies))
    assert sorted((tuple(r) for r in got.select("reading_id", "Client", "Cluster").collect()), key=repr) == \
        expected_rows(readings, items, companies)
