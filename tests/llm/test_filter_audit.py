"""The filter audit, compared with applying the filters one after the other to made-up documents."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np

from fleetlens.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, source string, part string, failed int, content string"
LABELS = "doc_id long, quality int, toxic int"


def failing(rows: list[tuple]) -> list[set]:
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    found = []
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)), first[text] < i]
        found.append({name for name, fail in zip("ABCDE", fails) if fail})
    return found


def applied_in_order(rows: list[tuple], labels: dict) -> dict:
    fails, out = failing(rows), {}
    for part in {r[2] or "" for r in rows}:
        own, shares = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                shares[name] += len(gone)
                marks = [labels.get(i, (0, 0)) for i, _ in gone]
                out[part, order, step] = [len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                                          sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return out


def test_audit_matches_filters_applied_one_by_one(spark):
    rng = np.random.default_rng(8)
    texts = [None, "", " ", "a b", "é" * 40 + "A", "#"]
    for i in range(60):
        words = [f"w{n}" for n in rng.integers(0, rng.choice([20, 5000]), rng.choice([50, 199, 200, 260]))]
        texts.append(" ".join(words + ["CAPS" * 9] * int(rng.integers(0, 3)) + ["50%"] * int(rng.integers(0, 2))))
    texts += [texts[7]] * 40 + [texts[8]] * 3
    rows = [(int(i), text, [None, "", "s1", "s2"][k % 4], "x", 1, "y") for k, (i, text) in enumerate(zip(rng.permutation(len(texts)), texts))]
    labels = [(i, [None, 0, 1][i % 3], [0, 1, None][i % 5 % 3]) for i in range(0, 90)] + [(500, 1, 1)]
    found = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()}
    assert found == applied_in_order(rows, {i: (q, t) for i, q, t in labels})


def test_repeated_ids_and_no_documents(spark):
    """The same made-up row twice is one original twice; a NULL id never makes others copies."""
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], LABELS)
    rows = [(1, "same", "s", "", 0, ""), (1, "same", "s", "", 0, ""), (None, "other", "s", "", 0, ""), (7, "other", "s", "", 0, "")]
    first = audit_filters(spark.createDataFrame(rows, DOCS), labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first["kept"], first["removed"], first["good_lost"]) == (3, 1, 0)
    assert audit_filters(spark.createDataFrame([], DOCS), labels).count() == 0
