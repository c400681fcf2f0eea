"""Vector searches on small made-up tables, compared with brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import ann, nearest
from fleetlens.llm.hard_negatives import LIMIT, hard_negatives, packed_products
from fleetlens.llm.nearest import usable_vectors, whole_components

ROWS = "vec_id long, label int, vector array<double>"


@pytest.mark.parametrize("size", [1, 200, 10**5, 10**9, 10**15])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    for rows in (1, 2, 7, 40):
        left, right = (rng.integers(-size, size // 2 + 1, (n, 30)).astype(float) for n in (5, rows))
        exact = [[min(max(sum(int(a) * int(b) for a, b in zip(x, y)), -LIMIT), LIMIT) for y in right] for x in left]
        assert packed_products(left, right).tolist() == exact


def expected_negatives(rows: list, anchors: list[int], positives: int, negatives: int) -> list[tuple]:
    rows, found = [r for r in rows if r[1] is not None], []
    for anchor, label, vector in (r for r in rows if r[0] in anchors):
        ranked = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector))
        for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            hard = [(i, -n) for n, i, other in ranked if other != label and 80 * -p <= 100 * -n <= 100 * -p][:negatives]
            found += [(anchor, positive, k + 1, i, -p, n) for k, (i, n) in enumerate(hard)]
    return sorted(found)


@pytest.mark.parametrize("tile", [1 << 22, 400])
def test_hard_negatives_match_brute_force(spark, monkeypatch, tile):
    """Clustered vectors with many copies and ties, one label on a third of the rows, NULL labels and another vector length."""
    monkeypatch.setattr(nearest, "TILE_COMPONENTS", tile)
    rng = np.random.default_rng(4)
    centres = rng.integers(-9, 10, (4, 6))
    rows = [(i, None if i % 17 == 0 else int(rng.choice([0, 0, 1, 2, 3])), (centres[i % 4] + rng.integers(-2, 3, 6)).astype(float).tolist()) for i in range(1, 120)]
    rows += [(200 + i, i % 2, rows[0][2]) for i in range(30)] + [(300 + i, i % 2, [1.0, 2.0 - i]) for i in range(4)] + [(400, 9, rows[1][2])]
    table, anchors = spark.createDataFrame(rows, ROWS), [*range(0, 120, 10), 200, 300, 400]
    found = hard_negatives(table.where(F.col("vec_id").isin(anchors)), table, 3, 4)
    assert sorted(map(tuple, found.collect())) == expected_negatives(rows, anchors, 3, 4) != []


def test_hard_negatives_of_empty_tables(spark):
    assert hard_negatives(spark.createDataFrame([], ROWS), spark.createDataFrame([], ROWS)).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, 1, [1.0])], ROWS), spark.createDataFrame([(1, 1, [1.0])], ROWS)).count() == 0


def test_components_are_rounded_down(spark):
    table = spark.createDataFrame([(1, [-1e-20, 0.5, -0.5, 1e30, -0.0])], "id long, v array<double>")
    assert usable_vectors(table, "id", "v").select(whole_components("vector", 64)).first()[0] == [-1.0, 32.0, -32.0, 64e30, 0.0]


def test_neighbours_among_vectors_of_several_lengths(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=3 + i % 2).tolist()) for i in range(80)] + [(90, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = ann.nearest_by_cosine(table, table, 2).collect()
    assert len(found) == 160 and all((r["query_id"] - r["vec_id"]) % 2 == 0 for r in found)


def test_neighbours_in_clusters_are_found_without_comparing_most_rows(spark, monkeypatch):
    """Recall against brute force, and the share of all pairs that the visited buckets hold."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(400, 16))
    vectors = np.repeat(centres, 30, axis=0) + rng.normal(size=(12_000, 16)) * 0.15
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, vector array<double>").cache()
    compared, search = [], ann.tile_matches

    def counting(asked, rows, *more):
        sizes = rows.groupBy("group").count()
        compared.append(asked.join(sizes, "group").agg(F.sum("count")).first()[0] / ann.TABLES)
        return search(asked, rows, *more)

    monkeypatch.setattr(ann, "tile_matches", counting)
    found = ann.nearest_by_cosine(table.where("vec_id % 100 = 0"), table, 5).collect()
    cosine = ann.cosines(vectors[::100], vectors)
    best = {(100 * i, int(j)) for i, row in enumerate(cosine) for j in np.argsort(-row)[:6] if j != 100 * i}
    assert len(best & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(best)
    assert compared[0] < 0.5 * 120 * 12_000
