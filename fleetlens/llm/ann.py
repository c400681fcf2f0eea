"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors are scaled to unit length and projected on random Gaussian directions;
each projection is cut into cells of equal width, and the cells of one table's
directions form a bucket.  A query visits its own bucket and perturbed ones
around it, in the order in which they are estimated to hold a near neighbour,
until the estimated chance to have found it reaches a target.  Candidates of
all tables are merged and ranked by their exact cosine.

The estimate needs the cosine of a typical far-off neighbour, which is measured
for a few sampled rows against all others; every row is indexed.  Equal vectors are indexed once, so
a vector that a third of all rows share fills no bucket.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.nearest import FAN_IN, merged, tile_matches, usable_vectors
from fleetlens.llm.storage import corpus_table, stored

NEIGHBOURS = 5
TABLES = 2
WIDTH = 1.5
ROWS_PER_BUCKET = 2000
SUCCESS = 0.97
SAMPLE_QUERIES = 200


@dataclass
class ProbedHash:
    """The random directions of all tables; ``cosine`` is that of the neighbours to be found."""

    directions: np.ndarray
    offsets: np.ndarray
    cosine: float

    @classmethod
    def drawn(cls, dimensions: int, hashes: int, cosine: float, seed: int = 7) -> ProbedHash:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(size=(TABLES, hashes, dimensions)), rng.uniform(0, WIDTH, size=(TABLES, hashes)), cosine)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Cell numbers by vector, table and direction."""
        return np.floor((np.einsum("thd,nd->nth", self.directions, vectors) + self.offsets) / WIDTH).astype(int)

    def probes(self, vector: np.ndarray) -> list[str]:
        """Buckets to visit, as table and cells, most promising first within each table."""
        miss = 1 - (1 - (1 - SUCCESS) ** (1 / TABLES))
        spread = math.sqrt(max(1 - self.cosine ** 2, 1e-6))
        found = []
        for table, (directions, offsets) in enumerate(zip(self.directions, self.offsets)):
            lengths = np.linalg.norm(directions, axis=1)
            choices = []
            for centre, offset, length in zip(directions @ vector * self.cosine, offsets, lengths):
                deviation = spread * math.sqrt(max(length ** 2 - (centre / max(self.cosine, 1e-6)) ** 2, 1e-6) / (len(vector) - 1 or 1))
                near = math.floor((centre + offset) / WIDTH)
                reach = range(near - math.ceil(5 * deviation / WIDTH), near + math.ceil(5 * deviation / WIDTH) + 1)
                edge = [0.5 * (1 + math.erf(((c * WIDTH - offset) - centre) / deviation / math.sqrt(2))) for c in [*reach, reach[-1] + 1]]
                choices.append(sorted(((-math.log(max(b - a, 1e-12)), c) for c, a, b in zip(reach, edge, edge[1:]))))
            heap = [(sum(c[0][0] for c in choices), (0,) * len(choices))]
            seen, chance = {heap[0][1]}, 0.0
            while heap and chance < 1 - miss:
                cost, picks = heapq.heappop(heap)
                chance += math.exp(-cost)
                found.append("/".join(map(str, [table, *(c[p][1] for c, p in zip(choices, picks))])))
                for i, p in enumerate(picks):
                    step = picks[:i] + (p + 1,) + picks[i + 1:]
                    if p + 1 < len(choices[i]) and step not in seen:
                        seen.add(step)
                        heapq.heappush(heap, (cost + choices[i][p + 1][0] - choices[i][p][0], step))
        return found


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine of each pair of vectors, in double precision."""
    def unit(x: np.ndarray) -> np.ndarray:
        x = x / np.abs(x).max(axis=1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    return unit(left) @ unit(right).T


def typical_cosines(rows: DataFrame, k: int) -> dict[int, float]:
    """By vector length, the lower quartile of the cosine of the k-th neighbour among all ``rows``.

    Measured for ``SAMPLE_QUERIES`` rows chosen by a hash of their ids, whose
    vectors go to every task; a length that isn't among them is left out.
    """
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_QUERIES).toPandas()["vector"]
    sample = {length: np.stack(part) for length, part in chosen.groupby(chosen.map(len))}

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch["vector"].groupby(batch["vector"].map(len)):
                if length in sample:
                    scores = np.sort(cosines(sample[length], np.stack(part)), axis=1)[:, -k - 1:]
                    yield pd.DataFrame({"length": length, "query": np.repeat(np.arange(len(scores)), scores.shape[1]), "cosine": scores.ravel()})

    best = Window.partitionBy("length", "query").orderBy(F.desc("cosine"))
    found = (rows.select("vector").mapInPandas(near, "length int, query int, cosine double").withColumn("rank", F.row_number().over(best))
             .where(F.col("rank") == k + 1).groupBy("length").agg(F.percentile("cosine", 0.25).alias("cosine")))
    return {r["length"]: min(max(r["cosine"], 0.0), 0.999) for r in found.collect()}


def nearest_by_cosine(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) with up to ``k`` neighbours of largest cosine found for each query.

    Both tables hold vec_id and vector; vectors are only compared with those of
    their length.  Zero vectors take no part and a query doesn't match its own
    id.  Ties go to the smaller id.
    """
    queries, rows = (df.where(F.exists("vector", lambda x: x != 0)) for df in (queries, rows))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    same = stored(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                  .withColumn("first_id", F.min("vec_id").over(copies)), "distinct-vectors")
    distinct = same.where("copy = 1").select("vec_id", "vector")
    counts, cosine = distinct.groupBy(F.size("vector").alias("length")).count().collect(), typical_cosines(distinct, k)
    hashing = {length: ProbedHash.drawn(length, max(1, round(math.log(max(1, count / ROWS_PER_BUCKET), 3))), cosine.get(length, 0.0))
               for length, count in counts}

    def units(vectors: pd.Series) -> np.ndarray:
        scaled = np.stack([v / np.abs(v).max() for v in vectors])
        return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)

    def buckets(vectors: pd.Series, probe: bool) -> pd.Series:
        found = [pd.Series(dtype=object)]
        for length, part in vectors[vectors.map(len).isin(list(hashing))].groupby(vectors.map(len)):
            own = hashing[length]
            names = map(own.probes, units(part)) if probe else (["/".join(map(str, [t, *c])) for t, c in enumerate(cells)] for cells in own.cells(units(part)))
            found.append(pd.Series([[f"{length}:{name}" for name in visited] for visited in names], index=part.index, dtype=object))
        return pd.concat(found).reindex(vectors.index)

    @F.pandas_udf("array<string>")
    def own_buckets(vectors: pd.Series) -> pd.Series:
        return buckets(vectors, False)

    @F.pandas_udf("array<string>")
    def probed_buckets(vectors: pd.Series) -> pd.Series:
        return buckets(vectors, True)

    asked = queries.select(F.explode(probed_buckets("vector")).alias("group"), F.col("vec_id").alias("query_id"), "vector")
    indexed = distinct.select(F.explode(own_buckets("vector")).alias("group"), "vec_id", "vector")
    near = tile_matches(asked, indexed, k, cosines, "double")[0].select("query_id", "vec_id", "score").distinct()
    own = queries.select(F.col("vec_id").alias("query_id"), "vector").join(distinct.withColumnRenamed("vec_id", "first_id"), "vector")
    found = (near.withColumnRenamed("vec_id", "first_id").unionByName(own.select("query_id", "first_id", F.lit(1.0).alias("score")))
             .groupBy("query_id", "first_id").agg(F.max("score").alias("score"))
             .join(same.select("first_id", "vec_id"), "first_id").where("vec_id != query_id").withColumn("tile", F.lit(0)))
    return merged(found, k, FAN_IN)


def run_nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest neighbours found for every fiftieth embedding among all others."""
    rows = usable_vectors(corpus_table(spark, root, "embeddings", "vec_id", "embedding"), "vec_id", "embedding")
    return nearest_by_cosine(rows.where("vec_id % 50 = 0"), rows, NEIGHBOURS)
