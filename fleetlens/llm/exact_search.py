"""Exact search for the rows with the largest integer inner product with each query."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.nearest import merged, tile_matches, usable_vectors, whole_components
from fleetlens.llm.storage import corpus_table

MATCHES = 20


def whole_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors held as doubles, exact as 64-bit integers.

    Sums below 2**24 or 2**53 are exact in floating point, which is fastest;
    larger ones take Python integers, and what no 64-bit integer holds is set
    to the nearest one that does.
    """
    bound = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    if bound < 2 ** 24:
        return (left.astype(np.float32) @ right.astype(np.float32).T).astype(np.int64)
    if bound < 2 ** 53:
        return (left @ right.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(left) @ exact(right).T, -(2 ** 63) + 1, 2 ** 63 - 1).astype(np.int64)


def exact_top_k(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) with the ``k`` largest integer inner products of each query.

    Both tables hold vec_id and vector, of whole numbers; a query doesn't match
    its own id.  Ties go to the smaller id.  Vectors of different lengths are
    only compared with their own kind.
    """
    by_length = F.size("vector").alias("group")
    found, lists = tile_matches(queries.select(by_length, F.col("vec_id").alias("query_id"), "vector"), rows.select(by_length, "vec_id", "vector"),
                                k, whole_products, "long")
    return merged(found, k, lists)


def run_exact_inner_product_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, on components scaled by 64 and rounded down."""
    rows = usable_vectors(corpus_table(spark, root, "embeddings", "vec_id", "embedding"), "vec_id", "embedding")
    rows = rows.withColumn("vector", whole_components("vector", 64))
    return exact_top_k(rows.where("vec_id % 20 = 0"), rows, MATCHES)
