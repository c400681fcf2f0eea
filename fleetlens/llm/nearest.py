"""Best matches of query vectors among all vectors, computed tile by tile.

Queries and rows that belong together (by a group key) are dealt into tiles of
bounded size, and each pair of a query tile and a row tile is one task's work.
Tiles grow with the group, so that rows of a large table are copied to few
tasks and a small table still fills several.  Within a pair, blocks of queries
are multiplied with all rows, and only every query's best rows are kept by
partial selection.  The short lists of one query are then merged in a tree of
bounded steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.storage import stored

TILE_COMPONENTS = 1 << 22
SMALL_TILE_COMPONENTS = 1 << 18
BLOCK_PAIRS = 1 << 21
FAN_IN = 16


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Column indices of the ``k`` largest scores per row, ties to the smaller id, in no order; -1 fills up."""
    count = min(k, scores.shape[1])
    cut = np.partition(scores, scores.shape[1] - count, axis=1)[:, -count][:, None]
    out = np.full((len(scores), k), -1)
    row, column = np.nonzero(scores >= cut)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    out[row[place < k], place[place < k]] = column[place < k]
    return out


def tile_pairs(queries: DataFrame, rows: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
               schema: str) -> tuple[DataFrame, int]:
    """What ``compare`` returns for every pair of a query tile and a row tile of one group, and the most row tiles of a group.

    ``queries`` has the columns group, query_id and vector, ``rows`` group,
    vec_id and vector; further columns reach ``compare`` too, and so does
    ``row_tile``, the number of the rows' tile.
    """
    def tiles(df: DataFrame, name: str) -> DataFrame:
        components = F.count("*") * F.max(F.size("vector"))
        count = F.greatest(F.ceil(components / TILE_COMPONENTS), F.ceil(F.sqrt(components / SMALL_TILE_COMPONENTS)))
        return df.groupBy("group").agg(count.alias(name))

    grid = stored(tiles(queries, "query_tiles").join(tiles(rows, "row_tiles"), "group"), "tile-grid")

    def dealt(df: DataFrame, id_column: str, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)).alias(other)
        fresh = [F.col(c).alias(c) for c in df.columns]  # both sides may stem from one table
        return df.join(grid, "group").select(*fresh, F.pmod(F.xxhash64(id_column), F.col(f"{own}s")).alias(own), every)

    keys = ["group", "query_tile", "row_tile"]
    pairs = (dealt(queries, "query_id", "query_tile", "row_tile").groupBy(*keys)
             .cogroup(dealt(rows, "vec_id", "row_tile", "query_tile").groupBy(*keys)).applyInPandas(compare, schema))
    return pairs, grid.agg(F.max("row_tiles")).first()[0] or 0


def query_blocks(queries: int, rows: int) -> Iterator[slice]:
    """Consecutive runs of queries whose pairs with all ``rows`` fit in memory."""
    size = max(1, BLOCK_PAIRS // max(1, rows))
    return (slice(start, start + size) for start in range(0, queries, size))


def tile_matches(queries: DataFrame, rows: DataFrame, k: int, score: Callable[[np.ndarray, np.ndarray], np.ndarray],
                 score_type: str) -> tuple[DataFrame, int]:
    """(query_id, vec_id, score, tile) with each query's ``k`` best other rows per row tile, and the most row tiles of a group.

    ``queries`` has the columns group, query_id and vector, ``rows`` group,
    vec_id and vector.  ``score`` takes two matrices and returns the score of
    each pair.
    """
    def match(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "tile": []})]
        if not right.empty:
            asked, ids, vectors = left["query_id"].to_numpy(), right["vec_id"].to_numpy(), np.stack(right["vector"])
            for block in query_blocks(len(left), len(right)):
                scores = score(np.stack(left["vector"][block]), vectors)
                row, column = np.repeat(np.arange(len(scores)), k + 1), best_of(scores, ids, k + 1).ravel()
                real = (column >= 0) & (ids[column] != asked[block][row])
                row, column = row[real], column[real]
                found.append(pd.DataFrame({"query_id": asked[block][row], "vec_id": ids[column], "score": scores[row, column],
                                           "tile": int(right["row_tile"].iloc[0])}))
        return pd.concat(found[1:] or found)

    return tile_pairs(queries, rows, match, f"query_id long, vec_id long, score {score_type}, tile long")


def merged(matches: DataFrame, k: int, lists: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best of all lists, merged ``FAN_IN`` at a time."""
    while lists > FAN_IN:
        matches = matches.withColumn("tile", F.floor(F.col("tile") / FAN_IN))
        window = Window.partitionBy("query_id", "tile").orderBy(F.desc("score"), "vec_id")
        matches = matches.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k).drop("rank")
        lists = -(-lists // FAN_IN)
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def usable_vectors(df: DataFrame, id_column: str, vector_column: str, *others: str) -> DataFrame:
    """(vec_id, vector as doubles, others) without vectors that are NULL, empty or hold NULL or non-finite components."""
    limit = F.lit(float("inf"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return (df.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"), *others)
            .where("vec_id is not null and size(vector) > 0").where(fine))


def whole_components(vector: Column | str, scale: int) -> Column:
    """The components times ``scale``, rounded down to whole numbers that are held as doubles.

    Doubles from 2**53 on are whole already and stay as they are.
    """
    return F.transform(vector, lambda x: F.when(F.abs(x * scale) < 2.0 ** 53, F.floor(x * scale).cast("double")).otherwise(x * scale))
