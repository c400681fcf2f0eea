"""Transitive closure of a parent relation with shortest distances.

Paths double in each round: once all pairs up to distance ``reach`` are known,
the pairs exactly ``reach`` apart are extended by every known pair, which gives
all pairs up to twice that distance.  A hierarchy of 12 levels takes four
rounds.  Every round is checkpointed to the shared checkpoint folder, so the
lineage stays one round deep and a lost executor recomputes at most one round.
A parent with very many children is a skewed join key; the adaptive skew-join
split handles it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.sinks import checkpoint_root


def transitive_closure(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """All (node, ancestor, depth) pairs reachable along ``edges``, with the smallest depth.

    ``edges`` holds distinct (child, parent) pairs without NULLs.  A node that
    reaches itself appears with the length of its shortest cycle.
    """
    checkpoint_root(edges.sparkSession)
    found = [edges.select(F.col(child).alias("node"), F.col(parent).alias("ancestor"), F.lit(1).alias("depth")).checkpoint()]
    reach = 1
    while True:
        known = reduce(DataFrame.unionByName, found)
        farthest = found[-1].where(F.col("depth") == reach).select("node", F.col("ancestor").alias("_via"))
        beyond = known.select(F.col("node").alias("_via"), "ancestor", (F.col("depth") + reach).alias("depth"))
        longer = (farthest.join(beyond, "_via").groupBy("node", "ancestor").agg(F.min("depth").alias("depth"))
                  .join(known, ["node", "ancestor"], "left_anti").checkpoint())
        if longer.isEmpty():
            return known
        found.append(longer)
        reach *= 2
