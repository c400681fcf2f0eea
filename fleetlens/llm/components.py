"""Connected components of a link table, computed as Spark joins.

Alternates two contraction steps until the links no longer change.  The first
hangs every larger neighbour of a node on the node's smallest neighbour, the
second does the same with the smaller neighbours.  The links then form stars
whose centre is the smallest node of the component.  The number of passes
grows with the logarithm of the longest chain; no node's neighbours are ever
gathered into one row or sent to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _hang(pairs: DataFrame, keep_larger: bool) -> DataFrame:
    """Re-hangs the neighbours of each ``node`` on the smallest one (``pairs`` lists node, other)."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("root"))
    moved = pairs.join(smallest, "node")
    if keep_larger:
        moved = moved.where("other > node").select(F.col("other").alias("node"), "root")
    else:
        moved = moved.select(F.col("other").alias("node"), "root").union(smallest)
    return moved.where("node > root").distinct()


def component_roots(links: DataFrame, first: str, second: str) -> DataFrame:
    """(node, root) for every linked node that is not itself the smallest of its component.

    ``first`` and ``second`` name the two long columns of ``links``; the order
    within a link, repeated links and self-links don't matter, and links with a
    NULL end are ignored.  Without links the result is empty.
    """
    links = stored(links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("root"))
                   .where(F.col(first).isNotNull() & F.col(second).isNotNull()).where("node > root").distinct(), "links")
    seen = _checksum(links)
    while seen[0]:
        both = (links.select("node", F.col("root").alias("other"))
                .union(links.select(F.col("root").alias("node"), F.col("node").alias("other"))))
        larger = _hang(both, keep_larger=True)
        links = stored(_hang(larger.select("node", F.col("root").alias("other")), keep_larger=False), "links")
        now = _checksum(links)
        if now == seen:
            break
        seen = now
    return links
