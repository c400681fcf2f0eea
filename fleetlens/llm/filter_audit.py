"""How document filters interact: what each one removes alone, after the others, and on average.

Five quality filters judge every document; the audit reports, for each order in
which they could be applied, what every step removes.  All of it follows from
one small table: the number of documents per part and set of failed filters.
For a coalition of filters, the documents that fail any of them are removed;
the difference between two nested coalitions is one step of an order.

A filter's fair share of the removals (its Shapley value, the mean of what it
removes over all orders) comes from the Hart-Mas-Colell potential: computed
recursively over all 32 coalitions, the potential of all filters minus that of
all but one is the share of that one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import corpus_table

#: Few words, few distinct words, many capitals, code signs, copy of another document.
FILTERS = "ABCDE"
COALITIONS = 1 << len(FILTERS)
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CODE_SIGNS = b"#$%&*|"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed_filters(text: str | None) -> int:
    """The filters A to D that a whole text fails, as a sum of 1, 2, 4 and 8; NULL counts as an empty text."""
    data = (text or "").encode()
    words = data.split()  # bytes are split at the ASCII white space only
    return ((len(words) < MIN_WORDS)
            + 2 * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
            + 4 * (100 * (len(data) - len(data.translate(None, CAPITALS))) > MAX_CAPITAL_PERCENT * len(text or ""))
            + 8 * (len(data) != len(data.translate(None, CODE_SIGNS))))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, documents, good, toxic): documents per source and set of failed filters.

    Of equal texts, the one with the smallest doc_id is the original and the
    others are copies; rows that share that smallest doc_id are all originals.
    A NULL doc_id counts as larger than any.  Copies are counted within tasks
    before they move, so a text that a third of all rows share is no burden.
    """
    @F.pandas_udf("int")
    def failed(texts: pd.Series) -> pd.Series:
        return texts.map(failed_filters)

    marks = labels.groupBy("doc_id").agg(F.max(F.expr("quality <=> 1")).alias("is_good"), F.max(F.expr("toxic <=> 1")).alias("is_toxic"))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed("text").alias("failed"),
                         F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("content"))
    known = judged.join(marks, "doc_id", "left").fillna(False, ["is_good", "is_toxic"])
    known = known.withColumn("id", F.coalesce("doc_id", F.lit(2 ** 63 - 1)))
    kinds = ["content", "part", "failed", "is_good", "is_toxic"]
    texts = (known.groupBy("id", *kinds).agg(F.count("*").alias("rows"))
             .groupBy(*kinds).agg(F.sum("rows").alias("rows"), F.min(F.struct("id", "rows")).alias("first")))
    originals = texts.groupBy("content").agg(F.min("first.id").alias("original_id"))
    texts = texts.join(originals, "content").withColumn("originals", F.expr("if(first.id = original_id, first.rows, 0)"))
    both = F.explode(F.array(F.struct(F.col("failed"), F.col("originals").alias("n")),
                             F.struct((F.col("failed") + COPY).alias("failed"), (F.col("rows") - F.col("originals")).alias("n")))).alias("k")
    return (texts.select("part", "is_good", "is_toxic", both).groupBy("part", "k.failed")
            .agg(F.sum("k.n").alias("documents"), F.sum(F.expr("if(is_good, k.n, 0)")).alias("good"), F.sum(F.expr("if(is_toxic, k.n, 0)")).alias("toxic")))


def potentials(worth: np.ndarray) -> np.ndarray:
    """The potential of each coalition times the factorial of the number of players, which makes it whole.

    ``worth`` has a row per coalition, numbered by the sum of its players' bits.
    """
    players = len(worth).bit_length() - 1
    scale, out = math.factorial(players), np.zeros_like(worth)
    for coalition in range(1, len(worth)):
        without = [coalition ^ 1 << p for p in range(players) if coalition >> p & 1]
        out[coalition] = (scale * worth[coalition] + out[without].sum(axis=0)) // len(without)
    return out


def filter_steps(failed: np.ndarray) -> dict[str, np.ndarray]:
    """Every step of every order, from the (documents, good, toxic) counts of one part by set of failed filters."""
    coalitions = np.arange(COALITIONS)
    removed = ((coalitions[:, None] & coalitions[None, :]) != 0) @ failed
    everyone, potential = COALITIONS - 1, potentials(removed[:, 0])
    orders = np.array(list(permutations(range(len(FILTERS)))))
    own = 1 << orders
    after = own.cumsum(axis=1)
    before = after - own
    lost = removed[after] - removed[before]
    columns = {"filter_order": np.repeat(["".join(FILTERS[i] for i in order) for order in orders], len(FILTERS)),
               "step": np.tile(np.arange(1, len(FILTERS) + 1), len(orders))}
    counts = [failed[:, 0].sum() - removed[after, 0], lost[..., 0], removed[own, 0] - lost[..., 0], removed[everyone, 0] - removed[everyone - own, 0],
              lost[..., 1], lost[..., 2], potential[everyone] - potential[everyone - own]]
    return columns | {name: values.ravel() for name, values in zip(COUNTS, counts)}


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: documents kept, removed and lost, and the step's filter's share.

    ``docs`` holds doc_id, text and source, ``labels`` doc_id, quality and
    toxic.  A part is a source; NULL and the empty source are one.  ``shapley``
    is what the step's filter removes, summed over all orders.  Several labels
    of one document count as good or toxic if any of them does.  Without
    documents the result is empty.
    """
    cells = F.map_from_entries(F.collect_list(F.struct("failed", F.array("documents", "good", "toxic"))))
    parts = (failure_counts(docs, labels).groupBy("part").agg(cells.alias("cells"))
             .select("part", F.expr(f"transform(sequence(0, {COALITIONS - 1}), f -> coalesce(cells[f], array(0L, 0L, 0L)))").alias("failed")))

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, failed in zip(batch["part"], batch["failed"]):
                yield pd.DataFrame({"part": part, **filter_steps(np.stack(failed).astype(np.int64))})

    return parts.mapInPandas(steps, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS))


def run_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents, by source."""
    return audit_filters(corpus_table(spark, root, "documents", "doc_id", "text", "source"), corpus_table(spark, root, "labels", "doc_id", "quality", "toxic"))
