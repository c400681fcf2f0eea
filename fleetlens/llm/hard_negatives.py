"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

An anchor's positives are its best-scoring rows of the same label.  The
negatives of a positive are the best rows of other labels that score at most as
high as it and at least four fifths of that, so that they are hard but unlikely
to be unlabelled positives.

Scores are exact integer inner products.  Several candidates are multiplied at
once: their components are shifted to be non-negative and packed side by side
into one wide integer, with a field for each that is wide enough for a whole
inner product.  One multiplication by an anchor's component then serves them
all, and the sums are read back from the fields.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.nearest import merged, query_blocks, tile_matches, tile_pairs
from fleetlens.llm.storage import stored

POSITIVES = 5
NEGATIVES = 5
#: Bits of the integers that a double holds exactly, and fields of the unbounded ones used for larger products.
DOUBLE_BITS = 53
FIELDS = 16
LIMIT = 2 ** 63 - 1


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors held as doubles, as exact 64-bit integers (the nearest one beyond their range).

    The packed integers are held in doubles while a field or more fits their 53
    exact bits, which lets one matrix product multiply them all.
    """
    anchor_low, row_low = int(anchors.min()), int(rows.min())
    largest = (int(anchors.max()) - anchor_low) * (int(rows.max()) - row_low) * rows.shape[1]
    bits = max(1, largest.bit_length())
    fields = DOUBLE_BITS // bits
    if not fields:
        exact = np.vectorize(int, otypes=[object])
        anchors, rows, fields = exact(anchors), exact(rows), FIELDS
    left, right = anchors - anchor_low, rows - row_low
    width = -(-len(right) // fields)
    packed = right[:width].copy()
    for field in range(1, fields):
        part = right[field * width:(field + 1) * width]
        packed[:len(part)] += part * (1 << bits * field)
    sums = left @ packed.T
    sums = sums if sums.dtype == object else sums.astype(np.int64)
    out = np.empty((len(left), len(right)), dtype=sums.dtype)
    for field in range(fields):
        part = out[:, field * width:(field + 1) * width]
        part[:] = (sums[:, :part.shape[1]] >> bits * field) & ((1 << bits) - 1)
    shift = left.sum(axis=1)[:, None] * row_low + right.sum(axis=1)[None, :] * anchor_low + rows.shape[1] * anchor_low * row_low
    if out.dtype == object:
        return np.clip(out + shift, -LIMIT, LIMIT).astype(np.int64)
    out += shift.astype(np.int64)
    return out


def in_range(anchor: np.ndarray, highest: np.ndarray, row: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each (anchor, highest) the first ``k`` candidates of that anchor scoring from four fifths of ``highest`` up to it.

    Candidates are given by ``row`` (their anchor), ``score`` and ``ids``.
    Returns the places of the pairs and of their candidates.
    """
    is_candidate = np.repeat([False, True], [len(anchor), len(row)])
    order = np.lexsort((np.r_[np.zeros_like(anchor), ids], is_candidate, -np.r_[highest, score], np.r_[anchor, row]))
    before = np.cumsum(is_candidate[order])
    start = np.empty(len(anchor), dtype=int)
    start[order[~is_candidate[order]]] = before[~is_candidate[order]]
    candidates = order[is_candidate[order]] - len(anchor)
    place = start[:, None] + np.arange(k)
    inside = place < len(candidates)
    pair, place = np.nonzero(inside)[0], place[inside]
    found = candidates[place]
    good = (row[found] == anchor[pair]) & (score[found] >= highest[pair] - highest[pair] // 5)
    return pair[good], found[good]


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    Both tables hold vec_id, label and vector, of whole numbers.  Higher scores
    come first and ties go to the smaller id, for positives and negatives
    alike; an anchor doesn't match its own id.  Rows without a label take no
    part, and vectors are only compared with those of their length.  A positive
    that scores below zero has no negatives, nor has one without rows of other
    labels in its range.
    """
    length = F.size("vector")
    anchors, rows = (df.where("label is not null").select("vec_id", "label", "vector") for df in (anchors, rows))
    same = F.concat_ws("/", length, "label").alias("group")
    best, lists = tile_matches(anchors.select(same, F.col("vec_id").alias("query_id"), "vector"), rows.select(same, "vec_id", "vector"),
                               positives, packed_products, "long")
    chosen = stored(merged(best, positives, lists), "positives").groupBy("query_id").agg(
        F.collect_list("vec_id").alias("positive_ids"), F.collect_list("score").alias("positive_scores"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        found = [pd.DataFrame({name: [] for name in names})]
        if not right.empty:
            ids, labels, vectors = right["vec_id"].to_numpy(), right["label"].to_numpy(), np.stack(right["vector"])
            for block in query_blocks(len(left), len(right)):
                part = left[block]
                scores = packed_products(np.stack(part["vector"]), vectors)
                anchor = np.repeat(np.arange(len(part)), part["positive_ids"].map(len))
                positive, highest = np.concatenate(part["positive_ids"].to_list()), np.concatenate(part["positive_scores"].to_list())
                top, low = part["positive_scores"].map(max).to_numpy()[:, None], part["positive_scores"].map(min).to_numpy()[:, None]
                row, column = np.nonzero((scores <= top) & (scores >= low - low // 5) & (labels != part["label"].to_numpy()[:, None]))
                pair, candidate = in_range(anchor, highest, row, scores[row, column], ids[column], negatives)
                values = (part["query_id"].to_numpy()[anchor[pair]], positive[pair], ids[column[candidate]], highest[pair], scores[row[candidate], column[candidate]])
                found.append(pd.DataFrame(dict(zip(names, values))))
        return pd.concat(found[1:] or found)

    asked = anchors.withColumnRenamed("vec_id", "query_id").join(chosen, "query_id").withColumn("group", length)
    near, _ = tile_pairs(asked, rows.withColumn("group", length), search,
                         "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    window = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (near.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
