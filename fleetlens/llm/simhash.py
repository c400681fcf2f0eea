"""Near-duplicate documents by SimHash.

A document's fingerprint holds, for each of 64 bits, the majority of that bit
over the hashes of its word shingles.  Documents whose fingerprints differ in
at most ``max_bits`` bits are linked, and linked documents form a group.

Links are found on distinct fingerprints, so exact copies cost nothing.  The
64 bits are cut into ``max_bits + 2`` blocks: two fingerprints within the
radius agree on at least two whole blocks, so only fingerprints that share a
pair of blocks are compared.  A pair of blocks shared by very many
fingerprints is split into tiles, and tiles are compared pairwise in separate
tasks.  The comparison itself is bit-sliced (see :func:`close_pairs`).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import component_roots
from fleetlens.llm.storage import corpus_table, stored

SEED = 42
TILE = 4096
BLOCK = 1024
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 for a text without words (or NULL).

    A-Z are lower-cased, words are separated by ASCII white space, and a text
    shorter than one shingle is a single shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*shifted)), dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """(id, text_hash, fingerprint) per row; the fingerprint is stored as a signed long."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], dtype="u8").view("i8"))

    return docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), fingerprint(text_column).alias("fingerprint"))


def close_pairs(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs i < j of 64-bit ``values`` that differ in at most ``max_bits`` bits.

    Bit b of 64 values is held in one machine word, so one XOR compares a value
    with 64 others in that bit.  The differences are added up in bitwise
    counters with carry, 64 distances per operation.  Words in which every
    distance already exceeds the radius are abandoned after each eight bits.
    """
    n = len(values)
    words = -(-n // 64)
    bits = np.zeros((words * 64, 64), dtype=np.uint8)
    bits[:n] = np.unpackbits(np.ascontiguousarray(values, dtype="<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    row = np.repeat(np.arange(n), words - np.arange(n) // 64)
    word = np.concatenate([np.arange(i // 64, words) for i in range(n)]) if n else row
    counters = [np.zeros(len(row), dtype=np.uint64) for _ in range(max(1, max_bits.bit_length()))]
    over = np.zeros(len(row), dtype=np.uint64)
    for b in range(64):
        carry = planes[b][word] ^ np.where(bits[row, b], FULL, np.uint64(0))
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        over |= carry
        if b % 8 == 7:
            above, equal = np.zeros(len(row), dtype=np.uint64), np.full(len(row), FULL)
            for k in reversed(range(len(counters))):
                if max_bits >> k & 1:
                    equal = equal & counters[k]
                else:
                    above, equal = above | equal & counters[k], equal & ~counters[k]
            over |= above
            alive = over != FULL
            row, word, over, counters = row[alive], word[alive], over[alive], [c[alive] for c in counters]
    cell, bit = np.nonzero(np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    first, second = row[cell], word[cell] * 64 + bit
    real = (second > first) & (second < n)
    return first[real], second[real]


def spanning_links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same values as all close pairs do, at most one per value."""
    first, second = close_pairs(values, max_bits)
    root = np.arange(len(values))
    while True:
        before = root.copy()
        np.minimum.at(root, second, root[first])
        np.minimum.at(root, first, root[second])
        root = root[root]
        if (root == before).all():
            break
    linked = np.nonzero(root != np.arange(len(values)))[0]
    return values[linked], values[root[linked]]


def _link_blocks(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compares the fingerprints of rows sorted by ``tile``, a few whole tiles at a time."""
    def compare(tiles: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, tiles[1:] != tiles[:-1]]) if len(tiles) else np.array([], dtype=int)
        ends, at, found = np.r_[starts[1:], len(tiles)].astype(int), 0, []
        while at < len(starts):
            last = max(at, int(np.searchsorted(ends, starts[at] + BLOCK, side="right")) - 1)
            found.append(spanning_links(np.unique(values[starts[at]:ends[last]].view("u8")), max_bits))
            at = last + 1
        first, second = (np.concatenate([f[k] for f in found]).view("i8") if found else np.array([], dtype="i8") for k in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(first), pa.array(second)], ["first", "second"])

    tiles, values = np.array([], dtype="i8"), np.array([], dtype="i8")
    for batch in batches:
        tiles = np.r_[tiles, batch.column("tile").to_numpy()]
        values = np.r_[values, batch.column("fingerprint").to_numpy()]
        whole = int(np.searchsorted(tiles, tiles[-1])) if len(tiles) else 0
        if whole:
            yield compare(tiles[:whole], values[:whole])
            tiles, values = tiles[whole:], values[whole:]
    yield compare(tiles, values)


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (first, second) that connect all distinct ``fingerprint`` values within ``max_bits`` bits."""
    blocks = max_bits + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << edges[k + 1]) - (1 << edges[k])) for k in range(blocks)]
    signed = [m - (1 << 64) if m >> 63 else m for m in (masks[a] | masks[b] for a, b in combinations(range(blocks), 2))]
    keys = F.array(*[F.struct(F.lit(k).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
                     for k, m in enumerate(signed)])
    entries = fingerprints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.pair", "key.bits")
    shared = (entries.groupBy("pair", "bits").agg(F.count("*").alias("members")).where("members > 1")
              .select("pair", "bits", F.ceil(F.col("members") / TILE).alias("tiles")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    tiled = (entries.join(shared, ["pair", "bits"])
             .select("fingerprint", "pair", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
             .select("fingerprint", F.xxhash64("pair", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("tile")))
    return (tiled.repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(lambda batches: _link_blocks(batches, max_bits), "first long, second long").distinct())


def _grouped(docs: DataFrame, id_column: str, text_column: str, shingle_words: int, max_bits: int) -> DataFrame:
    """(id, text_hash, fingerprint, root, group_id) per row; ``root`` is the smallest fingerprint of the group."""
    prints = stored(with_fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    roots = component_roots(fingerprint_links(distinct, max_bits), "first", "second")
    placed = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")))
    groups = placed.join(placed.groupBy("root").agg(F.min("least_id").alias("group_id")), "root")
    return prints.join(groups.select("fingerprint", "root", "group_id"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Per document its ``fingerprint`` (signed long) and ``group_id``, the smallest id of its group.

    Every row comes back once; a NULL or empty text has fingerprint 0 and is
    linked like any other.  A row without an id comes back with the group of
    its fingerprint.  An empty table gives an empty result.
    """
    return _grouped(docs, id_column, text_column, shingle_words, max_bits).select(F.col("id").alias(id_column), "fingerprint", "group_id")


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each group, with all its columns: the one with the smallest id.

    Of different texts under that id the one with the smallest hash stays, of
    rows equal in id and text any one.  Rows without an id all stay.
    """
    texts = (stored(_grouped(docs, id_column, text_column, shingle_words, max_bits).where("id is not null")
                    .groupBy("root", "group_id", "id", "text_hash").agg(F.count("*").alias("copies")), "grouped-texts"))
    least = texts.where("id = group_id")
    first = least.join(least.groupBy("root").agg(F.min("text_hash").alias("kept_hash")), "root")
    repeated = first.where("text_hash = kept_hash and copies > 1").select("id", "text_hash")
    others = texts.where("id > group_id").select("id", "text_hash").union(first.where("text_hash != kept_hash").select("id", "text_hash"))

    def joined(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(keys, (docs[id_column] == keys["id"]) & (F.xxhash64(docs[text_column]) == keys["text_hash"]), how)

    return joined(others.union(repeated), "left_anti").union(joined(repeated, "left_semi").dropDuplicates([id_column, text_column]))


def run_near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document, on 3-word shingles and 2 bits."""
    groups = near_duplicate_groups(corpus_table(spark, root, "documents", "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("group_id").alias("component_id"))
