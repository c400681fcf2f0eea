"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes that also starts anywhere else is covered and
removed.  To find these strings without sorting all of them, texts are parsed
into phrases: a rolling hash is taken over every short gram, and a phrase is a
run of strings whose smallest gram hash is the same.  Neighbouring phrases
overlap by ``length - 1`` bytes, so each string lies in exactly one phrase, and
equal strings always lie in phrases with the same smallest hash.

Phrases decide most strings without looking into them: a smallest hash seen
once means that nothing repeats, and phrases equal as a whole repeat entirely.
Only phrases that agree in their smallest hash but differ elsewhere, at the
edges of repeated passages, are opened: they are parsed again with longer grams,
and what even then stays open is counted string by string.  All counts are
ordinary aggregations that combine before the shuffle, so a passage shared by a
third of all documents doesn't load one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import corpus_table, stored

LENGTH = 200
GRAMS = (48, 160, 190)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RollingHash:
    """64-bit hashes of any substrings of a byte string, from one pass of prefix sums."""

    def __init__(self, data: bytes, salt: int = 0):
        codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint64)
        codes = _mixed(codes + np.uint64(1 + 256 * salt))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(BASE, len(codes)), dtype=np.uint64)])
        self.back = _powers(INVERSE, len(codes) + 1)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.back[start])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, from running minima within blocks."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _string_starts(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For texts joined end to end: where each string of ``length`` bytes starts, and the number of its text."""
    counts = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    return np.arange(len(text)) + np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts), text


def phrases(texts: list[bytes], gram: int, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Number of the text, start, number of strings, smallest gram hash and content hash of each phrase.

    The last array marks phrases whose smallest hash occurs more than once in
    their text: they may repeat themselves.  Texts below ``length`` bytes have
    no phrases.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    start, text = _string_starts(sizes, length)
    if not len(start):
        return tuple(np.array([], dtype=t) for t in ("i8", "i4", "i4", "u8", "u8", "?"))
    gram = min(gram, length)
    joined = b"".join(texts)
    rolling = RollingHash(joined)
    grams = rolling.of(slice(0, len(joined) - gram + 1), slice(gram, len(joined) + 1))
    smallest = sliding_minimum(grams, length - gram + 1)[start]
    first = np.flatnonzero(np.r_[True, (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1])])
    strings = np.diff(np.r_[first, len(start)])
    begin, smallest, text = start[first], smallest[first], text[first]
    content = _mixed(rolling.of(begin, begin + strings + length - 1) + strings.astype(np.uint64))
    mark = _mixed(np.arange(1, len(sizes) + 1, dtype=np.uint64))  # tells equal hashes of different texts apart
    known, which = np.unique(smallest ^ mark[text], return_inverse=True)
    marked = grams ^ np.repeat(mark, sizes)[:len(grams)]
    spot = np.minimum(np.searchsorted(known, marked), len(known) - 1)
    again = np.bincount(spot[known[spot] == marked], minlength=len(known)) > 1
    return text, (begin - (np.cumsum(sizes) - sizes)[text]).astype("i4"), strings.astype("i4"), smallest, content, again[which]


def _phrase_rows(batches: Iterator[pa.RecordBatch], gram: int, length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.slice(at, 200)
            text, start, strings, smallest, content, again = phrases(part.column(2).to_pylist(), gram, length)
            piece = part.column(1).to_numpy()[text]
            yield pa.RecordBatch.from_arrays([pa.array(part.column(0).to_numpy()[text]), pa.array(piece), pa.array(piece + start), pa.array(strings),
                                              pa.array(smallest.view("i8")), pa.array(content.view("i8")), pa.array(again)],
                                             ["id", "piece", "start", "strings", "smallest", "content", "again"])


def _string_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A row for each string, with 96 bits of hash."""
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.slice(at, 2000)
            texts = part.column(2).to_pylist()
            sizes = np.array([len(t) for t in texts])
            start, text = _string_starts(sizes, length)
            first, second = (RollingHash(b"".join(texts), salt).of(start, start + length) for salt in (0, 1))
            within = start - (np.cumsum(sizes) - sizes)[text] + part.column(1).to_numpy()[text]
            yield pa.RecordBatch.from_arrays([pa.array(part.column(0).to_numpy()[text]), pa.array(within.astype("i4")),
                                              pa.array(first.view("i8")), pa.array((second >> np.uint64(32)).astype("u4").view("i4"))],
                                             ["id", "start", "first_hash", "second_hash"])


def _decided(pieces: DataFrame, gram: int, length: int) -> tuple[DataFrame, DataFrame]:
    """Runs of repeated strings that whole phrases prove, and one phrase of each content that stays open."""
    parsed = stored(pieces.mapInArrow(lambda b: _phrase_rows(b, gram, length), "id long, piece int, start int, strings int, smallest long, content long, again boolean"), "phrases")
    shared = (parsed.groupBy("smallest").agg(F.count("*").alias("copies"), F.max("again").alias("again"), (F.min("content") == F.max("content")).alias("alike"))
              .where("copies > 1 or again").select("smallest", F.expr("alike and not again").alias("alike")))
    sharing = stored(parsed.drop("again").join(shared, "smallest"), "shared-phrases")
    unlike = sharing.where("not alike")
    contents = unlike.groupBy("smallest", "content").agg(F.count("*").alias("copies"), F.min("id").alias("id"))
    first = unlike.join(contents.drop("copies"), ["smallest", "content", "id"]).groupBy("smallest", "content", "id").agg(F.min(F.struct("start", "piece", "strings")).alias("at"))
    copied = unlike.join(contents.where("copies > 1").select("smallest", "content"), ["smallest", "content"])
    whole = sharing.where("alike").select("id", "start", "strings").union(copied.select("id", "start", "strings"))
    return whole, first.select("id", "at.piece", "at.start", "at.strings")


def _opened(pieces: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """The bytes of ``phrases``, cut out of the pieces they were found in."""
    return pieces.join(phrases, ["id", "piece"]).select("id", F.col("start").alias("piece"), F.expr(f"substring(data, start - piece + 1, strings + {length - 1})").alias("data"))


def repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, start, strings): runs of starts in a document whose strings of ``length`` bytes also start elsewhere.

    ``docs`` has the columns id (long) and text, both without NULLs.
    """
    pieces = docs.select("id", F.lit(0).alias("piece"), F.encode("text", "UTF-8").alias("data"))
    found = []
    for gram in GRAMS:
        whole, open_phrases = _decided(pieces, gram, length)
        found.append(whole)
        pieces = stored(_opened(pieces, open_phrases, length), "open-phrases")
    strings = stored(pieces.mapInArrow(lambda b: _string_rows(b, length), "id long, start int, first_hash long, second_hash int"), "edge-strings")
    again = strings.groupBy("first_hash", "second_hash").agg(F.count("*").alias("copies")).where("copies > 1").drop("copies")
    return reduce(DataFrame.union, found).union(strings.join(again, ["first_hash", "second_hash"]).select("id", "start", F.lit(1).alias("strings")))


def covered_spans(runs: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal (start, end) byte spans covered by the strings of ``runs``, rows of (start, strings)."""
    spans: list[tuple[int, int]] = []
    for start, strings in sorted(map(tuple, runs)):
        end = start + strings - 1 + length
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def without_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row with an id: id, n_bytes, ``removed`` (array of start and end bytes) and ``kept``, the bytes left.

    A NULL text counts as empty; texts shorter than ``length`` bytes stay whole.
    ``kept`` is binary, as a cut can fall inside a character.  Ids must be unique.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).where("id is not null")
    runs = repeated_runs(texts, length).groupBy("id").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sizes, removed, kept = [], [], []
                for text, found in zip(part.column(1).to_pylist(), part.column(2)):
                    data, left, end = text.encode(), [], 0
                    pairs = found.values.flatten() if found.is_valid else None
                    spans = covered_spans(np.stack([p.to_numpy() for p in pairs], axis=1).tolist(), length) if pairs else []
                    for span in spans:
                        left.append(data[end:span[0]])
                        end = span[1]
                    sizes.append(len(data))
                    removed.append([{"start": a, "end": b} for a, b in spans])
                    kept.append(b"".join(left) + data[end:])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()),
                                                  pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                                                  pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    return (texts.join(runs, "id", "left").select("id", "text", "runs")
            .mapInArrow(cut, "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", id_column))


def run_documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Sizes and digest of what is left of every document once repeated strings of 200 bytes are gone."""
    cut = without_repeats(corpus_table(spark, root, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
