"""Removal of repeated passages of lines.

A text is first cut into chunks where a rolling hash over its line hashes says
so.  The places depend on the lines around them only, so a passage is cut alike
in every text that holds it, and chunks that occur again are found by one hash
each.  A passage seldom begins and ends with a chunk, so outside of repeated
chunks every two neighbouring lines are compared as well, which carries a match
to its first and last line.

Of each repeated piece the first one, by document id and position,
stays.  What repeats is removed as whole runs of lines if it holds enough text:
short lines that many texts share, such as a closing bracket or ``return``, are
no passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import corpus_table, stored

CHUNK_LINES = 8
MIN_CHARS = 100

def pieces_of(lines: list[str], chunk_lines: int) -> Iterator[tuple[int, int]]:
    """(first, end) of every two neighbouring lines, and of the content-defined chunks of three lines or more.

    On average a chunk has ``chunk_lines`` lines.
    """
    first, before = 0, 0
    for i, line in enumerate(lines, 1):
        own = xxhash.xxh64_intdigest(line.encode())
        if (3 * before + own) % chunk_lines == 0 or i == len(lines):
            if i - first > 2:
                yield first, i
            first = i
        if i > 1:
            yield i - 2, i
        before = own


def _hashes(chunk_lines: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for doc, text_hash, text in zip(*(column.to_pylist() for column in batch.columns)):
            lines = text.split("\n")
            rows.extend((doc, text_hash, a, b, xxhash.xxh64_intdigest("\n".join(lines[a:b]).encode()) - (1 << 63)) for a, b in pieces_of(lines, chunk_lines))
        yield _batch(rows, id=pa.int64(), text_hash=pa.int64(), line=pa.int32(), end=pa.int32(), hash=pa.int64())


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for doc, text_hash, text, marks in zip(*(column.to_pylist() for column in batch.columns)):
            lines = text.split("\n")
            rows.extend((doc, text_hash, m["line"], m["end"], m["hash"], m["is_first"], "\n".join(lines[m["line"]:m["end"]])) for m in marks)
        yield _batch(rows, id=pa.int64(), text_hash=pa.int64(), line=pa.int32(), end=pa.int32(), hash=pa.int64(), is_first=pa.bool_(), piece=pa.string())


def _batch(rows: list[tuple], **types: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, types.values())], list(types))


def candidates(texts: DataFrame, chunk_lines: int) -> DataFrame:
    """(id, text_hash, line, end, hash, is_first) of the pieces whose hash occurs again, and of the first piece with each.

    Places that overlap the first one don't count.  Windows within a repeated
    chunk are left out, as the chunk stands for them.
    """
    pieces = stored(texts.mapInArrow(partial(_hashes, chunk_lines), "id long, text_hash long, line int, end int, hash long"), "line-pieces")
    first = (pieces.groupBy("hash").agg(F.count("*").alias("copies"), F.min(F.struct("id", "text_hash", "line", "end")).alias("first"))
             .where("copies > 1").select("hash", "first"))
    same_text = "id = first.id and text_hash = first.text_hash"
    again = stored(pieces.join(first, "hash").withColumn("is_first", F.expr(f"{same_text} and line = first.line"))
                   .where(f"is_first or not ({same_text} and line < first.end)").drop("first"), "repeated-hashes")
    copies, is_chunk = again.where("not is_first"), F.col("end") - F.col("line") > 2
    within = copies.where(is_chunk).select("id", "text_hash", F.explode(F.expr("sequence(line, end - 2)")).alias("line")).distinct()
    needed = copies.where(is_chunk).unionByName(copies.where(~is_chunk).join(within, ["id", "text_hash", "line"], "left_anti"))
    return needed.unionByName(again.where("is_first").join(needed.select("hash").distinct(), "hash", "left_semi"))


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """(id, text_hash, first_line, end_line) of every run of lines that also occurs earlier in the corpus.

    Hashes find the candidates; a piece counts as repeated only if its bytes
    equal those of the first piece with its hash.  The hash of the whole text
    tells apart rows that share an id.  Runs of one text don't overlap.  The
    length of the chunks changes the work, not the runs.
    """
    texts = (docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
             .where(F.col("id").isNotNull() & F.col("text").isNotNull()))
    marks = (candidates(texts, chunk_lines).groupBy("id", "text_hash")
             .agg(F.collect_set(F.struct("line", "end", "hash", "is_first")).alias("marks")))
    # Only candidates take their texts along.
    found = stored(texts.join(marks, ["id", "text_hash"]).select("id", "text_hash", "text", "marks")
                   .mapInArrow(_texts, "id long, text_hash long, line int, end int, hash long, is_first boolean, piece string"), "repeated-pieces")
    kept = found.where("is_first").select("hash", F.col("piece").alias("kept_piece")).dropDuplicates(["hash"])
    repeated = found.where("not is_first").join(kept, "hash").where("piece = kept_piece")
    lines = repeated.select("id", "text_hash", F.explode(F.expr("sequence(line, end - 2)")).alias("line")).distinct()
    run = F.col("line") - F.row_number().over(Window.partitionBy("id", "text_hash").orderBy("line"))
    return (lines.withColumn("run", run).groupBy("id", "text_hash", "run")
            .agg(F.min("line").alias("first_line"), (F.max("line") + 2).alias("end_line")).drop("run"))


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated runs of lines cut out of the text, and ``removed_lines`` (int) added or replaced.

    Runs with fewer than ``min_chars`` characters besides white space stay, and
    so does every row, also one whose text is left empty.  Rows with a NULL id
    or text stay as they are.  Rows equal in id and text count as one document.
    """
    removed = (repeated_runs(docs, id_column, text_column).groupBy("id", "text_hash")
               .agg(F.collect_list(F.struct("first_line", "end_line")).alias("cuts")))
    joined = docs.join(removed, (docs[id_column] == removed["id"]) & (F.xxhash64(docs[text_column]) == removed["text_hash"]), "left")
    whole = docs[text_column]
    lines = F.split(whole, "\n", -1)

    def is_passage(cut: F.Column) -> F.Column:
        run = F.array_join(F.slice(lines, cut["first_line"] + 1, cut["end_line"] - cut["first_line"]), "")
        return F.length(F.regexp_replace(run, r"\s+", "")) >= min_chars

    passages = next(name for i in range(len(docs.columns) + 1) if (name := f"_passages_{i}") not in docs.columns)
    kept = F.filter(lines, lambda line, i: ~F.exists(F.col(passages), lambda cut: (i >= cut["first_line"]) & (i < cut["end_line"])))
    text = F.when(F.coalesce(F.size(passages), F.lit(0)) < 1, whole).otherwise(F.array_join(kept, "\n")).alias(text_column)
    count = F.coalesce(F.aggregate(passages, F.lit(0), lambda total, c: total + c["end_line"] - c["first_line"]), F.lit(0))
    return (joined.withColumn(passages, F.filter(removed["cuts"], is_passage))
            .select(*[text if c == text_column else docs[c] for c in docs.columns if c != "removed_lines"], count.alias("removed_lines")))


def run_line_deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text after repeated runs of lines are removed."""
    return without_repeated_lines(corpus_table(spark, root, "documents", "doc_id", "text"))
