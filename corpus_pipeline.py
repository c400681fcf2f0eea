"""Cleans and prepares a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, tables_folder) and returns a DataFrame; it works
on everything its predecessor kept.  :func:`run` applies the stages to the
documents table, storing the result of each before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.lines import without_repeated_lines
from fleetlens.llm.mixing import in_mixed_order
from fleetlens.llm.sentencepieces import load_vocabulary, tokenize
from fleetlens.llm.simhash import keep_one_per_group
from fleetlens.llm.storage import corpus_table, stored
from fleetlens.llm.toxicity import without_toxic

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return without_toxic(docs, corpus_table(spark, tables, "labels", "doc_id", "toxic"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with each repeated run of lines left only where it first occurs."""
    cut = without_repeated_lines(docs)
    return cut.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, in an order that interleaves the sources by weight; ``position`` holds each one's place."""
    return in_mixed_order(docs, position_column="position")


def encode_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with the piece ids of their texts, sorted by ``position``.

    Stored files are not read in the order of their rows, so the order is made anew from the column.
    """
    order = [F.col("position").asc_nulls_last(), F.col("doc_id")]
    return tokenize(docs.repartitionByRange(*order).sortWithinPartitions(*order), load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("sentence pieces", encode_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Runs all stages on ``<tables>/documents.parquet`` and returns the encoded corpus."""
    docs = corpus_table(spark, tables, "documents", *COLUMNS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
