"""Mixing the documents of several sources in the proportion of target weights.

Each source is cut into blocks of about equal text size, and the blocks are
scheduled like periodic tasks.  A source that is due ``n`` of the ``slots`` in
a cycle must place its block k in the window from k / n to (k + 1) / n of the
cycle.  Taking the released block with the earliest deadline for every slot
meets all windows, so at any point each source is less than one block away
from its share.  Every document gets a place; once a source is used up, the
others go on in their proportions.

Sources below a thousandth of the total weight, of which there may be any
number, take their turns in the schedule as one.  Each has windows among these
turns by its share of them, and places its blocks at a fixed phase within.

The schedule of one cycle is a small table.  Placing the documents takes only
joins and running sums, which are split so that no source is handled by one
task.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.storage import corpus_table, stored

#: Small beside any source, so that small corpora are interleaved too; the schedule doesn't grow with the number of blocks.
BLOCK_CHARS = 20_000
PARTS = 1024
SLOTS_PER_CYCLE = 1000
EXPONENT = 0.5
#: Beyond any turn that a corpus reaches; keeps places of sources with next to no weight within 64 bits.
LAST_TURN = 10**10

#: A source with turns of its own, or all light ones together: (light, source).
Member = tuple[bool, str | None]


def cycle_shares(weights: dict[Member, float], slots: int) -> dict[Member, int]:
    """Whole numbers of slots closest to the weights, at least one each; they add up to the cycle's length."""
    total = sum(weights.values())
    exact = {s: w / total * slots for s, w in weights.items()}
    shares = {s: max(1, int(x)) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (shares[s] - exact[s], str(s)))[:max(0, slots - sum(shares.values()))]:
        shares[s] += 1
    return shares


def cycle_schedule(shares: dict[Member, int]) -> list[tuple[Member, int, int]]:
    """(source, block within the cycle, slot) for every slot, by earliest deadline among released blocks."""
    slots = sum(shares.values())
    waiting = [(0, str(s), s, 0) for s in shares]
    heapq.heapify(waiting)
    released: list[tuple] = []
    schedule = []
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            _, name, source, k = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(k + 1) * slots // shares[source]), name, source, k))
        _, name, source, k = heapq.heappop(released)
        schedule.append((source, k, slot))
        if k + 1 < shares[source]:
            heapq.heappush(waiting, ((k + 1) * slots // shares[source], name, source, k + 1))
    return schedule


def mixed_places(docs: DataFrame, weights: dict[str | None, float] | None = None, id_column: str = "doc_id",
                 text_column: str = "text", source_column: str = "source", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(id, source, n_chars, block, slot, block_offset) of every row; slot and offset give the mixed order.

    ``weights`` are positive target weights by source; a source without one
    gets the smallest of them.  By default a source weighs the square root of
    its text size, which raises small sources and damps large ones.  A NULL
    source is a source of its own, and a NULL or empty text counts as one
    character.  Only the weights of sources with a thousandth of the total or
    more come to the driver, and the sum of the others.
    """
    sized = stored(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                               F.greatest(F.length(text_column).cast("long"), F.lit(1).cast("long")).alias("n_chars"))
                   .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")), "document-sizes")
    sums = sized.groupBy("source", "part").agg(F.sum("n_chars").alias("part_chars"))
    weighed = stored(_weighed(sums.groupBy("source").agg(F.sum("part_chars").alias("chars")), weights), "source-weights")
    least = (weighed.agg(F.sum("weight")).first()[0] or 0.0) / SLOTS_PER_CYCLE
    members = weighed.select("source", "weight", (F.col("weight") < least).alias("light")).withColumn("member", F.when(~F.col("light"), F.col("source")))
    target = {(r["light"], r["member"]): r["weight"] for r in members.groupBy("light", "member").agg(F.sum("weight").alias("weight")).collect()}
    schedule = cycle_schedule(cycle_shares(target, max(SLOTS_PER_CYCLE, 10 * len(target)))) if target else []
    members = members.withColumn("fraction", F.when(F.col("light"), F.col("weight") / F.lit(target.get((True, None), 1.0))))
    return _placed(sized, sums, members, schedule, block_chars).select(F.col("id").alias(id_column), F.col("source").alias(source_column),
                                                                       "n_chars", "block", "slot", "block_offset")


def _inline(spark: SparkSession, rows: list[dict], fields: str) -> DataFrame:
    """A small table that is part of the plan."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")))


def _weighed(totals: DataFrame, weights: dict[str | None, float] | None) -> DataFrame:
    """(source, weight) of every source."""
    if not weights:
        return totals.select("source", F.pow("chars", F.lit(EXPONENT)).alias("weight"))
    positive = {s: float(w) for s, w in weights.items() if w > 0}
    given = _inline(totals.sparkSession, [{"name": s, "weight": w} for s, w in positive.items()], "name:string,weight:double")
    return totals.join(given, F.expr("source <=> name"), "left").select("source", F.coalesce("weight", F.lit(min(positive.values(), default=1.0))).alias("weight"))


def _placed(sized: DataFrame, sums: DataFrame, members: DataFrame, schedule: list[tuple[Member, int, int]], block_chars: int) -> DataFrame:
    """Running text size within the source, the turn of the block it falls in, and that turn's slot."""
    cycle = _inline(sized.sparkSession, [{"light": m[0], "member": m[1], "k": k, "cycle_slot": slot} for m, k, slot in schedule],
                    "light:boolean,member:string,k:long,cycle_slot:long")
    shares = cycle.groupBy("light", "member").agg(F.count("*").alias("share"))
    turns = (members.alias("m").join(F.broadcast(shares).alias("n"), F.expr("m.light = n.light and m.member <=> n.member"))
             .select("m.*", "share", (F.pmod(F.xxhash64("source"), F.lit(PARTS)) / PARTS).alias("phase")))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.select("source", "part", F.coalesce(F.sum("part_chars").over(before), F.lit(0)).alias("part_start"))
              .alias("s").join(turns.alias("t"), F.expr("s.source <=> t.source")).select("s.*", "light", "member", "share", "fraction", "phase"))
    within = Window.partitionBy("source", "part").orderBy("id", "n_chars").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offset = F.col("part_start") + F.col("running") - F.col("n_chars")
    light_turn = F.floor(F.least((F.col("block") + F.col("phase")) / F.col("fraction"), F.lit(float(LAST_TURN))))
    docs = (sized.withColumn("running", F.sum("n_chars").over(within)).alias("d")
            .join(starts.alias("s"), F.expr("d.source <=> s.source and d.part = s.part"))
            .select("d.id", "d.source", "n_chars", "light", "member", "share", "fraction", "phase", offset.alias("offset"))
            .withColumn("block", F.floor(F.col("offset") / block_chars))
            .withColumn("turn", F.when(F.col("light"), light_turn).otherwise(F.col("block"))))
    return (docs.alias("d").join(F.broadcast(cycle).alias("c"), F.expr("d.light = c.light and d.member <=> c.member and d.turn % d.share = c.k"))
            .select("d.*", (F.floor(F.col("turn") / F.col("share")) * len(schedule) + F.col("cycle_slot")).alias("slot"),
                    (F.col("offset") % block_chars).alias("block_offset")))


def in_mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None, id_column: str = "doc_id",
                   text_column: str = "text", source_column: str = "source", position_column: str | None = None) -> DataFrame:
    """All rows and columns of ``docs``, sorted by their place in the mix; rows without an id come last.

    Written out, file after file and row after row hold the sources in their proportions.
    ``position_column`` names a column (long) to add or replace; sorting by it gives this order
    again after steps that lose it.  It is NULL for rows without an id.
    """
    places = (mixed_places(docs, weights, id_column, text_column, source_column).groupBy(id_column)
              .agg(F.min(F.struct("slot", "block_offset")).alias("place")))
    order = [places["place"]["slot"].asc_nulls_last(), places["place"]["block_offset"].asc_nulls_last(), docs[id_column]]
    placed = docs.join(places, docs[id_column] == places[id_column], "left")
    position = [(places["place"]["slot"] * BLOCK_CHARS + places["place"]["block_offset"]).alias(position_column)] if position_column else []
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select(*[docs[c] for c in docs.columns if c != position_column], *position)


def run_mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in a mix that weighs each source by the square root of its size."""
    return mixed_places(corpus_table(spark, root, "documents", "doc_id", "text", "source"))
