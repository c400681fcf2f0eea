"""Formatting conversations as training texts of bounded size.

A turn is written as ``<|role|>``, a line break, its text and an end mark.
Marks inside roles and texts are escaped and can be read back; the end mark
holds a backslash that escaping never leaves, so no role can spell it.  A conversation
longer than the budget becomes several texts: running sums of its turns' tokens
choose spans of whole turns that fill the budget; each further text repeats the
system turn and the last turns before it, as far as the history budget and the
room beside its first new turn reach.  The loss mask lists the assistant texts,
each in one training text only: repeated ones are left out.

Everything is built from SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TOKENS = 2048
HISTORY_TOKENS = 256
END = "<|\\end|>\n"

#: What stands for the escape sign and for the two halves of a mark; read back from last to first.
ESCAPES = [("\\", "\\s"), ("<|", "<\\p|"), ("|>", "|\\q>")]


def escaped(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def token_count(text: Column) -> Column:
    """Words, numbers and signs of a text, plus the marks of its turn."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]")) + 6


def _openings(history_tokens: int) -> Column:
    """Map from the place of each turn that opens a further text to the tokens that lie before its history.

    Goes once over ``turns``, the sorted turns of a conversation.  A turn stays
    in the current text if it ends within ``full``.  ``recent`` holds where the
    turns begin that the history budget reaches.
    """
    return F.expr(f"""map_from_entries(aggregate(
        transform(turns, (t, i) -> struct(i + 1 as position, if(i = 0 and t.role = 'system', 0L, cast(t.size as long)) as size)),
        named_struct('before', 0L, 'full', room, 'recent', cast(array() as array<long>), 'openings', cast(array() as array<struct<position:int,history:long>>)),
        (s, t) -> if(t.size = 0 or s.before = 0 or s.before + t.size <= s.full,
            named_struct('before', s.before + t.size, 'full', s.full,
                         'recent', if(t.size = 0, s.recent, array_append(filter(s.recent, b -> b >= s.before - {history_tokens}), s.before)), 'openings', s.openings),
            transform(array(coalesce(array_min(filter(s.recent, b -> b >= s.before - {history_tokens} and b >= s.before + t.size - room)), s.before)), history ->
                named_struct('before', s.before + t.size, 'full', history + room,
                             'recent', array_append(filter(s.recent, b -> b >= s.before - {history_tokens}), s.before),
                             'openings', array_append(s.openings, named_struct('position', t.position, 'history', history))))[0]),
        s -> s.openings))""")


def training_texts(turns: DataFrame, tokens: int = TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """(conv_id, part, text, loss, repeated_turns) for conversations given as conv_id, turn, role and text.

    ``loss`` holds (start, end) positions in code points of the escaped
    assistant texts to be learned; ``repeated_turns`` counts the leading turns
    that an earlier part held already.  Turns are ordered by ``turn``, equal
    ones by role and text.  NULL roles and texts count as empty.  Turns are
    never cut, so a single turn over the budget makes a text over the budget.
    """
    whole = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("size", token_count(F.col("text")))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "size"))).alias("turns"))
             .withColumn("room", F.expr(f"{tokens}L - if(turns[0].role = 'system', turns[0].size, 0)")))
    ranked = (whole.select("conv_id", _openings(history_tokens).alias("openings"), F.posexplode("turns").alias("place", "t"))
              .select("conv_id", (F.col("place") + 1).alias("position"), "t.role", "t.text", "t.size", F.expr("place = 0 and t.role = 'system'").alias("system"),
                      F.expr("openings[place + 1]").alias("history")))
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    new_size = F.when(F.col("system"), 0).otherwise(F.col("size"))
    parts = (ranked.withColumn("before", F.sum(new_size).over(so_far) - new_size).withColumn("part", F.count("history").over(so_far))
             .withColumn("last_part", F.max("part").over(Window.partitionBy("conv_id"))))
    within_reach = Window.partitionBy("conv_id").orderBy("before").rangeBetween(1, history_tokens)
    reach = parts.withColumn("next", F.collect_list(F.when(F.col("history").isNotNull(), F.struct("part", "history"))).over(within_reach))
    homes = F.when(F.col("system"), F.sequence(F.lit(0).cast("long"), "last_part")).otherwise(
        F.concat(F.array("part"), F.expr("transform(filter(next, n -> n.history <= before), n -> n.part)")))
    head = F.concat(F.lit("<|"), escaped(F.col("role")), F.lit("|>\n"))
    written = (reach.select("conv_id", "position", "role", F.col("part").alias("home"), head.alias("head"), escaped(F.col("text")).alias("body"), F.explode(homes).alias("part"))
               .withColumn("length", F.length("head") + F.length("body") + len(END)))
    so_far = Window.partitionBy("conv_id", "part").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    ends = written.withColumn("end", F.sum("length").over(so_far) - len(END))
    learned = F.when(F.expr("role = 'assistant' and part = home"), F.struct((F.col("end") - F.length("body")).alias("start"), F.col("end").alias("end")))
    return (ends.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("position", F.concat("head", "body", F.lit(END)).alias("turn"), learned.alias("loss")))).alias("turns"),
                                                F.count_if(F.expr("part != home")).cast("int").alias("repeated_turns"))
            .select("conv_id", "part", F.array_join("turns.turn", "").alias("text"), F.filter("turns.loss", lambda s: s.isNotNull()).alias("loss"), "repeated_turns"))


def read_turns(text: Column, repeated_turns: Column) -> Column:
    """Array of (role, text) that a training text adds to the earlier ones."""
    written = F.split(text, r"<\|\\end\|>\n", -1)
    new = F.slice(written, repeated_turns + 1, F.size(written) - 1 - repeated_turns)
    return F.transform(new, lambda t: F.struct(unescaped(F.substring_index(F.substring(t, 3, 2**31 - 1), "|>\n", 1)).alias("role"),
                                               unescaped(F.substring(t, F.instr(t, "|>\n") + 3, F.length(t))).alias("text")))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its loss texts as read back from the training texts."""
    loss = F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    read = training_texts(turns).select("conv_id", "part", F.length("text").alias("chars"), read_turns(F.col("text"), F.col("repeated_turns")).alias("turns"), F.array_join(loss, "").alias("loss"))
    parts = read.select("conv_id", "chars", F.size("turns").alias("n"), F.length("loss").alias("loss_chars"),
                        F.struct("part", F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"), "loss").alias("read"))
    joined = (parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sort_array(F.collect_list("read")).alias("read"),
                                           F.sum("loss_chars").alias("loss_chars"), F.sum("chars").alias("formatted_chars")))
    return joined.select("conv_id", "n_turns", F.sha2(F.array_join("read.turns", ""), 256).alias("turns_sha256"), "loss_chars",
                         F.sha2(F.array_join("read.loss", ""), 256).alias("loss_sha256"), "formatted_chars")
