"""Build conversations from loose messages by linking what they quote to who wrote it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rarecatch.llm.common import stored
from rarecatch.llm.components import tree_roots

#: Quote marks at the start of a line; their number is the line's level.
MARKS = r"^(?:\x20?>)+"
QUOTED_LINES = r"(?m)^\x20?>.*(?:\n|\z)"
#: The line that introduces a quotation, such as "On Monday, Ann <ann@example.org> wrote:", at any level. Mail
#: programs wrap it before the address, so a line that starts with "On" and ends without a stop belongs to it.
INTRODUCTION = (
    r"(?m)^((?:\x20?>)*+)(?:\x20?On\b[^\n]*+(?<![.!?:])\n\1(?!\x20?>)(?=[^\n]*@))?"
    r"[^\n]*\bwrote:[\x20\t]*\n(?=\1\x20?>)"
)
#: Messages are searched in so many slices of their keys, so that a text that many share is spread out.
SLICES = 64


def own_text(text: Column) -> Column:
    """A message without quotations and the lines that introduce them."""
    plain = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"\r\n?", "\n")
    return F.trim(F.regexp_replace(F.regexp_replace(plain, INTRODUCTION, ""), QUOTED_LINES, ""), F.lit(" \t\n"))


def passages(messages: DataFrame) -> DataFrame:
    """``(id, run, level, print, size)`` of every passage: a run of lines of one quote level without a blank line.

    ``print`` is a hash of the passage in lower case with single spaces, so that a quotation
    matches its source however it was indented or wrapped. Level 0 is the author's own text.
    """
    plain = F.regexp_replace(F.regexp_replace("text", r"\r\n?", "\n"), INTRODUCTION, "")
    lines = messages.select("id", F.posexplode(F.split(plain, "\n")).alias("line", "body")).select(
        "id",
        "line",
        F.length(F.translate(F.regexp_extract("body", MARKS, 0), " ", "")).alias("level"),
        F.trim(F.regexp_replace(F.lower(F.regexp_replace("body", MARKS, "")), r"\s+", " ")).alias("body"),
    )
    within = W.partitionBy("id").orderBy("line")
    begins = (F.col("body") == "") | (F.col("level") != F.lag("level", 1, -1).over(within))
    runs = lines.withColumn("run", F.sum(begins.cast("int")).over(within)).where("body != ''")
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "body"))), lambda x: x["body"]), " ")
    return (
        runs.groupBy("id", "run", "level")
        .agg(whole.alias("body"))
        .select("id", "run", "level", F.xxhash64("body").alias("print"), F.length("body").cast("long").alias("size"))
    )


def beginnings(found: DataFrame) -> DataFrame:
    """``(id, level, print, size)`` of the first two, three and more passages of each message and of what it quotes.

    Passages are taken by level and then in order, so a message's own text comes first and what it quotes
    follows. A quotation begins like its source for as long as nothing was left out of it, which tells
    apart sources that share a passage. Level 0 is the message itself, level 1 what it quotes.
    """
    of = F.explode(F.when(F.col("level") > 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("of")
    rows = found.select("*", of).withColumn("level", F.col("level") - F.col("of"))
    order = W.partitionBy("id", "of").orderBy("level", "run")
    so_far = order.rowsBetween(W.unboundedPreceding, W.currentRow)
    placed = rows.withColumn("place", F.row_number().over(order)).select(
        "id",
        F.col("of").alias("level"),
        F.bit_xor(F.xxhash64("place", "level", "print")).over(so_far).alias("print"),
        F.sum("size").over(so_far).alias("size"),
        "place",
        F.min("level").over(so_far).alias("top"),
    )
    return placed.where("place > 1 AND top = 0").drop("place", "top")


def nearest_sources(prints: DataFrame) -> DataFrame:
    """``(id, level, size, source, only)`` of every quoted print with an earlier source.

    ``source`` is the last message before ``id`` that holds the print at level 0, ``only`` whether no other
    does. It is looked for among the messages in the same slice of keys, and then among the last ones of
    the slices before, so that neither pairs arise nor one task gets all messages that share a text.
    """
    parts = [i / SLICES for i in range(1, SLICES)]
    edges = prints.agg(F.percentile_approx("id", parts, 1000)).first()[0] or []
    edges = F.array(*[F.lit(e).cast("long") for e in sorted(set(edges))])
    part = F.size(F.filter(edges, lambda e: e <= F.col("id")))
    own = F.when(F.col("level") == 0, F.col("id"))
    rows = prints.withColumn("part", part).withColumn("own", own)
    before = W.partitionBy("print", "part").orderBy("id").rangeBetween(W.unboundedPreceding, -1)
    close = rows.withColumn("close", F.max("own").over(before)).where("level > 0").drop("own")
    lasts = rows.groupBy("print", "part").agg(F.max("own").alias("last"), F.count("own").alias("n"))
    slices = W.partitionBy("print")
    lasts = lasts.select(
        "print",
        "part",
        F.max("last").over(slices.orderBy("part").rowsBetween(W.unboundedPreceding, -1)).alias("far"),
        (F.sum("n").over(slices) == 1).alias("only"),
    )
    source = F.coalesce("close", "far").alias("source")
    return close.join(lasts, ["print", "part"]).select("id", "level", "size", source, "only").where("source IS NOT NULL")


def link_quotations(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """``messages`` with ``conversation_id``, ``reply_to`` and ``own_text``, in reply order.

    Keys rise with time. The source of a quoted passage, or of several in a row with all they quote in turn, is
    the last message before that holds the same. A message replies to the source of its outermost
    quotation, and of several to one that no other message could be, and then to that of the longest text. Linked messages form a conversation, named by its first message; since
    a reply has a larger key than its source, rows sorted by conversation and key are in reply
    order. Messages that quote nothing known start a conversation. Null and empty texts link with nothing;
    rows that repeat a key are taken as one message and kept; rows without a key keep null ids;
    existing columns with the result's names are replaced, all others kept. Very long texts are
    treated like any other, and an empty table gives an empty result.
    """
    results = ("conversation_id", "reply_to", "own_text")
    kept = [c for c in messages.columns if c.lower() not in results]
    bodies = messages.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    found = stored(passages(bodies.where("id IS NOT NULL").distinct()), "passages")
    quoted = nearest_sources(stored(found.drop("run").unionByName(beginnings(found)), "prints"))
    best = F.struct(-F.col("level"), "only", "size", "source")
    replies = stored(quoted.groupBy("id").agg(F.max_by("source", best).alias("reply_to")), "replies")
    roots = tree_roots(replies, "id", "reply_to").withColumnRenamed("node", "id")
    # The whole row is one column here, so that none of its names can clash with those used for the links.
    rows = messages.select(F.struct(*[F.col(f"`{c}`") for c in messages.columns]).alias("row"), F.col(key).cast("long").alias("id"))
    return (
        rows.join(replies.join(roots, "id"), "id", "left")
        .select(
            *[F.col("row").getField(c).alias(c) for c in kept],
            F.coalesce("root", "id").alias("conversation_id"),
            "reply_to",
            own_text(F.col("row").getField(text)).alias("own_text"),
        )
        .repartitionByRange("conversation_id", key)
        .sortWithinPartitions("conversation_id", key)
    )
