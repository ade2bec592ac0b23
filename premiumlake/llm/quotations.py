"""Conversations from messages that quote each other.

Replies repeat earlier messages in lines that start with ``>``, once for each
level.  The quoted lines are matched with the messages that last wrote them
before, which tells what each message answers; the quotes themselves are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from premiumlake.sources.tables import checkpoint_dir

_MARKS = r"^((?:[ \t]*>)*)"


def _lines(text: Column) -> Column:
    """Each line's quote ``level`` and its text without the marks."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"[ \t]", "")).alias("level"),
        F.regexp_replace(line, _MARKS + " ?", "").alias("line")))


def _passage(line: Column) -> Column:
    """Hash of a text in lower case without regard to white space; null if nothing is left."""
    plain = F.lower(F.regexp_replace(line, r"\s+", ""))
    return F.when(plain != "", F.xxhash64(plain))


def unquote(text: Column) -> Column:
    """The lines a message does not quote, without blank lines around them."""
    own = F.transform(F.filter(_lines(text), lambda x: x["level"] == 0), lambda x: x["line"])
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def _passages(messages: DataFrame) -> DataFrame:
    """Each line's ``level`` and ``passage``, and for each level all its lines as one (``whole``)."""
    def at_level(level: Column) -> Column:
        return F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: x["line"]), " ")

    levels = F.array_distinct(F.transform("lines", lambda x: x["level"]))
    lines = F.transform("lines", lambda x: F.struct(x["level"].alias("level"), F.lit(False).alias("whole"), x["line"].alias("line")))
    wholes = F.transform(levels, lambda x: F.struct(x.alias("level"), F.lit(True).alias("whole"), at_level(x).alias("line")))
    return (messages.where("conv_id is not null and turn is not null").select("conv_id", "turn", _lines(F.col("text")).alias("lines"))
            .select("conv_id", "turn", F.inline(F.concat(lines, wholes)))
            .select("conv_id", "turn", "level", "whole", _passage(F.col("line")).alias("passage")).where("passage is not null"))


def reply_links(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``reply_to``, the turn of the message that each message answers.

    That is the latest message before it which wrote the lines quoted at the
    lowest level that can be found; if they lead to several, the one that is
    quoted whole, then the one with most lines, then the latest.
    """
    checkpoint_dir(messages.sparkSession)
    # Dealt in order of turn, a passage that very many messages share lies in several blocks.
    dealt = (_passages(messages).repartitionByRange("conv_id", "whole", "passage", "turn")
             .withColumn("block", F.spark_partition_id()).checkpoint())
    same, wrote = ["conv_id", "whole", "passage"], F.when(F.col("level") == 0, F.col("turn"))
    blocks = Window.partitionBy(*same).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (dealt.groupBy(*same, "block").agg(F.max(wrote).alias("last"))
               .select(*same, "block", F.max("last").over(blocks).alias("earlier")).where("earlier is not null"))
    turns = Window.partitionBy(*same, "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    quoted = (dealt.withColumn("near", F.max(wrote).over(turns)).where("level > 0").join(earlier, [*same, "block"], "left")
              .withColumn("writer", F.coalesce("near", "earlier")).where("writer is not null"))
    answers = quoted.groupBy("conv_id", "turn", "level", "writer").agg(F.max("whole").alias("whole"), F.count("*").alias("lines"))
    return answers.groupBy("conv_id", "turn").agg(
        F.max_by("writer", F.struct(-F.col("level"), "whole", "lines", "writer")).alias("reply_to"))


def link_conversations(messages: DataFrame) -> DataFrame:
    """Every message without its quotes, placed in the conversation that it belongs to.

    Takes ``conv_id`` (a mailbox or thread), ``turn`` (order of arrival), ``role``
    and ``text``.  Returns these with ``reply_to``, ``first_turn`` (the message the
    conversation started with) and ``depth``, the number of replies between.
    Ordered by conv_id, first_turn, depth and turn, the rows read as conversations.
    A message that quotes nothing known starts one, as do null texts and rows
    without a conv_id or turn.  Rows with the same conv_id and turn are placed alike.
    """
    checkpoint_dir(messages.sparkSession)
    links = reply_links(messages).checkpoint()
    # Each step doubles the distance that a pointer reaches towards the first message; those there stay as they are.
    reach = links.select("conv_id", "turn", F.col("reply_to").alias("first_turn"), F.lit(1).alias("depth"),
                         F.lit(True).alias("moved"))
    while True:
        further = reach.select("conv_id", F.col("turn").alias("first_turn"), F.col("first_turn").alias("next"),
                               F.col("depth").alias("more"))
        stepped = reach.where("moved").join(further, ["conv_id", "first_turn"], "left").select(
            "conv_id", "turn", F.coalesce("next", "first_turn").alias("first_turn"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved"))
        reach = reach.where("not moved").union(stepped).checkpoint()
        if reach.where("moved").isEmpty():
            break
    placed = links.join(reach.drop("moved"), ["conv_id", "turn"])
    return messages.select("conv_id", "turn", "role", unquote(F.col("text")).alias("text")).join(
        placed, ["conv_id", "turn"], "left").select(
        "conv_id", F.coalesce("first_turn", "turn").alias("first_turn"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "turn", "reply_to", "role", "text")
