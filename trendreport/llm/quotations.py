"""Conversations rebuilt from messages that quote each other.

A message is cut into passages: lines of one quote level, up to a blank line or another level. Quoted passages are
matched, by a hash of their words, with the latest earlier message that wrote them outside a quote. So every message
finds the one it answers, and answers form trees. Each tree is a conversation, and only the messages' own words stay in it.

Authors and quotes of a passage are sorted by time together, and each quote takes the last author before it. So a
passage that a third of all messages write or quote gives one row for each of them, not one for each pair of messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendreport.sources.outputs import fresh_folder

_MARKS = r"^[ \t>]*>"


def _lines(text: str) -> Column:
    """Every line with its quote level and without its quote marks; a null text has one empty line."""
    lines = F.split(F.coalesce(text, F.lit("")), r"\r\n|\r|\n")
    return F.transform(lines, lambda line: F.struct(
        F.length(F.translate(F.regexp_extract(line, _MARKS, 0), " \t", "")).alias("level"),
        F.regexp_replace(line, _MARKS + " ?", "").alias("line")))


def _passages(text: str) -> Column:
    """Every passage's quote level and digest. Letter case and the amount of white space do not matter."""

    def starts(lines: Column) -> Column:
        blank = lambda i: F.trim(F.translate(lines[i]["line"], "\t", " ")) == ""
        after_break = lambda i: F.when(i == 0, True).otherwise(blank(i - 1) | (lines[i - 1]["level"] != lines[i]["level"]))
        return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: ~blank(i) & after_break(i))

    def digests(at: Column) -> Column:
        def passage(first: Column, k: Column) -> Column:
            until = F.coalesce(F.get(at["starts"], k + 1), F.size(at["lines"]))
            words = F.array_join(F.transform(F.slice(at["lines"], first + 1, until - first), lambda x: x["line"]), " ")
            words = F.trim(F.regexp_replace(F.lower(words), r"\s+", " "))
            return F.struct(at["lines"][first]["level"].alias("level"), F.unhex(F.md5(words.cast("binary"))).alias("digest"))

        return F.transform(at["starts"], passage)

    # Lists of one element give a name to what would otherwise be computed again for each line.
    named = F.transform(F.array(_lines(text)), lambda lines: F.struct(lines.alias("lines"), starts(lines).alias("starts")))
    return F.transform(named, digests)[0]


def without_quotes(text: str) -> Column:
    """The lines that are not quoted, without white space around them; empty for a null text."""
    own = F.filter(_lines(text), lambda x: x["level"] == 0)
    return F.trim(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), F.lit(" \t\n"))


def _to_first(replies: DataFrame, path: str) -> DataFrame:
    """Per ``message`` of ``replies(message, answers)``: also ``root``, the first of its tree, and ``depth`` below it.

    Every round doubles the distance that a message looks back, and messages that have reached their first take no part
    in later rounds. A round's result is a table, so a lost executor costs no more than one round.
    """
    spark, round_, done = replies.sparkSession, 0, None
    found = replies.select("*", F.col("answers").alias("root"), F.lit(1).alias("depth"), F.lit(True).alias("moved"))
    while True:
        found.write.parquet(f"{path}/{round_}")
        found = spark.read.parquet(f"{path}/{round_}")
        finished, moving = found.where("NOT moved"), found.where("moved")
        done = done.union(finished) if done else finished
        if moving.isEmpty():
            return done.drop("moved")
        before = done.union(moving).select(
            F.col("message").alias("root"), F.col("root").alias("earlier"), F.col("depth").alias("more"))
        found = moving.join(before, "root", "left").select(
            "message", "answers", F.coalesce("earlier", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("earlier").isNotNull().alias("moved"))
        round_ += 1


def _numbered(placed: DataFrame, path: str) -> DataFrame:
    """Add ``position``, each message's place in its conversation by time, from 0.

    A conversation may span many partitions of the sorted table; each is numbered on its own and starts where the
    one before it ends.
    """
    placed.repartitionByRange("root", "message").withColumn("part", F.spark_partition_id()).write.parquet(path)
    placed = placed.sparkSession.read.parquet(path)
    parts = placed.groupBy("root", "part").agg(F.count("*").alias("n")).select("root", "part", (
        F.sum("n").over(Window.partitionBy("root").orderBy("part")) - F.col("n")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("root", "part").orderBy("message")) - 1
    return placed.withColumn("inside", inside).join(parts, ["root", "part"]) \
        .withColumn("position", F.col("before") + F.col("inside")).drop("part", "inside", "before")


def _with_authors(passages: DataFrame, path: str) -> DataFrame:
    """Per quoted row of ``passages(message, level, digest)`` that an earlier message wrote: also ``author`` and ``n_authors``.

    These are the latest of the earlier messages that wrote it, and their number. A passage may span many partitions of
    the sorted table; each is searched on its own, after what the ones before it hold.
    """
    passages.repartitionByRange("digest", "message").withColumn("part", F.spark_partition_id()).write.parquet(path)
    # Equal rows are of one message and count once.
    ranges = passages.sparkSession.read.parquet(path).repartition("digest", "part").distinct()
    writer = F.when(F.col("level") == 0, F.col("message"))
    parts = ranges.groupBy("digest", "part").agg(F.max(writer).alias("author"), F.count(writer).alias("n"))
    before = Window.partitionBy("digest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("digest", "part", F.max("author").over(before).alias("carried"),
                           F.sum("n").over(before).alias("n_carried")).where("carried IS NOT NULL")
    # A message's quotes come before its own words, which it cannot quote.
    so_far = Window.partitionBy("digest", "part").orderBy("message", F.desc("level")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = ranges.withColumn("inside", F.max(writer).over(so_far)).withColumn("n_inside", F.count(writer).over(so_far))
    return found.where("level > 0").join(carried, ["digest", "part"], "left").select(
        "message", "level", F.coalesce("inside", "carried").alias("author"),
        (F.col("n_inside") + F.coalesce("n_carried", F.lit(0))).alias("n_authors")).where("author IS NOT NULL")


def conversations_from_quotes(messages: DataFrame) -> DataFrame:
    """Per row of ``messages(message_id, sent, text)``: its place in a conversation, and its own words.

    Columns: ``message_id``; ``conversation_id``, the id of the conversation's first message; ``reply_to``, the id of the
    message it answers, or null; ``depth``, the number of messages above it; ``position`` by time, from 0; ``text``
    without quotes.

    A message answers the one that wrote a passage it quotes at the first level; if none is found, the next level
    counts. Of messages that wrote the same passage, the latest before the quote counts. Of several passages, the one
    that the fewest messages wrote before counts, so a common greeting does not outweigh a message's own words; then
    the one with the latest author. Messages of the same time are in order of their ids, and nulls come first. Rows with
    the same time and id are one message: they share a place, and each comes back with its own text. Other columns are
    ignored.
    """
    path = fresh_folder(messages.sparkSession, "quotations")
    rows = messages.select(F.struct("sent", "message_id").alias("message"), "text")
    rows.select("message", F.explode(_passages("text")).alias("passage")).select("message", "passage.*") \
        .write.parquet(f"{path}/passages")
    passages = messages.sparkSession.read.parquet(f"{path}/passages")
    nearest = F.max(F.struct(-F.col("level"), -F.col("n_authors"), F.col("author"))).alias("nearest")
    replies = _with_authors(passages, f"{path}/ranges").groupBy("message").agg(nearest) \
        .select("message", F.col("nearest.author").alias("answers"))
    trees = _to_first(replies, f"{path}/trees")
    placed = rows.select("message").distinct().join(trees, "message", "left").select(
        "message", "answers", F.coalesce("root", "message").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"))
    return rows.join(_numbered(placed, f"{path}/placed"), "message").select(
        "message.message_id", F.col("root.message_id").alias("conversation_id"),
        F.col("answers.message_id").alias("reply_to"), "depth", "position", without_quotes("text").alias("text"))
