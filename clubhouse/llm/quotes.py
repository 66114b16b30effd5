"""Conversations rebuilt from messages that quote one another.

Lines that begin with ``>`` quote, and each further ``>`` is one level deeper. A
passage is a run of lines of one level without an empty line; it is reduced to
its words, so wrapping and case do not matter, and hashed. A quoted passage
belongs to the latest earlier message that has the same passage as its own text,
if possible one that itself quotes what follows one level deeper: many people say
"Thanks!", but not in answer to the same words. Where only part of a passage was
quoted, its sentences are looked up instead. The message replies to where its
outermost, longest passage comes from. Messages
joined by replies make up a conversation, which is put in the order of sending,
with every message cut down to its own text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.functions.ranking import grouped_positions
from clubhouse.llm.rows import let, written

_MARKS = r"^[ \t]*(>[ \t]*)*"
_BREAK, _LEVEL = "\x1e", "\x1f"


def quote_level(line: Column) -> Column:
    """The number of quote marks a line begins with."""
    marks = F.regexp_extract(line, _MARKS, 0)
    return F.char_length(marks) - F.char_length(F.replace(marks, F.lit(">"), F.lit("")))


def _is_heading(line: Column) -> Column:
    """A mail program's line above a quotation, such as "On Monday, Ann wrote:"."""
    return F.regexp_like(line, F.lit(r"^On .+ wrote:\s*$"))


def own_text(text: Column) -> Column:
    """The text without quoted lines, their headings and the empty lines around them."""
    lines = F.filter(F.split(text, "\n"), lambda line: (quote_level(line) == 0) & ~_is_heading(line))
    return F.btrim(F.array_join(lines, "\n"), F.lit(" \t\r\n"))


def passages(text: Column) -> Column:
    """The passages of a text as an array of (level, hash, length, certainty). Each is
    there by its sentences (certainty 0), whole (1), and together with the first
    passage one level deeper (2)."""
    clean = F.split(F.translate(text, _BREAK + _LEVEL, "  "), "\n")
    read = F.transform(F.filter(clean, lambda line: ~_is_heading(line)), lambda line: F.struct(
        quote_level(line).alias("level"), F.btrim(F.regexp_replace(line, _MARKS, "")).alias("words")))

    def joined(lines: Column) -> Column:
        def piece(line: Column, i: Column) -> Column:
            before = F.get(lines, F.greatest(i - 1, F.lit(0)))
            goes_on = (i > 0) & (before.getField("level") == line.getField("level")) & (before.getField("words") != "") & (line.getField("words") != "")
            mark = F.concat(F.lit(_BREAK), line.getField("level").cast("string"), F.lit(_LEVEL))
            return F.concat(F.when(goes_on, F.lit(" ")).otherwise(mark), line.getField("words"))
        return F.array_join(F.transform(lines, piece), "")

    def plain(part: Column) -> Column:
        return F.btrim(F.regexp_replace(F.lower(part), r"[^\p{L}\p{N}]+", " "))

    def found(level: Column, key: Column, words: Column, certainty: int) -> Column:
        return F.struct(level.alias("level"), key.alias("hash"), F.char_length(words).alias("length"), F.lit(certainty).alias("certainty"))

    def read_run(run: Column) -> Column:
        words = F.substring_index(run, _LEVEL, -1)
        return F.struct(F.substring_index(run, _LEVEL, 1).cast("int").alias("level"), plain(words).alias("words"),
                        F.filter(F.transform(F.split(words, r"(?<=[.!?])\s+"), plain), lambda s: s != "").alias("sentences"))

    def hashed(runs: Column) -> Column:
        def each(run: Column) -> Column:
            level, words = run.getField("level"), run.getField("words")
            deeper = F.get(F.filter(runs, lambda other: other.getField("level") == level + 1), F.lit(0))
            chained = F.when(deeper.isNotNull(), found(level, F.xxhash64(words, deeper.getField("words")), words, 2))
            return F.concat(F.transform(run.getField("sentences"), lambda s: found(level, F.xxhash64(F.lit(0), s), s, 0)),
                            F.array(found(level, F.xxhash64(words), words, 1)), F.array_compact(F.array(chained)))
        return F.flatten(F.transform(runs, each))

    runs = F.transform(F.filter(F.split(let(read, joined), _BREAK), lambda run: run != ""), read_run)
    return let(F.filter(runs, lambda run: run.getField("words") != ""), hashed)


def _latest_before(rows: DataFrame) -> DataFrame:
    """For each quoted passage, the latest earlier message with that text of its own.

    Passages are range-partitioned by hash and time, so one that countless
    messages contain is spread over many tasks. Each part is searched on its
    own; what earlier parts last saw of a passage is one row a part."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = written(rows.repartitionByRange(parts, "hash", "message").withColumn("part", F.spark_partition_id()), "quotes")
    own = F.when(F.col("level") == 0, F.col("message"))
    # Of one message, quoted passages come first, so that no message is its own origin.
    here = Window.partitionBy("hash", "part").orderBy("message", F.col("level") == 0).rowsBetween(Window.unboundedPreceding, -1)
    found = placed.withColumn("origin", F.last(own, ignorenulls=True).over(here)).filter("level > 0")
    earlier = Window.partitionBy("hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("hash", "part").agg(F.max(own).alias("last"))
               .select("hash", "part", F.last("last", ignorenulls=True).over(earlier).alias("carried")).filter("carried is not null"))
    return (found.join(carried, ["hash", "part"], "left")
            .select("message", "level", "length", "certainty", F.coalesce("origin", "carried").alias("origin")).filter("origin < message"))


def _beginnings(replies: DataFrame) -> DataFrame:
    """(message, first) for every reply (message, origin): the message that its
    conversation began with.

    In each round a reply takes over what its origin has found so far, which
    doubles the way back, and it leaves the search once that is a beginning.
    The rounds grow with the logarithm of the longest chain of replies, and
    short conversations take no part in the later ones."""
    found, seeking = [], replies.select("message", F.col("origin").alias("first"))
    while not seeking.isEmpty():
        known = reduce(DataFrame.unionByName, [part.withColumn("ended", F.lit(True)) for part in found], seeking.withColumn("ended", F.lit(False)))
        ahead = known.select(F.col("message").alias("first"), F.col("first").alias("earlier"), "ended")
        step = written(seeking.join(ahead, "first", "left").select(
            "message", F.coalesce("earlier", "first").alias("first"), F.coalesce("ended", F.lit(True)).alias("ended")), "quotes")
        found.append(step.filter("ended").drop("ended"))
        seeking = step.filter("not ended").drop("ended")
    return reduce(DataFrame.unionByName, found, seeking)


def conversations(messages: DataFrame, id_col: str = "message_id", time_col: str = "sent", text_col: str = "text") -> DataFrame:
    """(message_id, conversation_id, position, reply_to, text) for every message.

    ``conversation_id`` is the id of the conversation's first message, ``position``
    counts its messages from 1 in the order of sending, ids deciding ties, and
    ``text`` is the message without quotations. A message that quotes nothing
    known starts a conversation and has no ``reply_to``. Rows that repeat an id
    and time are one message to the others but all stay in the result. A null
    text is empty; messages without a time come before all others."""
    message = F.struct(F.col(time_col).alias("sent"), F.col(id_col).alias("id"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(messages.select(message.alias("message"), own_text(text).alias("text"), passages(text).alias("passages")), "quotes")
    origins = _latest_before(rows.select("message", F.inline("passages")))
    replies = written(origins.groupBy("message").agg(F.max(F.struct(-F.col("level"), "certainty", "length", "origin")).getField("origin").alias("origin")), "quotes")
    joined = (rows.drop("passages").join(replies, "message", "left").join(_beginnings(replies), "message", "left")
              .select("message", "text", F.col("origin.id").alias("reply_to"), F.coalesce("first", "message").alias("first")))
    return grouped_positions(joined, "first", ["message", "text"]).select(
        F.col("message.id").alias("message_id"), F.col("first.id").alias("conversation_id"), "position", "reply_to", "text")
