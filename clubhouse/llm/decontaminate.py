"""Documents that contain benchmark text, found with spaced seeds.

A spaced seed is a fixed mask over consecutive words: the words under its ones
are hashed together and those under its zeros are ignored, so a changed word
that falls on a zero does not hide a match. All windows of the benchmark items
are hashed under every mask, and so are those of the documents. Where two
hashes meet, item and document are laid over each other at that place and
the words around it are compared one by one. Each meeting is a row of its own
with a bounded piece of the document, however many there are in one document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.llm.rows import boxed, let, unboxed, written

#: Masks by the least number of words an item has to have for them. However a fifth of an item's words
#: is changed, one of its masks fits between the changes. Longer items allow more ones and so fewer chance hits.
MASKS = {
    1: ("1",), 2: ("11",), 3: ("111",), 4: ("1111",),
    5: ("1111", "11101", "11011", "10111"),
    10: ("11111", "111011", "11010011"),
    20: ("1111011", "110010111", "11101101"),
}
_ALL_MASKS = tuple(dict.fromkeys(mask for masks in MASKS.values() for mask in masks))
#: Words of an item compared around a hit, and the share of them that must be equal.
OVERLAP_WORDS = 20
MIN_EQUAL = 0.8
#: Words of a document that are kept in one row, with those around them, while the hits in them are checked.
PIECE_WORDS = 256
#: Seeds (24 bytes each) up to this number go to every executor, as do the places of pieces with hits; more are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, lower-cased."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, words: str, keep: str, masks: dict[str, Column]) -> DataFrame:
    """One row for each window and mask whose condition holds: ``keep``, the joint hash of the mask and its words, and
    the window's place. The hashes are computed beside the exploded places, not in a lambda, so they run as generated code."""
    size = F.size(words)
    placed = rows.select(keep, words, F.explode(F.when(size > 0, F.sequence(F.lit(0), size - 1))).alias("at"))
    hashes = [F.when(holds & (F.col("at") + len(mask) <= size), F.xxhash64(
        F.lit(mask), *[F.get(words, F.col("at") + i) for i, one in enumerate(mask) if one == "1"])) for mask, holds in masks.items()]
    return placed.select(keep, "at", F.posexplode(F.array(*hashes).cast("array<long>")).alias("mask", "seed")).filter("seed is not null")


def _item_seeds(items: DataFrame) -> DataFrame:
    """The seeds of the items, each under the masks for its length."""
    least = reduce(lambda shorter, n: F.when(F.size("item") >= n, n).otherwise(shorter), sorted(MASKS), F.lit(0))
    return _seeds(items, "item", "key", {mask: least.isin([n for n, own in MASKS.items() if mask in own]) for mask in _ALL_MASKS})


def _equal_words(words: Column, at: Column, item: Column, item_at: Column) -> Column:
    """The item's word ``item_at`` is laid over word ``at``: how many words are equal in the best stretch around it.
    Equal words are the ones of a binary number, of which every stretch is a part."""
    near = OVERLAP_WORDS - 1
    equal = F.aggregate(F.sequence(F.lit(-near), F.lit(near)), F.lit(0).cast("long"), lambda bits, i: bits * 2 + F.when(
        F.get(words, at + i) == F.get(item, item_at + i), 1).otherwise(0))
    stretches = [F.lit((1 << OVERLAP_WORDS) - 1 << i).cast("long") for i in range(OVERLAP_WORDS)]
    return let(equal, lambda bits: F.greatest(*[F.bit_count(bits.bitwiseAND(stretch)) for stretch in stretches]))


def _overlaps(rows: DataFrame, hits: DataFrame, items: DataFrame, broadcast_pieces: int) -> DataFrame:
    """(body, overlaps) for every text with hits (body, at, key, item_at) that hold.

    A stretch with enough equal words has a seed in it, so it is enough to look
    at the stretches around each hit."""
    near = OVERLAP_WORDS - 1
    hits = hits.withColumn("piece", F.expr(f"at div {PIECE_WORDS}").cast("int"))
    start = F.greatest(F.col("piece") * PIECE_WORDS - near, F.lit(0))
    wanted = hits.groupBy("body").agg(F.collect_set("piece").alias("pieces"))
    if (wanted.agg(F.sum(F.size("pieces"))).first()[0] or 0) <= broadcast_pieces:
        wanted = F.broadcast(wanted)
    pieces = (rows.join(wanted, "body")
              .select("body", word_hashes(F.col("text")).alias("words"), F.explode("pieces").alias("piece"))
              .select("body", "piece", F.slice("words", start + 1, F.lit(PIECE_WORDS + 2 * near)).alias("words")).dropDuplicates(["body", "piece"]))
    checked = hits.join(pieces, ["body", "piece"]).join(items, "key").select(
        "body", "key", "item_id", (F.col("at") - F.col("item_at")).alias("word"), F.least(F.size("item"), F.lit(OVERLAP_WORDS)).alias("compared"),
        _equal_words(F.col("words"), F.col("at") - start, F.col("item"), F.col("item_at")).alias("equal"))
    held = checked.filter(F.col("equal") >= F.col("compared") * MIN_EQUAL).groupBy("body", "key", "word").agg(
        F.first("item_id").alias("item_id"), F.first("compared").alias("compared"), F.max("equal").alias("equal"))
    return held.groupBy("body").agg(F.sort_array(F.collect_list(F.struct("item_id", "word", "compared", "equal"))).alias("found"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                       broadcast_seeds: int = BROADCAST_SEEDS) -> DataFrame:
    """``docs`` with ``overlaps``: for every place where a benchmark item is found in
    the text, its ``item_id``, the ``word`` of the text where the item begins (below
    0 if its beginning is missing), the number of words ``compared`` and how many
    were ``equal``. Clean documents have an empty list.

    An item is found where 80% of 20 consecutive words of it (of all its words, if
    fewer) stand in the text at the same distances. An item of fewer than five
    words is found wherever all of them stand, even if it is a single word. Null
    texts are clean; null and repeated items are harmless, and so are repeated
    documents, each of which gets its own list. An empty benchmark leaves every
    document clean."""
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item"))
    items = written(items.withColumn("key", F.xxhash64("item_id", "item")).dropDuplicates(["key"]), "benchmark")
    seeds = written(_item_seeds(items).withColumnRenamed("at", "item_at"), "benchmark")
    counts = {_ALL_MASKS[r["mask"]]: r["count"] for r in seeds.groupBy("mask").count().collect()}
    seeds = seeds.drop("mask")
    if sum(counts.values()) <= broadcast_seeds:
        seeds = F.broadcast(seeds)

    rows = boxed(docs, text=F.coalesce(text_col, F.lit("")), body=F.xxhash64(F.coalesce(text_col, F.lit(""))))
    hits = (_seeds(rows.select("body", word_hashes(F.col("text")).alias("words")), "words", "body", {mask: F.lit(True) for mask in counts})
            .join(seeds, "seed").select("body", "at", "key", "item_at").distinct())
    joined = rows.join(_overlaps(rows, written(hits, "benchmark"), items, broadcast_seeds), "body", "left")
    none = F.array().cast("array<struct<item_id:%s,word:int,compared:int,equal:int>>" % dict(items.dtypes)["item_id"])
    return unboxed(joined, docs.columns, overlaps=F.coalesce("found", none))
