"""Token ids in compact files: bit planes compressed with zstandard.

Ids are written in document order. They are cut into blocks of a fixed number
of ids; a block is transposed into bit planes (all lowest bits first, then the
next bits, up to the highest bit in use) and every plane is compressed on its
own, because upper bits vary far less than lower ones.

A token table is a folder of Parquet files. One row, a *chunk*, holds whole
documents: their ids and lengths, the compressed planes one after another
(``data``), and an index of them (``blocks``: for every block, the length of
each of its planes). ``part`` numbers the tasks that wrote the table, in document
order, and ``before`` counts the ids that the task wrote before this row. Spark
commits the files, so a lost or repeated task leaves no partial data, and a
reader needs neither a shuffle nor the other chunks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clubhouse.llm.pieces import PieceTable, small_batches

#: Ids in a block, a multiple of eight.
BLOCK_IDS = 1 << 16
SCHEMA = "part int, before long, doc_ids array<long>, sizes array<long>, blocks array<array<int>>, data binary"
_ARROW = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                    ("blocks", pa.list_(pa.list_(pa.int32()))), ("data", pa.binary())])


def pack(ids: np.ndarray, level: int = 3) -> tuple[list[list[int]], bytes]:
    """Non-negative 32-bit ids as compressed bit planes: (plane lengths of each block, data)."""
    compress = zstandard.ZstdCompressor(level=level).compress
    index, data = [], []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at:at + BLOCK_IDS].astype(np.uint32)
        planes = [compress(np.packbits((block >> bit & 1).astype(np.uint8)).tobytes()) for bit in range(int(block.max()).bit_length())]
        index.append([len(p) for p in planes])
        data += planes
    return index, b"".join(data)


def unpack(index: list[list[int]], data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    ids, at = np.zeros(n, np.uint32), 0
    for number, planes in enumerate(index):
        block = ids[number * BLOCK_IDS:(number + 1) * BLOCK_IDS]
        for bit, size in enumerate(planes):
            block |= np.unpackbits(np.frombuffer(expand(data[at:at + size]), np.uint8), count=len(block)).astype(np.uint32) << bit
            at += size
    return ids


def write_tokens(docs: DataFrame, path: str, encoder: Callable[[], Callable[[list[str]], tuple[np.ndarray, np.ndarray]]],
                 end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write them to a new token table in
    ascending id order, ``end_id`` after every document.

    ``encoder`` makes, inside each task, a function from a list of texts to all
    their ids in a row and the number of ids of each text. Null texts are
    empty. Null ids come first; rows that repeat an id are all written. An
    empty table gives an empty token table."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, before = encoder(), 0
        for batch in batches:
            at = 0
            for texts in small_batches(batch.column("text"), chars=4_000_000):
                ids, sizes = encode(texts)
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                index, data = pack(ids)
                yield pa.RecordBatch.from_pylist([{
                    "part": batch.column("part")[at].as_py(), "before": before, "doc_ids": batch.column("doc_id")[at:at + len(texts)].to_pylist(),
                    "sizes": (sizes + 1).tolist(), "blocks": index, "data": data}], _ARROW)
                at, before = at + len(texts), before + len(ids)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tie = F.xxhash64("text")
    (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id", tie).sortWithinPartitions("doc_id", tie)
     .withColumn("part", F.spark_partition_id()).mapInArrow(chunks, SCHEMA).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: doc_id, ``start`` (the number of ids before it
    in the whole table) and ``ids``, end id included."""
    table = spark.read.schema(SCHEMA).parquet(path)
    held = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = table.select("part", held.alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote the table.
    starts = F.broadcast(parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, doc_ids, sizes, blocks, data = (batch.column(c)[row].as_py() for c in batch.schema.names)
                ends = np.cumsum(np.array([0, *sizes], np.int64))
                ids = unpack(blocks, data, int(ends[-1]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(sizes), part, np.int32)), pa.array(doc_ids, pa.int64()), pa.array(before + ends[:-1]),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))],
                    ["part", "doc_id", "offset", "ids"])

    read = table.mapInArrow(documents, "part int, doc_id long, offset long, ids array<int>")
    return read.join(starts, "part").select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "ids")


#: A word of these letters, with or without a comma or full stop, has the same tokens as the word in lower case and its mark.
_PLAIN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[,.]?$"


@cache
def _words(definition: str) -> PieceTable:
    """The ids of single words. A Python worker keeps them from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor's cores have tasks of their own
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encoded(pieces: list[str], at_once: int = 16) -> list[np.ndarray]:
        # The library returns much more than ids, so it gets a few pieces at a time.
        return [np.array(e.ids, np.int32) for at in range(0, len(pieces), at_once)
                for e in tokenizer.encode_batch_fast(pieces[at:at + at_once], add_special_tokens=False)]

    def stems(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Lower-case words of letters, many at a time. The end marks tell their ids apart."""
        ids = np.concatenate([np.zeros(0, np.int32), *encoded([" ".join(words[at:at + 1000]) for at in range(0, len(words), 1000)])])
        return ids, np.diff(np.flatnonzero(ends_word[ids]), prepend=-1)

    known, marks = PieceTable(stems), encoded([",", "."])

    def words(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        given = pa.array(pieces, pa.string())
        plain = pc.match_substring_regex(given, _PLAIN).to_numpy(zero_copy_only=False)
        letters = given.filter(pa.array(plain))
        ids, sizes = known(pc.utf8_lower(pc.utf8_rtrim(letters, ",.")), np.ones(len(letters), np.int64))
        for mark, own in zip(",.", marks):
            marked = pc.ends_with(letters, mark).to_numpy(zero_copy_only=False)
            ids, sizes = np.insert(ids, np.cumsum(sizes)[marked], own[0]), sizes + marked
        others = encoded([piece for piece, is_plain in zip(pieces, plain.tolist()) if not is_plain], 10_000)
        all_sizes = np.zeros(len(pieces), np.int64)
        all_sizes[plain], all_sizes[~plain] = sizes, np.fromiter(map(len, others), np.int64, len(others))
        of_plain = np.repeat(plain, all_sizes)
        all_ids = np.zeros(len(of_plain), np.int32)
        all_ids[of_plain], all_ids[~of_plain] = ids, np.concatenate([np.zeros(0, np.int32), *others])
        return all_ids, all_sizes

    return PieceTable(words)


def word_tokenizer(definition: str) -> Callable[[], Callable[[list[str]], tuple[np.ndarray, np.ndarray]]]:
    """An encoder for ``write_tokens`` from the JSON text of a tokenizer that drops
    white space and marks word ends, as the ``tokenizers`` library encodes without
    adding special tokens. No token crosses a space or line end, so texts are cut
    there and every distinct word is encoded once."""
    def make() -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
        pieces = _words(definition)

        def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
            return pieces(split.flatten(), pc.list_value_length(split).to_numpy())

        return encode

    return make


def checksum(ids: Column) -> Column:
    """The unsigned CRC-32 of each list of ids as little-endian 32-bit integers."""
    @F.arrow_udf("long")
    def of(lists: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(one.values.to_numpy().astype("<u4").tobytes()) for one in lists], pa.int64())

    return of(ids)
