"""Near-duplicate documents by SimHash, found through Golay-code keys.

A fingerprint has 64 bits. Its three segments are decoded to nearby codewords
of the Golay code, which gives several keys a fingerprint; any two
fingerprints within four bits share at least one key:

* If no segment holds more than two of the differing bits, all three segments
  have a near codeword in common. At least two segments then differ in no more
  than one bit, so each side can take its *closest* codeword in one of them;
  keys are the triples with that property.
* Else one segment holds three or four of them, and of the other two one is
  equal and the other within one bit: keys are an equal segment with a near
  codeword of another.

Equal fingerprints are merged first, so exact copies cost nothing. Rows that
share a key are compared bit by bit. A key held by many fingerprints is cut
into blocks which are compared two at a time, so no task ever holds a whole
large group, and every block reports a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clubhouse.functions.components import connected_components
from clubhouse.llm.golay import near_codewords
from clubhouse.llm.rows import boxed, unboxed, written

#: The Golay keys are complete up to this many differing bits.
MAX_BITS = 4
#: Fingerprints compared at once; a key with more of them is cut into blocks.
BLOCK = 2048
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """The SimHash of one text: bit i is set if it is set in over half of the
    XXH64 hashes (seed 42) of the word shingles, repeats included. Words are
    runs without ASCII white space, A-Z lower-cased. A text with fewer words
    than a shingle is one shingle; one without words has fingerprint 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - words_per_shingle + 1, 1)
    spans = zip(starts[:last].tolist(), ends[-last:].tolist())
    hashes = np.fromiter(map(xxh64_intdigest, (joined[a:b] for a, b in spans), repeat(42)), np.uint64, last)
    counts = np.zeros((8, 8), np.int64)
    for at in range(0, last, 255):  # a byte-wide lane counts up to 255 hashes
        for shift in range(8):
            lanes = (hashes[at:at + 255] >> np.uint64(shift) & _LANES).sum(dtype=np.uint64)
            counts[:, shift] += np.frombuffer(lanes.tobytes(), np.uint8)
    bits = (counts * 2 > last).reshape(64)
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def simhash(text: Column, words_per_shingle: int = 4) -> Column:
    """A text column's fingerprints, as signed 64-bit integers; null texts have 0."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words_per_shingle) for t in texts], pa.int64())

    return of(text.cast("binary"))


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of each fingerprint: (row numbers, keys)."""
    bits = prints.view(np.uint64)
    parts = [(bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64)
             for at, width in ((0, 22), (22, 21), (43, 21))]
    near = [near_codewords(p) for p in parts]
    fresh = [np.concatenate([np.ones((len(n), 1), bool), n[:, 1:] != n[:, :1]], axis=1) for n in near]
    rows, keys = [], []

    def add(kind: int, used: np.ndarray, key: np.ndarray) -> None:
        row = np.flatnonzero(used)
        rows.append(row)
        keys.append(key[row] | kind << 40)

    for i, j, k in product(range(6), repeat=3):
        if 0 in (i, j, k):
            add(0, fresh[0][:, i] & fresh[1][:, j] & fresh[2][:, k],
                near[0][:, i] << 24 | near[1][:, j] << 12 | near[2][:, k])
    for kind, (equal, other) in enumerate(permutations(range(3), 2), 1):
        for i in range(6):
            add(kind, fresh[other][:, i], parts[equal] << 12 | near[other][:, i])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("fp").to_numpy()
        for at in range(0, len(prints), BLOCK):
            rows, keys = bucket_keys(prints[at:at + BLOCK])
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[at:at + BLOCK][rows])], ["key", "fp"])


def _close(left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)) <= max_bits


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join every pair within ``max_bits``, directly or through others:
    each component is searched outward from one member, which uses up each
    member once, so there are fewer links than fingerprints."""
    links, left = [], prints
    while len(left) > 1:
        edge, left = left[:1], left[1:]
        while len(edge) and len(left):
            close = _close(left, edge[0], max_bits)
            links += zip(repeat(int(edge[0])), left[close].tolist())
            edge, left = np.concatenate([edge[1:], left[close]]), left[~close]
    return links


def _linker(max_bits: int, split: bool):
    """Reads rows sorted by key and returns links as (0, a, b). With ``split``, the
    members of a key that has more than BLOCK come back as (1, key, member)."""
    def flush(keys: np.ndarray, prints: np.ndarray) -> list[tuple[int, int, int]]:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        two = starts[sizes == 2]
        a, b = prints[two], prints[two + 1]
        close = _close(a, b, max_bits)
        out = list(zip(repeat(0), a[close].tolist(), b[close].tolist()))
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            group = prints[start:start + size]
            if split and size > BLOCK:
                out += zip(repeat(1), repeat(int(keys[start])), group.tolist())
            else:
                out += ((0, *link) for link in spanning_links(group, max_bits))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.zeros(0, np.int64)
        passing = None  # the key whose members are already known to exceed a block
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            out = []
            if passing is not None:
                n = int(np.searchsorted(keys, passing, "right"))
                out += zip(repeat(1), repeat(passing), prints[:n].tolist())
                keys, prints, passing = keys[n:], prints[n:], passing if n == len(keys) else None
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            if whole:
                out += flush(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
            if split and len(keys) > BLOCK:
                passing = int(keys[0])
                out += zip(repeat(1), repeat(passing), prints.tolist())
                keys, prints = keys[:0], prints[:0]
            yield _links(out)
        if len(keys):
            yield _links(flush(keys, prints))

    return run


def _links(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    table = np.array(sorted(set(found)), np.int64).reshape(-1, 3)
    return pa.RecordBatch.from_arrays([pa.array(table[:, i]) for i in range(3)], ["kind", "a", "b"])


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``fp``) that connect
    every two within ``max_bits`` (4 at most), directly or through others."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    # A fingerprint has about a hundred keys, so even a small table of them is worth many tasks.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = prints.repartition(parts, "fp").mapInArrow(_keyed, "key long, fp long").repartition("key").sortWithinPartitions("key")
    found = written(keyed.mapInArrow(_linker(max_bits, split=True), "kind long, a long, b long"), "simhash")

    crowded = found.filter("kind = 1").select(F.col("a").alias("key"), F.col("b").alias("fp"))
    blocks = crowded.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK / 2)).cast("int").alias("blocks"))
    own = crowded.join(blocks, "key").withColumn("own", F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int"))
    met = own.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = met.select(F.xxhash64("key", F.least("own", "met"), F.greatest("own", "met")).alias("pair"), "fp")
    more = (pairs.repartition("pair").sortWithinPartitions("pair")
            .mapInArrow(_linker(max_bits, split=False), "kind long, a long, b long"))
    return found.filter("kind = 0").unionByName(more).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint`` (16 lowercase hex digits) and ``component_id``:
    the smallest id among all documents reachable over links of at most
    ``max_bits`` differing bits, the document itself included.

    Null and blank texts have fingerprint 0 and link like any other. Repeated
    rows are kept and share a component. A null id never names a component,
    unless all ids of it are null. An empty table gives an empty result."""
    rows = written(boxed(docs, id=F.col(id_col), fp=simhash(F.col(text_col), words_per_shingle)), "simhash")
    classes = written(rows.groupBy("fp").agg(F.min("id").alias("first")), "simhash")
    groups = connected_components(link_fingerprints(classes.select("fp"), max_bits))
    joined = classes.join(groups, classes.fp == groups.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    firsts = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = joined.join(firsts, "component").select("fp", "component_id")
    return unboxed(rows.join(named, "fp"), docs.columns,
                   fingerprint=F.lower(F.lpad(F.hex("fp"), 16, "0")), component_id=F.col("component_id"))
