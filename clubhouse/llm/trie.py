"""The tree of all conversation prefixes, to see what a prefix cache would save.

Conversations that begin with the same turns share the nodes of those turns.
They are sorted by their turns, so that those below one node are neighbours,
and cut into shards of sorted rows. Each shard writes its part of the tree as
balanced parentheses: a node opens before its first conversation and closes
after its last one. Where it closes is found by the running excess of open
parentheses, with the minimum of each block of them; leaves are pairs "()";
and what lies below a node is a difference of two running totals.

A shard begins with the nodes that the one before it left open, its *spine*. Such
shared nodes get one row from every shard that they touch, and these rows are
added up. All other nodes are complete within their shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.llm.rows import written
from clubhouse.session import materialize

#: Parentheses in a block of excess minima.
BLOCK = 64
_NONE = np.iinfo(np.int64).max
_ROOT = bytes(16)
_NODES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, shared boolean, in_shared boolean, piece long, ends array<long>")


def words(text: Column) -> Column:
    """The number of words between white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where each open parenthesis closes: the first place after it at which the
    running excess is lower than at its own, or the end if there is none."""
    n = len(excess)
    minima = np.minimum.reduceat(excess, np.arange(0, n, BLOCK))
    level, at, closes = excess[opens], opens + 1, np.full(len(opens), n)
    seeking = np.arange(len(opens))
    while len(seeking := seeking[at[seeking] < n]):
        here, floor = at[seeking], level[seeking]
        closed = excess[here] < floor
        closes[seeking[closed]] = here[closed]
        skip = (here % BLOCK == 0) & (minima[here // BLOCK] >= floor)
        at[seeking] += np.where(skip, BLOCK, 1)
        seeking = seeking[~closed]
    return closes


def common_turns(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many leading elements each path shares with the one before it; the first shares none."""
    common = np.zeros(len(sizes), np.int64)
    same = np.arange(1, len(sizes))
    while len(same := same[common[same] < np.minimum(sizes[same - 1], sizes[same])]):
        at = common[same]
        same = same[(hashes[starts[same - 1] + at] == hashes[starts[same] + at]).all(axis=1)]
        common[same] += 1
    return common


def shard(ids: np.ndarray, paths: list[list[bytes]], costs: list[list[int]], piece: int) -> pa.RecordBatch:
    """The nodes that a shard touches. The first path is the last one of the shard
    before (empty for the first shard). ``ids`` belong to the paths after it; a
    path more, which is empty, closes the whole tree."""
    sizes = np.fromiter(map(len, paths), np.int64, len(paths))
    starts = np.cumsum(sizes) - sizes
    names = [name for path in paths for name in path]
    hashes = np.frombuffer(b"".join(names), np.uint64).reshape(-1, 2)
    common = common_turns(hashes, starts, sizes)
    closing, opening = np.concatenate([[0], sizes[:-1] - common[1:]]), sizes - common
    signs = np.repeat(np.tile([-1, 1], len(sizes)), np.stack([closing, opening], axis=1).ravel())
    opens = np.flatnonzero(signs > 0)
    closes = find_close(np.cumsum(signs), opens)

    # A conversation stands after the parentheses that lead to it, so below a node are those between its two.
    places = np.cumsum(closing + opening)[1:len(ids) + 1]
    first, last = np.searchsorted(places, opens, "right"), np.searchsorted(places, closes, "right")
    within = np.arange(len(names)) - np.repeat(starts, sizes)
    elements = np.flatnonzero(within >= np.repeat(common, sizes))
    depth, inherited = within[elements], opens < sizes[0]

    # All conversations of a node but the one that opens it save the cost of the turns they share with the one before.
    spent = np.concatenate([[0], np.cumsum(np.fromiter((c for cost in costs for c in cost), np.int64, len(names)))])
    shares = np.concatenate([[0], np.cumsum((spent[starts + common] - spent[starts])[1:len(ids) + 1])])
    later = np.where(inherited, first, np.minimum(first + 1, last))
    above = spent[elements] - spent[elements - depth]
    saved = shares[last] - shares[later] - (last - later) * above

    pairs = np.concatenate([[0], np.cumsum((signs[:-1] > 0) & (signs[1:] < 0)), [0]])
    pairs[-1] = pairs[-2]
    smallest = np.minimum.reduceat(np.append(ids, _NONE), np.stack([first, last], axis=1).ravel())[::2]
    smallest = np.where(first < last, smallest, _NONE)

    # The parent is the latest node before that is one level higher.
    keys = depth * (len(signs) + 1) + opens
    order = np.argsort(keys)
    parent = order[np.maximum(np.searchsorted(keys[order], keys - len(signs) - 1) - 1, 0)]
    children = np.bincount(parent[(depth > 0) & ~inherited], minlength=len(opens))
    shared = inherited | (closes == len(signs))
    in_shared = (depth > 0) & shared[parent]
    ends = np.searchsorted(places, opens + 1, "right") - np.searchsorted(places, opens + 1, "left")
    held = [names[i] for i in elements.tolist()]
    return pa.RecordBatch.from_arrays([
        pa.array(held, pa.binary()), pa.array([held[p] if d else None for p, d in zip(parent.tolist(), depth.tolist())], pa.binary()), pa.array(depth),
        pa.array(smallest, mask=smallest == _NONE), pa.array(smallest[parent], mask=(depth == 0) | in_shared),
        pa.array(last - first), pa.array(children), pa.array(pairs[closes] - pairs[opens]), pa.array(saved), pa.array(shared), pa.array(in_shared),
        pa.array(np.full(len(opens), piece)), pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(ends)]), pa.int32()), pa.array(ids))],
        [field.split()[0] for field in _NODES.split(", ")])


def prefix_nodes(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree of all prefixes of some conversations (conv_id, ``turns``: an array of
    role and text).

    The first table has one row for each distinct prefix: ``node`` (its hash), its
    depth in turns, ``conv_id`` (the smallest of the conversations that begin with
    it), its parent's as ``parent_conv_id``, the number of its conversations,
    children and leaves below it, and ``saved_tokens``: the words that need not
    be processed again if every turn below it is processed once. The second
    table has the conversations that end at a node, ascending, in ``piece`` order.

    Null roles and texts are empty. A null or empty conversation ends at the root.
    Rows that repeat an id count each; null ids are neither named as smallest nor
    listed as ends. An empty table has no nodes. A conversation must fit in a row
    with 24 bytes a turn."""
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))

    def said(turn: Column, part: str) -> Column:
        return F.coalesce(turn[part].cast("string"), F.lit("")).cast("binary")

    path = F.aggregate(turns, F.array(F.lit(_ROOT)), lambda done, t: F.concat(done, F.array(F.unhex(F.md5(F.concat(
        F.element_at(done, -1), F.octet_length(said(t, "role")).cast("string").cast("binary"), F.lit(b":"), said(t, "role"), said(t, "text")))))))
    costs = F.concat(F.array(F.lit(0).cast("long")), F.transform(turns, lambda t: F.coalesce(words(t["text"]), F.lit(0))))
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = written(conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(_NONE)).alias("conv_id"), path.alias("path"), costs.alias("costs")),
                   "conversation-paths")
    ordered = materialize(rows.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                          .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    # One row for each partition: the last path of the partition before.
    last = ordered.groupBy("part").agg(F.min("row").alias("row"), F.max(F.struct("path", "costs")).alias("last"))
    by_part = Window.orderBy("part")
    borders = last.select("row", F.lag("last").over(by_part).alias("spine"), F.lead("part").over(by_part).isNull().alias("final"))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, costs, piece, final = [], [], None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            if piece is None:
                piece, final, spine = (batch.column(c)[0].as_py() for c in ("row", "final", "spine"))
                path, costs = (spine["path"], spine["costs"]) if spine else ([], [])
            paths, spent = [path, *batch.column("path").to_pylist()], [costs, *batch.column("costs").to_pylist()]
            yield shard(batch.column("conv_id").to_numpy(), paths, spent, piece)
            path, costs, piece = paths[-1], spent[-1], piece + batch.num_rows
        if final:
            yield shard(np.zeros(0, np.int64), [path, []], [costs, []], piece)

    found = written(ordered.join(F.broadcast(borders), "row", "left").select("row", "conv_id", "path", "costs", "spine", "final").mapInArrow(nodes, _NODES),
                    "prefix-nodes")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = (found.filter("shared").groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                                         *[F.sum(c).alias(c) for c in sums]))
    columns = ["node", "depth", "conv_id", "parent_conv_id", *sums]
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = found.filter("in_shared and not shared").select("node", "parent", "depth", "conv_id", *sums).unionByName(merged.filter("depth > 0"))
    tree = (found.filter("not in_shared and not shared").select(columns)
            .unionByName(merged.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
            .unionByName(below.join(parents, "parent").select(columns)))
    ends = found.select("node", "piece", F.filter("ends", lambda i: i != _NONE).alias("conv_ids")).filter(F.size("conv_ids") > 0)
    return tree, ends


def digest(ends: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their comma-joined ids.
    Pieces are read one by one, so any number of equal conversations fits."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, text = None, sha256()
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("conv_ids")):
                if name != node:
                    done.append((node, text.hexdigest()))
                    node, text = name, sha256()
                else:
                    text.update(b",")
                text.update(",".join(map(str, ids.as_py())).encode())
            yield named(done)
        yield named([(node, text.hexdigest())])

    def named(done: list[tuple]) -> pa.RecordBatch:
        held = [row for row in done if row[0] is not None]
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in held], pa.binary()), pa.array([d for _, d in held], pa.string())], ["node", "ends_sha256"])

    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ends.repartition(parts, "node").sortWithinPartitions("node", "piece").mapInArrow(digests, "node binary, ends_sha256 string")
