"""A Merkle manifest of a table: one root hash, and a proof for every row.

The rows of each group (a language, a source) are the leaves of a tree in key
order. Every eight neighbouring nodes become the hash of their digests, until
one is left: the group's root. The roots of all groups, in group order, make
the top tree in the same way.

A tree is stored as aligned blocks of three rounds, 512 leaves each, and the
roots of the blocks are the leaves of the next level of blocks. Inside a block
the nodes lie in a van Emde Boas layout: the block is split at half its height,
the upper subtree comes first, then the lower ones, each laid out in the same
way. A path from leaf to root so touches few memory pages whatever their size,
and every node's place follows from arithmetic alone. The first node of a block
is its root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.functions.ranking import grouped_positions
from clubhouse.llm.rows import written

ARITY = 8
ROUNDS = 3
_STEP = "struct<place: int, others: string>"


def leaf(*fields: Column) -> Column:
    """The digest (lowercase hex) of some fields of a row. Each counts as its length in
    UTF-8 bytes, a colon and its text, null as a hyphen, so that no two rows with
    different fields look alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@cache
def addresses(levels: int) -> list[np.ndarray]:
    """The place of every node of a complete tree, for each level from the root down."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    first = sum(map(len, upper)) + np.arange(ARITY ** len(upper)) * sum(map(len, lower))
    return upper + [(first[:, None] + level).ravel() for level in lower]


def lay_out(leaves: list[bytes], rounds: int) -> bytes:
    """A block: the digests of ``leaves`` and of all nodes above them. Unused places are zero."""
    places = addresses(rounds + 1)
    cells = [bytes(32)] * sum(map(len, places))
    for level in reversed(places):
        for at, node in zip(level, leaves):
            cells[at] = node
        leaves = [sha256(b"".join(leaves[i:i + ARITY]).hex().encode()).digest() for i in range(0, len(leaves), ARITY)]
    return b"".join(cells)


def siblings(block: bytes, n: int, rounds: int) -> tuple[list[str], np.ndarray, list[str]]:
    """For each of the ``n`` leaves of a block its digest and, round by round, its place
    among its siblings and their digests in a row."""
    cells, steps, leaves = block.hex(), [], []
    for done, level in enumerate(reversed(addresses(rounds + 1))):
        nodes = [cells[at * 64:at * 64 + 64] for at in level[:-(-n // ARITY ** done)].tolist()]
        leaves = leaves or nodes
        runs = ["".join(nodes[i:i + ARITY]) for i in range(0, len(nodes), ARITY)]
        steps.append([run[:at] + run[at + 64:] for run in runs for at in range(0, len(run), 64)])
    ranks = np.arange(n)[:, None] // ARITY ** np.arange(rounds)
    return leaves, (ranks % ARITY).ravel(), [steps[done][i] for row in ranks.tolist() for done, i in enumerate(row)]


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of one level from its nodes (group, place from 0, node, row)."""
    held = F.sort_array(F.collect_list(F.struct("place", "node", "row")))
    n = F.size("held")
    # A first block that is not full is its group's only one, and ends with its root.
    rounds = F.when((F.col("block") > 0) | (n > 64), 3).when(n > 8, 2).when(n > 1, 1).otherwise(0)

    @F.arrow_udf("binary")
    def tree(leaves: pa.Array, rounds: pa.Array) -> pa.Array:
        return pa.array([lay_out(a, r) for a, r in zip((x.as_py() for x in leaves), rounds.to_pylist())], pa.binary())

    return written(nodes.groupBy("group", F.expr(f"place div {ARITY ** ROUNDS}").alias("block")).agg(held.alias("held"))
                   .select("group", "block", rounds.alias("rounds"), F.col("held.row").alias("rows"), tree(F.col("held.node"), rounds).alias("tree")),
                   "merkle-blocks")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels of blocks over some leaves, up to one block for each group."""
    levels = [_blocks(nodes)]
    while not levels[-1].filter("block > 0").isEmpty():
        levels.append(_blocks(levels[-1].select("group", F.col("block").alias("place"), F.substring("tree", 1, 32).alias("node"), F.struct("block").alias("row"))))
    return levels


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """All leaves (row, leaf) with their path to the root. ``above`` has, for each group,
    its columns ``above``, which every leaf gets, and the ``path`` from the group's root on."""
    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rounds, trees = batch.column("rounds").to_pylist(), batch.column("tree")
            for i, r in enumerate(rounds):
                rows = batch.column("rows")[i].values
                digests, places, others = siblings(trees[i].as_py(), len(rows), r)
                steps = pa.StructArray.from_arrays([pa.array(places, pa.int32()), pa.array(others, pa.string())], ["place", "others"])
                own = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * r, pa.int32()), steps)
                same = pa.array(np.full(len(rows), i))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(same) for c in ("group", "above", "path")), rows, pa.array(digests), own],
                                                 ["group", "above", "path", "row", "leaf", "own"])

    found = above.withColumn("block", F.lit(0).cast("long"))
    for level in reversed(levels):
        blocks = level.join(found, ["group", "block"])
        kinds = {f.name: f.dataType.simpleString() for f in blocks.schema}
        row = blocks.schema["rows"].dataType.elementType.simpleString()
        found = (blocks.mapInArrow(leaves, f"group {kinds['group']}, above {kinds['above']}, path {kinds['path']}, row {row}, leaf string, own array<{_STEP}>")
                 .select("group", "above", F.concat("own", "path").alias("path"), "row", "leaf"))
        if level is not levels[0]:
            found = found.select("group", "above", "path", F.col("row.block").alias("block"))
    return found


def prove(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """The rows with ``subroot`` (their group's root), ``root`` and ``path``: for each
    round the leaf's or inner node's place among its siblings and their digests.

    ``leaf`` names the column of leaf digests in hex. Keep other columns small, as
    they are stored with the leaves; no column may be a map. Groups and keys
    ascend, null first; rows that repeat a key follow by their digest, and equal
    rows each count. An empty table gives an empty result."""
    entries = written(rows.select(F.struct(F.col(group).alias("of")).alias("group"), F.struct(F.col(key).alias("key"), F.col(leaf).alias("leaf")).alias("order"),
                                  F.unhex(leaf).alias("node"), F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("row")), "merkle-leaves")
    levels = _levels(grouped_positions(entries, "group", ["order"], "place").select("group", F.expr("place - 1").alias("place"), "node", "row"))
    subroots = levels[-1].select(F.lit(0).alias("group"), F.substring("tree", 1, 32).alias("node"), F.struct("group").alias("row"))
    top = _levels(grouped_positions(subroots, "group", ["row"], "place").select("group", F.expr("place - 1").alias("place"), "node", "row"))
    root = top[-1].select("group", F.lower(F.hex(F.substring("tree", 1, 32))).alias("above"), F.array().cast(f"array<{_STEP}>").alias("path"))
    groups = _descend(top, root).select("row.group", F.struct(F.col("leaf").alias("subroot"), F.col("above").alias("root")).alias("above"), "path")
    return _descend(levels, groups).select("row.*", "above.subroot", "above.root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path. It differs from the
    manifest's root if the row was changed."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(
        F.substring(step["others"], F.lit(1), step["place"] * 64), node,
        F.substring(step["others"], step["place"] * 64 + 1, F.length(step["others"]))), 256))
