"""Merkle manifests and prefix trees against plain versions, on small rows made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from clubhouse.llm import merkle, trie


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels_above(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def path_of(levels, i):
    path = []
    for level in levels[:-1]:
        start = i // 8 * 8
        path.append((i - start, "".join(level[start:i] + level[i + 1:start + 8])))
        i //= 8
    return path


def test_layout_places_every_node_once_and_the_root_first():
    for levels in range(1, 6):
        places = merkle.addresses(levels)
        assert places[0].tolist() == [0] and [len(p) for p in places] == [8 ** d for d in range(levels)]
        assert sorted(np.concatenate(places)) == list(range(sum(map(len, places))))


def test_leaves_tell_fields_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("-", "a"), ("é", "")], "x string, y string")
    assert [r[0] for r in rows.select(merkle.leaf(F.col("x"), F.col("y"))).collect()] == [digest("1:a-"), digest("-1:a"), digest("1:-1:a"), digest("2:é0:")]


def test_every_row_has_a_proof_that_fails_once_the_row_changes(spark):
    sizes = {None: 1, "a": 9, "b": 600, "é": 65, "": 8}
    rows = [(g, i if i else None, digest(str(g), str(i // 2))) for g, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    given = spark.createDataFrame(rows, "lang string, place long, leaf string")
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted(((k or -1, leaf) for of, k, leaf in rows if of == g)) for g in groups}
    levels = {g: levels_above([leaf for _, leaf in trees[g]]) for g in groups}
    top = levels_above([levels[g][-1][0] for g in groups])
    wanted = {(g, k, leaf): (levels[g][-1][0], top[-1][0], path_of(levels[g], i) + path_of(top, n))
              for n, g in enumerate(groups) for i, (k, leaf) in enumerate(trees[g])}
    proved = merkle.prove(given, "lang", "place", "leaf")
    found = proved.withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).withColumn("altered", merkle.fold(F.lit(digest("x")), F.col("path"))).collect()
    assert len(found) == len(rows)
    assert {(r.lang, r.place or -1, r.leaf): (r.subroot, r.root, [tuple(s) for s in r.path]) for r in found} == wanted
    assert all(r.folded == r.root != r.altered for r in found)
    assert merkle.prove(given.limit(0), "lang", "place", "leaf").isEmpty()


def test_parentheses_close_where_a_stack_says():
    rnd = random.Random(4)
    signs = [1] * 200 + [rnd.choice([1, -1]) for _ in range(1500)]
    stack, closes = [], {}
    for i, sign in enumerate(signs):
        if sign > 0:
            stack.append(i)
        elif stack:
            closes[stack.pop()] = i
    opens = np.flatnonzero(np.array(signs) > 0)
    assert trie.find_close(np.cumsum(signs), opens).tolist() == [closes.get(i, len(signs)) for i in opens.tolist()]


@pytest.mark.parametrize("batch", [3, 10_000])
def test_prefixes_equal_a_plain_tree(spark, batch):
    rnd = random.Random(5)
    turns = [("user", "hello there"), ("user", "hello"), ("", "hello there"), ("bot", ""), (None, None), ("user", "a b c")]
    given = [(i, [rnd.choice(turns) for _ in range(rnd.randrange(5))]) for i in range(80)] + [(i, [turns[0]] * 3) for i in range(100, 140)] + [(200, None), (7, [turns[0]])]
    members, ends = defaultdict(list), defaultdict(list)
    for i, said in given:
        path = tuple((role or "", text or "") for role, text in said or [])
        ends[path].append(i)
        for d in range(len(path) + 1):
            members[path[:d]].append(i)

    def row(path):
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        return (min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(children),
                sum(not any(q[:-1] == p for q in members if q) for p in below),
                sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p), sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest() if ends[path] else None)

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        tree, pieces = trie.prefix_nodes(spark.createDataFrame(given, "conv_id long, turns array<struct<role string, text string>>"))
        found = tree.join(trie.digest(pieces), "node", "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found), key=str) == sorted(map(row, members), key=str)


def test_no_conversations_have_no_tree(spark):
    tree, pieces = trie.prefix_nodes(spark.createDataFrame([], "conv_id long, turns array<struct<role string, text string>>"))
    assert tree.isEmpty() and trie.digest(pieces).isEmpty()
