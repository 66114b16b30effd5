"""Operators that link rows, against brute force, on small rows made up for the tests."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clubhouse.llm import decontaminate, golay, quotes, simhash


def groups(prints, max_bits=4):
    """Component of each fingerprint by comparing all pairs."""
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def flipped(rnd, value, bits):
    for b in rnd.sample(range(64), bits):
        value ^= 1 << b
    return value


def test_near_codewords_meet_within_two_bits():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 23, 5000)
    b = a ^ (1 << rng.integers(0, 23, 5000)) ^ (1 << rng.integers(0, 23, 5000))
    assert (golay.near_codewords(a)[:, :, None] == golay.near_codewords(b)[:, None]).any((1, 2)).all()


def test_fingerprints_within_four_bits_share_a_key():
    rnd = random.Random(3)
    a = [rnd.getrandbits(64) for _ in range(3000)]
    b = [flipped(rnd, x, rnd.randrange(5)) for x in a]
    first, second = (set(zip(*(x.tolist() for x in simhash.bucket_keys(np.array(p, np.uint64).view(np.int64))))) for p in (a, b))
    assert {row for row, _ in first & second} == set(range(3000))


@pytest.mark.parametrize("block", [2048, 8])
def test_links_connect_the_same_groups_as_all_pairs(spark, monkeypatch, block):
    """With small blocks, crowded keys are cut up and compared block by block."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    rnd = random.Random(7)
    prints = {0}
    for size in (2, 5, 60):
        center = last = rnd.getrandbits(64)
        for _ in range(size):
            prints.add(flipped(rnd, center, 2))
            prints.add(last := flipped(rnd, last, 4))
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()
    at = {p: i for i, p in enumerate(signed)}
    label = list(range(len(signed)))
    for a, b in links:
        assert (prints[at[a]] ^ prints[at[b]]).bit_count() <= 4
        old, new = label[at[a]], label[at[b]]
        label = [new if x == old else x for x in label]
    want = groups(prints)
    assert len(set(zip(label, want))) == len(set(label)) == len(set(want))


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long, 1), (3, long, 2), (9, long, 3), (7, None, 4), (8, "", 5), (None, " \n", 6), (4, "one two", 7), (4, "one two", 7), (2, "ONE  two", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, FP long")
    got = {r.FP: r for r in simhash.near_duplicates(docs).collect()}
    assert {k: r.component_id for k, r in got.items()} == {1: 3, 2: 3, 3: 3, 4: 7, 5: 7, 6: 7, 7: 2, 8: 2}
    assert got[4].fingerprint == "0" * 16
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_items_are_found_despite_changed_words(spark):
    rnd = random.Random(11)

    def words(n):
        return [f"{rnd.getrandbits(40):x}" for _ in range(n)]

    items = [words(15), words(30), words(60)]
    changed = list(items[1])
    changed[7], changed[20] = "other", "another"
    heavily = [w if i % 2 else "changed" for i, w in enumerate(items[2])]
    texts = [words(50) + items[0] + words(5), changed, words(9) + items[2][20:50], heavily, words(80), items[0][:8] + words(40), items[0] + items[0]]
    want = [[0], [1], [2], [], [], [], [0, 0]]
    docs = spark.createDataFrame([(i, " ".join(t).upper(), "x") for i, t in enumerate(texts)] + [(7, None, None), (0, " ".join(texts[0]), "x")],
                                 "doc_id long, text string, overlaps string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(1, " ".join(items[1])), (8, None), (None, "a b")], "item_id long, text string")
    for limit in (0, 1_000_000):
        rows = decontaminate.benchmark_overlaps(docs, benchmark, broadcast_seeds=limit).collect()
        assert sorted((r.doc_id, [o.item_id for o in r.overlaps]) for r in rows) == sorted([*enumerate(want), (7, []), (0, [0])])
    assert decontaminate.benchmark_overlaps(docs, benchmark.limit(0)).filter(F.size("overlaps") > 0).count() == 0


@pytest.mark.parametrize("n", range(1, decontaminate.OVERLAP_WORDS + 1))
def test_a_mask_fits_between_any_changes_of_a_fifth_of_the_words(n):
    masks = decontaminate.MASKS[max(least for least in decontaminate.MASKS if least <= n)]
    seeds = [{at + i for i, one in enumerate(mask) if one == "1"} for mask in masks for at in range(n - len(mask) + 1)]
    assert all(any(seed.isdisjoint(changed) for seed in seeds) for changed in combinations(range(n), n // 5))


def test_short_items_and_items_with_every_fifth_word_changed_are_found(spark):
    # Made-up words: item n has n words.
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in (1, 2, 3, 4, 5, 6, 7, 10, 20, 45)}
    rows = [(n, " ".join(["before", *(f"changed{i}" if i % 5 == 4 else w for i, w in enumerate(item)), "after"])) for n, item in items.items()]
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    got = decontaminate.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {r.doc_id: [tuple(o) for o in r.overlaps] for r in got} == {n: [(n, 1, min(n, 20), min(n, 20) - min(n, 20) // 5)] for n in items}


def test_a_phrase_of_many_items_may_be_frequent_in_a_text(spark):
    """The words of all items that meet the text would take more than 2 GB if they were gathered in one row."""
    phrase = "which of the following is most likely"
    items = [f"{phrase} " + " ".join(f"i{n}w{i}" for i in range(1000)) for n in range(300)]
    text = " ".join(f"{phrase} " + " ".join(f"t{n}w{i}" for i in range(20)) for n in range(1000))
    docs = spark.createDataFrame([(1, text), (2, f"{text} {items[7]}")], "doc_id long, text string")
    got = decontaminate.benchmark_overlaps(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {r.doc_id: [tuple(o) for o in r.overlaps] for r in got} == {1: [], 2: [(7, 27_000, 20, 20)]}


def test_conversations_are_rebuilt_from_quotes(spark):
    rows = [
        ("a", 1, "Shall we meet\non Friday?"),
        ("b", 2, "Yes, gladly.\n\nOn Monday, Ann wrote:\n> Shall we meet on\n> Friday?"),
        ("c", 3, "> Yes,  GLADLY.\n>> Shall we meet on Friday?\nFine."),
        ("d", 4, "Shall we meet\non Friday?"),
        ("e", 5, "> Shall we meet on Friday?\n\nNot me."),
        ("f", 6, "> nobody wrote this\nHm."), ("g", 7, None), ("h", None, "Lost."),
    ]
    got = {r.message_id: r for r in quotes.conversations(spark.createDataFrame(rows, "message_id string, sent int, text string")).collect()}
    assert {k: (r.conversation_id, r.position, r.reply_to) for k, r in got.items()} == {
        "a": ("a", 1, None), "b": ("a", 2, "a"), "c": ("a", 3, "b"), "d": ("d", 1, None), "e": ("d", 2, "d"),
        "f": ("f", 1, None), "g": ("g", 1, None), "h": ("h", 1, None)}
    assert [got[k].text for k in "abcefg"] == ["Shall we meet\non Friday?", "Yes, gladly.", "Fine.", "Not me.", "Hm.", ""]


def test_long_and_branching_conversations_have_one_beginning(spark):
    # Made-up messages: each of the first 40 answers the one before, the others all answer message 7.
    rows = [(i, i, f"Message number {i}." + (f"\n\n> Message number {i - 1 if i < 40 else 7}." if i else "")) for i in range(60)]
    got = {r.message_id: r for r in quotes.conversations(spark.createDataFrame(rows, "message_id int, sent int, text string")).collect()}
    assert {r.conversation_id for r in got.values()} == {0}
    assert [got[i].reply_to for i in range(60)] == [None, *range(39), *[7] * 20]
    assert [got[i].position for i in range(60)] == list(range(1, 61))


def linked(spark, *messages):
    """Made-up mail: the id that each message replies to."""
    rows = quotes.conversations(spark.createDataFrame(messages, "message_id string, sent int, text string")).collect()
    return {r.message_id: r.reply_to for r in rows}


def test_deeper_quotations_choose_between_equal_passages(spark):
    assert linked(spark, ("a1", 1, "Shall we meet at five?"), ("b1", 2, "The report is done."),
                  ("a2", 3, "Thanks!\n\n> Shall we meet at five?"), ("b2", 4, "Thanks!\n\n> The report is done."),
                  ("a3", 5, "See you\n\n> Thanks!\n>> Shall we meet at five?")) == {"a1": None, "b1": None, "a2": "a1", "b2": "b1", "a3": "a2"}


def test_a_single_quoted_sentence_is_enough(spark):
    assert linked(spark, ("a", 1, "The hall is booked. Please bring chairs! Doors open at six."), ("b", 2, "Something else."),
                  ("c", 3, "How many?\n\n> Please bring chairs!")) == {"a": None, "b": None, "c": "a"}
