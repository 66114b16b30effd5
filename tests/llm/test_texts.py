"""Operators on texts, against plain Python versions and round trips, on small rows made up for the tests."""

import os
import random

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clubhouse.llm import byte_bpe, languages, licenses, line_dedup, minhash, sentence_pieces, sharding, token_files

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [None, "", "   \n\n ", "a" * 3000, "Zoë's ́x", "<|endoftext|> 12 <|startoftext|>", "日本 語テキスト🙂", "İstanbul ΟΔΟΣ.", "it's we'll, 'd.\x85\xa0"]
SCHEMA = "doc_id long, text string"


def texts(seed=1, n=60):
    rnd = random.Random(seed)
    words = ["alpha", "Beta,", "gamma.", "delta", "épsilon", "zeta\n", "eta", "x1", "--", "\n"]
    return ODD + [" ".join(rnd.choice(words) for _ in range(rnd.randrange(80))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts())] + [(3, "a" * 3000)], SCHEMA)


def test_byte_bpe_equals_the_sequential_encoder_and_decodes_back(docs):
    ranks = byte_bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken")
    wanted = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = docs.withColumn("ids", byte_bpe.encode(F.col("text"), ranks)).withColumn("back", byte_bpe.decode(F.col("ids"), ranks)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.ids == wanted.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_token_table_gives_back_what_the_library_encodes(spark, docs, tmp_path):
    with open(f"{TOKENIZERS}/word_bpe_49k.json") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, token_files.word_tokenizer(definition), end_id=1)
    read = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    by_id = dict(enumerate(texts()))
    assert [r.doc_id for r in read] == sorted([*by_id, 3])
    at = 0
    for r in read:
        assert r.start == at and r.ids == tokenizer.encode(by_id[r.doc_id] or "", add_special_tokens=False).ids + [1]
        at += len(r.ids)


@pytest.mark.parametrize("ids", [[], [0], [5] * 70_000, list(range(200_000))])
def test_bit_planes_round_trip(ids):
    ids = np.array(ids, np.int64)
    assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_shards_are_contiguous_and_balanced(docs):
    rows = sorted(sharding.assign_shards(docs, 4).collect(), key=lambda r: (r.shard, r.slot))
    assert len(rows) == docs.count()
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
    sizes = [[r["size"] for r in rows if r.shard == s] for s in range(4)]
    target = sum(map(sum, sizes)) / 4
    assert all(abs(sum(s) - target) <= max(r["size"] for r in rows) for s in sizes)
    for s in range(4):
        assert [r.slot for r in rows if r.shard == s] == list(range(len(sizes[s])))


def test_written_shards_hold_all_documents(spark, tmp_path):
    docs = spark.createDataFrame([(i, "x" * i, i) for i in range(50)], "doc_id long, text string, slot int")
    sharding.write_shards(docs, str(tmp_path / "shards"), 3)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == 50 and back.select("shard").distinct().count() == 3


@pytest.mark.parametrize("batches", [1, 4])
def test_repeated_lines_stay_in_the_first_document_only(spark, batches):
    rnd = random.Random(5)
    lines = ["a line of some length", "  A LINE of some length\t", "Éa line with an accent", "éa line with an accent", "short", "", "one more long line"]
    rows = [(i, "\n".join(rnd.choice(lines) for _ in range(rnd.randrange(1, 6))), "kept") for i in range(40)] + [(40, None, None), (41, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    first = {}
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    got = {r.doc_id: r for r in line_dedup.dedup_lines(docs, batches).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        before = (text or "").split("\n")
        kept = [x for x in before if len(key(x)) < 10 or first[key(x)] == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(before), len(before) - len(kept))


def test_line_runs_are_merged_and_can_be_taken_up_again(spark):
    runs = line_dedup.LineRuns(spark, fan_in=2)
    for i in range(4):
        runs.dedup(spark.createDataFrame([(i, f"a line only {i} has")], SCHEMA)).collect()
    assert [level for level, _, _ in runs.runs] == [2]
    later = line_dedup.LineRuns(spark, runs.runs)
    again = later.dedup(spark.createDataFrame([(0, "a line only 2 has\nnew")], SCHEMA)).first()
    assert again.text == "new"


def test_stored_line_runs_are_not_shuffled_again(spark):
    runs = line_dedup.LineRuns(spark)
    for i in range(2):
        runs.dedup(spark.createDataFrame([(i, f"a line only {i} has")], SCHEMA)).collect()
    a, b = (runs._read(run).hint("merge") for run in runs.runs)
    plan = a.join(b, ["h1", "h2"], "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_minhash_estimates_the_share_of_common_shingles(spark):
    rnd = random.Random(2)
    rows, exact = [], []
    for n in (8, 40, 400):
        for changed in (0, 1, n // 4):
            a = [str(rnd.random()) for _ in range(n)]
            b = a[:n - changed] + [str(rnd.random()) for _ in range(changed)]
            x, y = ({tuple(t[i:i + 5]) for i in range(n - 4)} for t in (a, b))
            rows.append((" ".join(a), " ".join(b)))
            exact.append(len(x & y) / len(x | y))
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(minhash.likeness(minhash.minhash(F.col("a")), minhash.minhash(F.col("b")))).collect()]
    assert np.abs(np.array(got) - exact).max() < 0.2 and all(g == 1 for g, e in zip(got, exact) if e == 1)


def test_minhash_of_odd_texts(docs):
    rows = docs.withColumn("f", minhash.minhash(F.col("text"))).collect()
    by_text = {}
    for r in rows:
        assert len(r.f) == minhash.BINS and by_text.setdefault(r.text, r.f) == r.f
    assert by_text[None] == by_text[""] == by_text["   \n\n "] == bytes(minhash.BINS)


def test_languages_are_learned_and_mixtures_found(spark):
    vocabulary = {"en": "the cat and this house with that", "de": "der Hund und dieses Haus mit jener", "fr": "le chien et cette maison avec ça"}
    rnd = random.Random(4)

    def sample(lang, n=60):
        return " ".join(rnd.choice(vocabulary[lang].split()) for _ in range(n))

    model = languages.fit(spark.createDataFrame([(lang, sample(lang)) for lang in vocabulary for _ in range(20)] + [(None, "x"), ("en", None)], "lang string, text string"))
    rows = [("en", sample("en")), ("de", sample("de")), ("fr", sample("fr") + " " + sample("de", 15)), ("und", None), ("und", "12 ... 34"), ("und", "")]
    got = spark.createDataFrame(rows, "lang string, text string").select("lang", model.predict(F.col("text")).alias("p")).collect()
    assert [r.p.lang for r in got] == [r.lang for r in got]
    assert {m.lang for m in got[2].p.mixture} == {"fr", "de"} and 0.6 < got[2].p.score < 0.95
    assert [m.lang for m in got[0].p.mixture] == ["en"]


def test_languages_without_training_rows(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    got = spark.createDataFrame([("a text",)], "text string").select(languages.fit(empty).predict(F.col("text")).alias("p")).first()
    assert got.p.lang == languages.UNKNOWN


@pytest.mark.parametrize("text, want", [
    ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", ["MIT"]),
    ("// SPDX-License-Identifier: GPL-2.0+\nint main() {}", ["GPL-2.0-or-later"]),
    ("/* SPDX-License-Identifier: (MIT OR Apache-2.0) */\ncode", ["MIT", "Apache-2.0"]),
    ("# SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note\n", ["GPL-2.0-only"]),
    ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free "
     "Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1-or-later"]),
    ("Foo is released under the GNU Affero General Public License v3.0.", ["AGPL-3.0-only"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
    ("Distributed under the ISC licence.", ["ISC"]),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at\nhttps://www.eclipse.org/", ["EPL-2.0"]),
    ("Released under CC0 1.0 Universal.", ["CC0-1.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    (". ".join(licenses.SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")).replace("the copyright holder", "Google Inc."), ["BSD-3-Clause"]),
    ("This is not licensed under the MIT License.", []), ("It was hidden under the bridge.", []),
])
def test_usual_notices_and_tags_name_their_licence(text, want):
    assert [name for name, _ in licenses.LicenseRules(licenses.SENTENCES, licenses.RULES).find(text)] == want


def test_licence_rules_in_order(spark):
    s = licenses.SENTENCES
    apache = (f"# Licence\n# {s['apache-notice-long']};\n# {s['apache-comply']}.\n# You may obtain a copy of the License at\n#\n"
              f"#     http://www.apache.org/licenses/LICENSE-2.0\n#\n# {s['apache-as-is']}.\n# {s['apache-see']}.")
    rows = [(apache, [("Apache-2.0", 6)]), (f"{s['mit-grant']}:\n\n{s['mit-keep']}.\n", [("MIT", 2)]),
            (f"{s['mit-keep']}. {s['mit-grant']}.", []), ("Some text. released under the  MIT\nlicense!\nLicensed under CC BY-NC 4.0.", [("MIT", 1), ("CC-BY-NC-4.0", 1)]),
            ("We released under the bridge.", []), (None, []), ("", [])]
    df = spark.createDataFrame([(t,) for t, _ in rows], "text string")
    assert [[tuple(x) for x in r[0]] for r in df.select(licenses.licenses(F.col("text"))).collect()] == [want for _, want in rows]


@pytest.mark.parametrize("text, want", [
    ("License: MIT", ["MIT"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007", ["LGPL-3.0-only"]),
    ("This project is licensed under the MIT License, see " + "the very long file " * 200 + ".", ["MIT"]),
    ("A list\n" * 2000 + "Licensed under the MIT License.", ["MIT"]),
    (" " * 900 + "\n".join("Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
                             "redistribute it freely, subject to the following restrictions:\n\n1. The origin".split(" ")), ["Zlib"]),
    ("An essay about the Mozilla Public License and others", []),
])
def test_licences_in_texts_headings_and_long_sentences(text, want):
    assert [name for name, _ in licenses.LicenseRules(licenses.SENTENCES, licenses.RULES).find(text)] == want


def test_long_texts_are_counted_as_a_whole(monkeypatch):
    text = "ΟΔΟΣ İstanbul and words across every border " * 5
    whole = languages.trigrams(text)
    monkeypatch.setattr(languages, "_CHUNK", 7)
    assert (languages.trigrams(text) == whole).all() and languages.trigrams("").sum() == 0


def test_word_ids_equal_the_library_on_random_characters():
    with open(f"{TOKENIZERS}/word_bpe_49k.json") as f:
        definition = f.read()
    rnd = random.Random(2)
    letters = [*"abXYZ ,.'\n\t 019-éÉßẞİıÿŸµ×ſǅ中😀", "\u0301", "\u0307", "\u0308", "it's", "'LL", " the ", " Word, ", " ÉTÉ. "]
    random_texts = ["".join(rnd.choices(letters, k=rnd.randrange(40))) for _ in range(5000)]
    ids, sizes = token_files.word_tokenizer(definition)()(random_texts)
    wanted = Tokenizer.from_str(definition).encode_batch(random_texts, add_special_tokens=False)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [w.ids for w in wanted]


def test_sentence_pieces_equal_the_library(spark):
    with open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb") as f:
        definition = f.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    rnd = random.Random(3)
    letters = [*"abXYZ   ▁▁,.'\n\t 019-éßİ中😀\u3000", "\u0301", "</s>", "<0x41>", " the ", "    ", "\x00"]
    given = [*ODD, " ", "▁", "a ", *("".join(rnd.choices(letters, k=rnd.randrange(40))) for _ in range(3000))]
    rows = (spark.createDataFrame(list(enumerate(given)), "i long, text string").withColumn("ids", sentence_pieces.encode(F.col("text"), definition, end_id=2))
            .withColumn("back", sentence_pieces.decode(F.col("ids"), definition)).collect())
    assert len(rows) == len(given)
    for r in rows:
        assert r.ids == model.encode(r.text or "") + [2] and r.back == model.decode(r.ids)
