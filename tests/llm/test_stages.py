"""Stages of the corpus pipeline on small rows made up for the tests."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_one_row_of_each_group_of_near_copies_stays(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(300)) for name in "abcd")
    rows = [(1, a, "x"), (1, a, "x"), (2, a, "x"), (None, b, "x"), (None, c, "x"), (None, c, "x"), (None, d, "x"), (5, d, "x")]
    got = corpus_pipeline.one_of_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r.text[0], r.doc_id) for r in got) == [("a", 1), ("b", None), ("c", None), ("d", 5)]


def test_texts_stay_if_no_language_can_be_learned(spark):
    rows = [(1, "Some text", None), (2, "12 ... 34", None), (3, None, None), (4, "été", None)]
    got = corpus_pipeline.known_languages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(tuple(r) for r in got) == [rows[0], rows[3]]
