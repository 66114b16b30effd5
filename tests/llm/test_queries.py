"""The whole-table functions on a small folder of made-up documents."""

import os
import zlib
from hashlib import sha256

import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from clubhouse.llm import byte_bpe, queries

TOKENIZERS = os.environ["TOKENIZER_DIR"]
TEXTS = {1: "A shared line of text\nits own", 2: " a SHARED line of text\t\nmore, and more.", 3: None, 4: "", 5: "Ünïcode 🙂 text\n\nshort\nshort", 9: "the end"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en" if i % 2 else None) for i, t in TEXTS.items()], "doc_id long, text string, lang string").write.parquet(f"{path}/documents.parquet")
    return path


def sha(text):
    return sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_round_trips_have_the_libraries_digests(spark, folder):
    ranks = byte_bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    for query, encode, decode in ((queries.byte_bpe_round_trip, plain.encode_ordinary, plain.decode_bytes),
                                  (queries.sentence_piece_round_trip, lambda t: pieces.encode(t) + [2], pieces.decode)):
        rows = query(spark, folder).collect()
        assert {tuple(r) for r in rows} == {(i, len(ids := encode(t or "")), sha(" ".join(map(str, ids))), sha(decode(ids))) for i, t in TEXTS.items()}


def test_stored_tokens_have_places_and_checksums(spark, folder):
    tokenizer, start, wanted = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json"), 0, set()
    for i, text in sorted(TEXTS.items()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        wanted.add((i, start, len(ids), zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids))))
        start += len(ids)
    assert {tuple(r) for r in queries.stored_tokens(spark, folder).collect()} == wanted


def test_repeated_lines_are_counted(spark, folder):
    kept = TEXTS | {2: "more, and more.", 3: ""}
    assert {tuple(r) for r in queries.deduplicated_lines(spark, folder).collect()} == {
        (i, (t or "").count("\n") + 1, int(i == 2), sha(kept[i])) for i, t in TEXTS.items()}


def test_a_quarter_is_held_out_and_texts_without_letters_are_unknown(spark, folder):
    rows = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert {i: r.held_out for i, r in rows.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in TEXTS}
    assert {i: r.lang_pred for i, r in rows.items()} == {i: "en" if t else "und" for i, t in TEXTS.items()}
    assert all(0 <= r.score <= 1 for r in rows.values())
