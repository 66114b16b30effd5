"""SentencePiece encoding and decoding by a table of distinct marked words.

The model writes a space as the marker "▁" and puts one in front of the text. If
none of its pieces has a marker after another character, no piece reaches from
one marked word into the next. Each distinct marked word is then segmented once,
and the texts' ids are joined back from this table by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from clubhouse.llm.pieces import PieceTable, flat, small_batches

MARK = "▁"


def check_model(definition: bytes) -> None:
    """Refuse a model whose texts can't be segmented word by word: one with pieces that
    go on after a marker, or one that changes texts before it segments them."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto.FromString(definition)
    rules = model.normalizer_spec
    if rules.remove_extra_whitespaces or rules.precompiled_charsmap or not (rules.add_dummy_prefix and rules.escape_whitespaces):
        raise ValueError("the model normalises texts")
    if model.trainer_spec.treat_whitespace_as_suffix or any(MARK in p.piece.lstrip(MARK) for p in model.pieces):
        raise ValueError("the model has pieces that cross a whitespace marker")


@cache
def _processor(definition: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=definition)


def _words(definition: bytes) -> PieceTable:
    """The ids of marked words, given without their first marker."""
    model = _processor(definition)
    mark = [model.piece_to_id(MARK)]

    def words(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The library adds the first marker itself, but not to an empty text.
        found = [ids if word else mark for word, ids in zip(new, model.encode(new, num_threads=1))]
        ids, sizes = flat(found, pa.int32())
        return ids.to_numpy(), sizes

    return PieceTable(words)


def encode(text: Column, definition: bytes, end_id: int | None = None) -> Column:
    """Token ids (array of int) of a text column under a model, given as the bytes of
    its file, with ``end_id`` after each text if there is one. Null and empty texts
    have no other ids."""
    check_model(definition)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, marked_words = _words(definition), re.compile(f"{MARK}({MARK}*[^{MARK}]*)").findall
        for texts in batches:
            found, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
            for group in small_batches(texts, chars=2_000_000):
                own, counts = encoder(*flat([marked_words(MARK + t.replace(" ", MARK)) if t else [] for t in group]))
                if end_id is not None:
                    own, counts = np.insert(own, np.cumsum(counts), end_id), counts + 1
                found.append(own)
                sizes.append(counts)
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), pa.int32()), pa.array(np.concatenate(found)))

    return ids(text)


def decode(ids: Column, definition: bytes) -> Column:
    """The text that a column of token ids stands for. Null and empty lists give an empty
    text, as do control ids; an id outside the vocabulary is an error."""
    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _processor(definition)
        for lists in batches:
            yield pa.array([model.decode(one.values.to_pylist()) if one.is_valid and len(one) else "" for one in lists], pa.string())

    return text(ids)
