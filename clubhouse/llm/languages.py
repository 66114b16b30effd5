"""The languages of a text, as a mixture with estimated proportions.

Letter trigrams are hashed into a fixed number of buckets and counted, for each
language in training and for each text in prediction. A text is taken as drawn
from a mixture of the learned languages; expectation-maximisation estimates
their shares. Languages leave the mixture, smallest share first, as long as the
likelihood, penalised for every language in it, does not get worse.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
UNKNOWN = "und"
_ROUNDS = 12
_CHUNK = 1_000_000  # characters counted at once


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(text: str) -> np.ndarray:
    """Counts of the hashed trigrams around each letter; other characters count as spaces."""
    counts = np.zeros(BUCKETS, np.int64)
    text = f" {text.lower()} "
    for at in range(0, len(text) - 2, _CHUNK):  # pieces share two characters, so that every letter has its neighbours
        chars = np.frombuffer(text[at:at + _CHUNK + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[chars]
        chars = np.where(letter, chars, np.uint32(32))
        mixed = chars[:-2] * np.uint32(0x9E3779B1) + chars[1:-1] * np.uint32(0x85EBCA77) + chars[2:] * np.uint32(0xC2B2AE3D)
        mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x27D4EB2F)
        counts += np.bincount(mixed[letter[1:-1]] >> np.uint32(20), minlength=BUCKETS)
    return counts


def _shares(counts: np.ndarray, chances: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages by expectation-maximisation, and the log likelihood of each text."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    total = counts.sum(axis=1, keepdims=True)
    for _ in range(_ROUNDS):
        share = share * ((counts / (share @ chances)) @ chances.T) / total
    return share, (counts * np.log(share @ chances)).sum(axis=1)


def mixtures(counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The language shares of each text (a row of counts with at least one trigram)."""
    allowed = np.ones((len(counts), len(chances)), np.float32)
    share, fit = _shares(counts, chances, allowed)
    # Each letter is in three trigrams, so a third of them counts as independent.
    penalty = 1.5 * np.log(np.maximum(counts.sum(axis=1) / 3, 2))
    open_rows = np.arange(len(counts))
    while len(open_rows := open_rows[allowed[open_rows].sum(axis=1) > 1]):
        fewer = allowed[open_rows].copy()
        least = np.where(fewer > 0, share[open_rows], np.inf).argmin(axis=1)
        fewer[np.arange(len(fewer)), least] = 0
        new_share, new_fit = _shares(counts[open_rows], chances, fewer)
        better = new_fit + penalty[open_rows] >= fit[open_rows]
        open_rows = open_rows[better]
        allowed[open_rows], share[open_rows], fit[open_rows] = fewer[better], new_share[better], new_fit[better]
    return share


@dataclass(frozen=True)
class LanguageModel:
    """Trigram chances of each language, from ``fit``."""

    names: list[str]
    chances: np.ndarray

    def predict(self, text: Column) -> Column:
        """A struct for each text: ``lang``, the language with the largest share; its
        ``score``, that share; and ``mixture``, all languages in the text with
        their shares, largest first. Texts that are null or have no letter are
        ``und`` with score 0, as is every text if no language was learned."""
        names, chances = self.names, self.chances
        none = {"lang": UNKNOWN, "score": 0.0, "mixture": []}

        def result(share: np.ndarray) -> dict:
            order = [i for i in np.argsort(-share, kind="stable") if share[i] > 0]
            found = [{"lang": names[i], "share": float(min(share[i], 1))} for i in order]
            return {"lang": found[0]["lang"], "score": found[0]["share"], "mixture": found}

        @F.arrow_udf("lang string, score double, mixture array<struct<lang string, share double>>")
        def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            kind = pa.struct([("lang", pa.string()), ("score", pa.float64()),
                              ("mixture", pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))])
            for texts in batches:
                out = [none] * len(texts)
                for at in range(0, len(texts) if names else 0, 256):
                    counts = np.array([trigrams(t.as_py() or "") for t in texts[at:at + 256]], np.float32)
                    known = np.flatnonzero(counts.any(axis=1))
                    if len(known):
                        for row, share in zip(known, mixtures(counts[known], chances)):
                            out[at + row] = result(share)
                yield pa.array(out, kind)

        return of.asNondeterministic()(text)  # else a filter on the result would compute it a second time


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows with a language. The counts are added up by Spark; the
    driver gets one number for each language and bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[lang] += trigrams(text.as_py())
        for lang, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * BUCKETS), pa.array(np.arange(BUCKETS)), pa.array(counts)],
                                             ["lang", "bucket", "n"])

    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    rows = labelled.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect()
    names = sorted({r["lang"] for r in rows})
    counts = np.full((len(names), BUCKETS), 0.5)
    for r in rows:
        counts[names.index(r["lang"]), r["bucket"]] += r["n"]
    return LanguageModel(names, (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32) if names else counts)
