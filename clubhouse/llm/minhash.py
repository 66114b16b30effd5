"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once. The upper bits of the hash choose a bin and
each bin keeps its smallest hash. A bin that gets no shingle borrows from the
first occupied bin in its own fixed random order (optimal densification,
Shrivastava, 2017), so short texts compare as fairly as long ones. Of each bin
only the low eight bits are stored, and the share of equal bins is corrected
for those that agree by chance.

Everything here is a column expression and runs inside the scan, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clubhouse.llm.rows import let

BINS = 128
#: Hashes have 63 bits; the upper seven name the bin and the others are its value.
_SHIFT = 56
#: The value that marks an empty bin.
_EMPTY = (1 << _SHIFT) - 1
#: Donors that an empty bin tries one by one before it ranks all occupied bins.
_TRIES = 4


def word_shingles(text: Column, words: int = 5) -> Column:
    """63-bit hashes of a text's word shingles. Words are lower-cased runs without
    ASCII white space; a text with fewer words is one shingle, one without
    words has none."""
    tokens = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashes(t: Column) -> Column:
        several = F.transform(F.sequence(F.lit(0), F.size(t) - words),
                              lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(t, i + k) for k in range(words)]), 1))
        return (F.when(F.size(t) >= words, several)
                .when(F.size(t) > 0, F.array(F.shiftrightunsigned(F.xxhash64(t), 1)))
                .otherwise(F.array().cast("array<long>")))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), hashes)


def _used(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_EMPTY)) != _EMPTY


def minhash(text: Column, words: int = 5) -> Column:
    """The fingerprint: one byte for each of 128 bins. Equal texts have equal
    fingerprints; null, empty and blank texts share one of their own, all zeros."""
    bins = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))
    # With one mark for each bin, sorting brings every bin's minimum, or else its mark, to the bin's front.
    marked = F.sort_array(F.concat(word_shingles(text, words), F.transform(bins, lambda b: F.shiftleft(b, _SHIFT) + F.lit(_EMPTY))))

    def fronts(values: Column) -> Column:
        return F.filter(values, lambda v, i: (i == 0) | (F.shiftright(v, _SHIFT) != F.shiftright(F.get(values, i - 1), _SHIFT)))

    def filled(least: Column) -> Column:
        def borrowed(i: Column, occupied: Column) -> Column:
            tries = [F.get(least, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(_TRIES)]
            ranked = F.array_min(F.transform(occupied, lambda v: F.struct(F.xxhash64(i, F.shiftright(v, _SHIFT)), v.alias("v"))))
            return F.coalesce(*[F.when(_used(t), t) for t in tries], ranked.getField("v"), F.lit(0))

        return let(F.filter(least, _used), lambda occupied: F.transform(
            least, lambda v, i: F.when(_used(v), v).otherwise(borrowed(i, occupied))))

    low = let(let(marked, fronts), lambda least: F.transform(
        filled(least), lambda v: F.lpad(F.hex(v.bitwiseAND(F.lit(255))), 2, "0")))
    return F.unhex(F.array_join(low, ""))


def likeness(left: Column, right: Column) -> Column:
    """The estimated share of common shingles (Jaccard similarity), from 0 to 1.
    Different bins agree in eight bits once in 256 times, which is taken off."""
    equal = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(left, i, 1) == F.substring(right, i, 1)))
    return F.greatest(F.lit(0.0), (equal / BINS - 1 / 256) / (1 - 1 / 256))
