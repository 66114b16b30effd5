"""Nearby codewords of the binary Golay code, used as hash keys.

The perfect [23, 12] code has a codeword within three bits of every 23-bit
word. A word's *near* codewords are all those within four bits: one if its own
codeword is within two bits, else six. Two words that differ in two bits or
fewer always have a near codeword in common, the one next to the word halfway
between them.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code.
GENERATOR = 0b110001110101


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders by the generator: 0 for codewords, else a name of the error."""
    left = words.astype(np.int64)
    for bit in range(22, 10, -1):
        left = np.where(left >> bit & 1, left ^ (GENERATOR << (bit - 11)), left)
    return left


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of each value of the upper 12 bits, and for each syndrome its
    errors of four bits or fewer, lightest first, filled up with the lightest."""
    upper = _syndromes(np.arange(1 << 12) << 11)
    errors = [sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)]
    by_syndrome: list[list[int]] = [[] for _ in range(1 << 11)]
    for error, syndrome in zip(errors, _syndromes(np.array(errors))):
        found = by_syndrome[syndrome]
        if not found or found[0].bit_count() == 3:
            found.append(error)
    return upper, np.array([found + found[:1] * (6 - len(found)) for found in by_syndrome])


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (0 to 4095) of the codewords near each 23-bit word, in six columns.
    The first is the closest codeword; a later column that equals the first
    holds nothing new."""
    upper, errors = _tables()
    return (words[:, None] ^ errors[(words & 0x7FF) ^ upper[words >> 11]]) >> 11
