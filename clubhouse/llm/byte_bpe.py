"""Byte-level BPE encoding and decoding in numpy.

A text is cut by the tokenizer's split pattern. The distinct pieces of a batch
are grouped by length into padded matrices of token ids, one row a piece. Each
round merges in every row the leftmost pair of lowest rank, looked up in a
hash table of pairs; rows without a pair to merge leave the matrix. The result
is that of the sequential algorithm, for thousands of pieces at a time.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from clubhouse.llm.pieces import PieceEncoder, flat, small_batches

#: How the texts of the 50k byte-level vocabularies are cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.int32(2**31 - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Merge ranks by pair of token ids: buckets chosen by a hash of the pair, a few slots each."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[a], ranks[b], rank) for token, rank in ranks.items() for cut in range(1, len(token))
                 if (a := token[:cut]) in ranks and (b := token[cut:]) in ranks]
        left, right, rank = np.array(pairs or [(0, 0, _NONE)], np.int64).T
        self.bits = max(int(len(left) * 2).bit_length(), 4)
        keys = left << 32 | right
        buckets = self._bucket(keys)
        order = np.argsort(buckets, kind="stable")
        ordered = buckets[order]
        slots = np.arange(len(order)) - np.searchsorted(ordered, ordered)
        self.keys = np.full((slots.max() + 1, 1 << self.bits), -1, np.int64)
        self.ranks = np.full(self.keys.shape, _NONE, np.int32)
        self.keys[slots, ordered], self.ranks[slots, ordered] = keys[order], rank[order]

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * _MIX >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, which is also the merged token's id; _NONE if there is none. Ids of -1 are padding."""
        keys = left.astype(np.int64) << 32 | right
        bucket = self._bucket(keys)
        found = np.full(keys.shape, _NONE, np.int32)
        for slot_keys, slot_ranks in zip(self.keys, self.ranks):
            found = np.where(slot_keys[bucket] == keys, slot_ranks[bucket], found)
        return np.where((left < 0) | (right < 0), _NONE, found)


def _without(matrix: np.ndarray, at: np.ndarray, fill: int) -> np.ndarray:
    """Each row without its element ``at``, closed up and filled at the end."""
    kept = np.arange(matrix.shape[1]) != at[:, None]
    return np.concatenate([matrix[kept].reshape(len(matrix), -1), np.full((len(matrix), 1), fill, matrix.dtype)], axis=1)


def merge_rows(tokens: np.ndarray, pair_ranks: PairTable) -> np.ndarray:
    """Merge every row (token ids, padded with -1) until no pair is left in it."""
    done = np.full_like(tokens, -1)
    rows = np.arange(len(tokens))
    ranks = pair_ranks(tokens[:, :-1], tokens[:, 1:])
    while len(rows):
        at = ranks.argmin(axis=1)
        lowest = ranks[np.arange(len(rows)), at]
        ended = lowest == _NONE
        if ended.any():
            done[rows[ended], :tokens.shape[1]] = tokens[ended]
            rows, tokens, ranks, at, lowest = (x[~ended] for x in (rows, tokens, ranks, at, lowest))
            if not len(rows):
                break
            longest = int((tokens >= 0).sum(axis=1).max())  # compaction: shorter rows, narrower matrix
            tokens, ranks = tokens[:, :longest], ranks[:, :longest - 1]
        each = np.arange(len(rows))
        tokens[each, at] = lowest
        tokens, ranks = _without(tokens, at + 1, -1), _without(ranks, at, _NONE)
        after = np.minimum(at + 1, tokens.shape[1] - 1)
        right = np.where(at + 1 < tokens.shape[1], tokens[each, after], -1)
        ranks[each, at] = pair_ranks(lowest, right)
        inner = at > 0
        ranks[each[inner], at[inner] - 1] = pair_ranks(tokens[each[inner], at[inner] - 1], lowest[inner])
    return done


class ByteBpe:
    """Encoder of distinct pieces for one rank file."""

    def __init__(self, ranks: dict[bytes, int], cells: int = 4_000_000):
        self.ranks, self.pair_ranks, self.cells = ranks, PairTable(ranks), cells
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        whole = np.fromiter((self.ranks.get(r, -1) for r in raw), np.int32, len(raw))
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        order = np.argsort(lengths, kind="stable")
        order = order[whole[order] < 0]
        sizes = np.ones(len(raw), np.int64)
        merged: list[tuple[np.ndarray, np.ndarray]] = [(np.flatnonzero(whole >= 0), whole[whole >= 0][:, None])]
        at = 0
        while at < len(order):  # one matrix for lengths within a factor of two, or for as many rows as fit
            end = int(np.searchsorted(lengths[order], lengths[order[at]] * 2))
            end = min(end, at + max(1, self.cells // int(lengths[order[end - 1]])))
            group = order[at:end]
            width = int(lengths[group[-1]])
            tokens = np.full((len(group), width), -1, np.int32)
            tokens[np.arange(width) < lengths[group][:, None]] = self.byte_ids[np.frombuffer(b"".join(raw[i] for i in group), np.uint8)]
            result = merge_rows(tokens, self.pair_ranks)
            sizes[group] = (result >= 0).sum(axis=1)
            merged.append((group, result))
            at = end
        starts = np.cumsum(sizes) - sizes
        ids = np.zeros(int(sizes.sum()), np.int32)
        for group, result in merged:
            used = result >= 0
            places = starts[group][:, None] + np.arange(result.shape[1])
            ids[places[used]] = result[used]
        return ids, sizes


def encode(text: Column, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (array of int) of a text column, as ordinary text without special
    tokens. Null and empty texts have no ids."""
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces_of = regex.compile(split_pattern).findall
        encoder = PieceEncoder(ByteBpe(ranks), limit=200_000)
        for texts in batches:
            parts = [encoder(*flat([pieces_of(t) for t in group])) for group in small_batches(texts)] or [(np.zeros(0, np.int32),) * 2]
            sizes = np.concatenate([p[1] for p in parts])
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                           pa.array(np.concatenate([p[0] for p in parts]), pa.int32()))

    return ids(text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that a column of token ids stands for. Null and empty lists give no
    bytes; an id outside the vocabulary is an error."""
    @F.arrow_udf("binary")
    def raw(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        vocabulary = pa.array(tokens, pa.binary())
        for lists in batches:
            pieces = pa.ListArray.from_arrays(lists.offsets, vocabulary.take(lists.values))
            yield pc.if_else(lists.is_valid(), pc.binary_join(pieces, b""), b"")

    return raw(ids)
