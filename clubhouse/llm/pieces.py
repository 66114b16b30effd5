"""Token ids of texts that are cut into short, often repeated pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces it has met.

    ``encode`` gets pieces it has not seen as a list and returns all their ids
    in a row with the number of ids of each. After ``limit`` pieces the memory
    starts anew, which bounds it for any corpus."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self.row: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        ids, sizes = self.encode(pieces)
        self.row.update(zip(pieces, range(len(self.row), len(self.row) + len(pieces))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def __call__(self, pieces: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts in a row, and the number of ids of each text. The
        texts are given as all their pieces in a row and the number of pieces of each."""
        if len(self.row) > self.limit:
            self._forget()
        found = pieces.dictionary_encode()
        distinct = found.dictionary.to_pylist()
        if new := [p for p in distinct if p not in self.row]:
            self._learn(new)
        rows = np.fromiter(map(self.row.__getitem__, distinct), np.int64, len(distinct))[found.indices.to_numpy()]
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[rows] - (ends - sizes), sizes)
        before = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return self.ids[places], np.diff(before)


class PieceTable:
    """As ``PieceEncoder``, for texts in large groups: all pieces of a group are looked up
    at once by Arrow's hash functions, which takes less memory. Once the table takes
    ``limit`` bytes it starts anew."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 32_000_000):
        self.encode, self.limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _rows(self, pieces: pa.Array) -> np.ndarray:
        """The place of each of some distinct pieces in the table, new ones added."""
        rows = pc.index_in(pieces, value_set=self.known)
        new = pieces.filter(rows.is_null())
        rows = rows.fill_null(-1).to_numpy().copy()
        if len(new):
            rows[rows < 0] = len(self.known) + np.arange(len(new))
            ids, sizes = self.encode(new.to_pylist())
            self.known = pa.concat_arrays([self.known, new])
            self.starts = np.concatenate([self.starts, (len(self.ids) + np.cumsum(sizes) - sizes).astype(np.int32)])
            self.sizes = np.concatenate([self.sizes, sizes.astype(np.int32)])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        return rows

    def __call__(self, pieces: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts in a row, and the number of ids of each text. The
        texts are given as all their pieces in a row and the number of pieces of each."""
        if self.known.nbytes + self.ids.nbytes + 2 * self.sizes.nbytes > self.limit:
            self._forget()
        found = pieces.dictionary_encode()
        rows = self._rows(found.dictionary)[found.indices.to_numpy()]
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes, dtype=np.int64)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[rows] - (ends - sizes), sizes)
        before = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return self.ids[places], np.diff(before)


def flat(lists: list[list], kind: pa.DataType = pa.string()) -> tuple[pa.Array, np.ndarray]:
    """All elements of some lists in a row, as the encoders take pieces, and the
    length of each list."""
    return pa.array(list(chain.from_iterable(lists)), kind), np.fromiter(map(len, lists), np.int64, len(lists))


def small_batches(texts: pa.Array, chars: int = 2_000_000) -> Iterator[list[str]]:
    """The texts of a column in lists of about ``chars`` characters, null as empty."""
    group, held = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        held += len(group[-1])
        if held >= chars:
            yield group
            group, held = [], 0
    if group:
        yield group
