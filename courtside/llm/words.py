"""Vectorised splitting and hashing of text that arrives in Arrow batches.

Words are runs of anything but ASCII white space, compared with A-Z lower-cased. Every position
is found and hashed with numpy on the raw UTF-8 bytes, so no Python string is made per word.
Work goes through a batch in pieces of half a megabyte; a longer document is one piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of them."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 8 * PIECE_BYTES:
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


@dataclass
class Texts:
    """The bytes of some documents, one after the other, and where their words lie."""

    data: np.ndarray
    offsets: np.ndarray  # first byte of each document, and the end
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray
    first: np.ndarray  # first word of each document, and the number of words

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self)), self.counts())

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte and end of every line, and the first line of each document; an empty text is one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]))
        ends = np.sort(np.concatenate([breaks, self.offsets[1:]]))
        return starts, ends, np.searchsorted(breaks, self.offsets) + np.arange(len(self) + 1)

    def characters(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Code points in byte ranges."""
        total = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=total[1:])
        return total[ends] - total[starts]

    def per_document(self, words: np.ndarray) -> np.ndarray:
        """Sum a value for each word by document."""
        total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
        return np.diff(total[self.first])

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of byte ranges, by default of the words."""
        starts, ends = (self.starts, self.ends) if starts is None else (starts, ends)
        power, inverse = _power_tables(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[self.data] * power[: len(self.data)], out=total[1:])
        own = (total[ends] - total[starts]) * inverse[starts]
        return mix(own + (ends - starts).astype(np.uint64))


def split(column: pa.Array, lower: bool = True) -> Texts:
    """Find the words of every text; null is an empty text. ``lower``: compare A-Z as a-z."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(data, dtype=np.uint8)[low:high] if high > low else np.zeros(0, dtype=np.uint8)
    offsets, data = offsets - low, _LOWER[raw] if lower else raw
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(opens)
    return Texts(data, offsets, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def pieces(column: pa.Array, lower: bool = True) -> Iterator[tuple[int, int, Texts]]:
    """A column in slices of about PIECE_BYTES of text: first row, end, and the words."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    group, begin = np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES, 0
    for end in [*(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]:
        if end > begin:
            yield begin, end, split(column.slice(begin, end - begin), lower)
        begin = end


def windows(words: Texts, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n-word window inside a document, and the first word of each."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    last = len(hashes) - n + 1
    own = hashes[:last].copy()
    for k in range(1, n):
        own = mix(own * np.uint64(0xD6E8FEB86659FD93) + hashes[k : last + k])
    owner = words.owners()
    at = np.flatnonzero(owner[:last] == owner[n - 1 :])
    return own[at], at
