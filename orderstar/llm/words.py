"""Words of many texts at once, as numpy arrays of byte positions and 64-bit hashes.

A word is a run of bytes other than space and the control characters tab to carriage return. Those separators
are single bytes in UTF-8, so words can be found in the bytes of an Arrow string column without decoding it.
Hashes are polynomial over a table of random byte values, mixed at the end; two texts have equal word hashes if
and (but for odds of about 2**-64 a pair) only if their words are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; longer single texts make a piece of their own.
PIECE_BYTES = 1 << 21

_RANDOM = np.random.default_rng(20240229)
BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table so far is kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, PIECE_BYTES + 1)
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each span; equal contents give equal hashes wherever they stand."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(_BASE, len(codes)), dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(codes) + 1)[starts])


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for every n consecutive word hashes."""
    windows = max(0, len(hashes) - n + 1)
    total = np.zeros(windows, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + hashes[i : i + windows]
    return mix(total)


@dataclass
class Piece:
    """Some consecutive texts of a column: their bytes, and where each text and each word starts and ends."""

    first: int  # row of the first text
    data: np.ndarray  # uint8
    bounds: np.ndarray  # text i is data[bounds[i]:bounds[i + 1]]
    starts: np.ndarray  # of words
    ends: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def word_bounds(self) -> np.ndarray:
        """Text i has the words word_bounds[i] to word_bounds[i + 1]."""
        return np.searchsorted(self.starts, self.bounds)

    def hashes(self, lower: bool = True) -> np.ndarray:
        return span_hashes((LOWER_CODES if lower else BYTE_CODES)[self.data], self.starts, self.ends)

    def joined(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of some words with one space after each, and where each word starts and ends in them."""
        length = self.ends[words] - self.starts[words] + 1
        ends = np.cumsum(length)
        source = np.repeat(self.starts[words] - ends + length, length) + np.arange(length.sum())
        text = self.data[np.minimum(source, len(self.data) - 1)]
        text[ends - 1] = 0x20
        return text, ends - length, ends - 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 bounds of its texts; a null is an empty text."""
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split(data: np.ndarray, bounds: np.ndarray, first: int = 0, separators: np.ndarray = IS_SPACE) -> Piece:
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = separators[data]
    edge = space[1:] != space[:-1]
    edge[bounds] |= ~(space[bounds] | space[bounds + 1])  # two texts that touch
    at = np.flatnonzero(edge)
    joined = ~(space[at] | space[at + 1])  # ends one word and starts the next
    at = np.repeat(at, joined + 1) if joined.any() else at
    return Piece(first, data, bounds, at[::2], at[1::2])


def pieces(texts: pa.Array, separators: np.ndarray = IS_SPACE, most: int = PIECE_BYTES) -> Iterator[Piece]:
    """The column's texts in order, cut between texts into pieces of about `most` bytes."""
    data, bounds = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1)
        yield split(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], first, separators)
        first = last


def lean_pieces(texts: pa.Array) -> Iterator[Piece]:
    """As `pieces`, in smaller parts, and at the end Arrow's unused memory goes back to the system.

    For jobs that run several such steps one after the other in the same workers.
    """
    yield from pieces(texts, most=PIECE_BYTES // 4)
    pa.default_memory_pool().release_unused()


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, for work that makes Python objects of texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
