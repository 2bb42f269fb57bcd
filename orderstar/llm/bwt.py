"""Burrows-Wheeler transforms of string collections, and their merging by interleave refinement.

The alphabet is that of STEP bytes at a time, ordered by hash; any order of an alphabet serves. A shard is a collection
of strings. Its transform lists, for every rotation of every string in sorted order, the symbol before it. A symbol that
reaches over the end of its string is like no other, so nothing matches across ends.

To merge shards, their sorted rotations are interleaved: one round of refinement moves every rotation to where the
rotation that is a symbol longer belongs, a stable counting sort by that symbol, so that after r rounds the merged
rotations are in order of their first r symbols. Where neighbours first differ gives the blocks of rotations with a
common prefix. No suffix is compared or sorted again. Shards and merges of less than 65,536 bytes are fastest, for
their ranks fit into 16 bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from orderstar.llm.words import BYTE_CODES, span_hashes

#: Bytes of a symbol.
STEP = 40
_WHOLE = np.uint64(1 << 63)  # set in all symbols but those that reach over an end


@dataclass
class Shard:
    """Transform of some strings: the symbol before each sorted rotation, and where it starts in their text, joined by end marks of a byte."""

    before: np.ndarray
    places: np.ndarray


def _ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and the rank of each value in the narrowest type."""
    distinct, ranks = np.unique(values, return_inverse=True)
    return distinct, ranks.astype(np.uint16 if len(distinct) <= 1 << 16 else np.uint32)


def _order(ranks: np.ndarray) -> np.ndarray:
    """Stable order by rank: a counting sort for each 16 bits."""
    order = np.argsort(ranks.astype(np.uint16), kind="stable")
    if ranks.dtype == np.uint32:
        order = order[np.argsort((ranks >> np.uint32(16)).astype(np.uint16)[order], kind="stable")]
    return order


def transform(strings: list[bytes]) -> Shard:
    """Sort the rotations of some strings by doubling the number of symbols they are ranked by."""
    text = np.frombuffer(b"\0".join([*strings, b""]), dtype=np.uint8)  # an end mark after each string
    sizes = np.array([len(s) + 1 for s in strings], dtype=np.int64)
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    size = np.repeat(sizes, sizes)
    place = np.arange(len(text))
    whole = np.flatnonzero(place - first + STEP < size)
    symbols = place.astype(np.uint64)
    symbols[whole] = span_hashes(BYTE_CODES[text], whole, whole + STEP) | _WHOLE

    distinct, rank = _ranks(symbols)
    known, groups = STEP, len(distinct)
    order = _order(rank)
    while groups < len(text):
        after = rank[first + (place - first + known) % size]
        order = _order(after)
        order = order[_order(rank[order])]
        high, low = rank[order], after[order]
        new = np.append(0, np.cumsum((high[1:] != high[:-1]) | (low[1:] != low[:-1])))
        groups = int(new[-1]) + 1
        rank = np.empty(len(text), dtype=np.uint16 if groups <= 1 << 16 else np.uint32)
        rank[order] = new
        known *= 2
    return Shard(symbols[first + (place - first - STEP) % size][order], order)


def repeated_places(shards: list[Shard], length: int) -> list[np.ndarray]:
    """For each shard, the places where a string of `length` bytes starts that also starts elsewhere, in order.

    Merges the transforms of all shards at once. `length` is a multiple of STEP.
    """
    distinct, symbols = _ranks(np.concatenate([s.before for s in shards]))
    ends = distinct < _WHOLE
    source = np.repeat(np.arange(len(shards), dtype=np.uint8 if len(shards) < 256 else np.uint16), [len(s.before) for s in shards])
    block = np.zeros(len(symbols), dtype=np.int32)
    for _ in range(length // STEP):
        before = np.empty_like(symbols)
        before[np.argsort(source, kind="stable")] = symbols
        moved = _order(before)
        source, block, before = source[moved], block[moved], before[moved]
        new = ends[before[1:]] | (before[1:] != before[:-1]) | (block[1:] != block[:-1])
        block = np.append(0, np.cumsum(new, dtype=np.int32))
    alone = np.append(True, block[1:] != block[:-1]) & np.append(block[1:] != block[:-1], True)
    repeated = ~alone[np.argsort(source, kind="stable")]
    stops = np.cumsum([len(s.places) for s in shards])
    return [np.sort(s.places[repeated[stop - len(s.places) : stop]]) for s, stop in zip(shards, stops)]
