"""Benchmark passages in documents, found by greedy string tiling.

Documents and benchmark items are sequences of words (lower case, punctuation ignored). Running Karp-Rabin hashes of
short word sequences seed the matches that a document and an item share. The longest match is marked first, then the
longest of what is left, never overlapping in either text. An item is in a document if the tiles cover enough of its
words, in whatever order its parts stand there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.words import IS_SPACE, Piece, pieces, sequence_hashes

#: Words of a seed, the shortest match that counts.
MIN_MATCH = 5
#: Share of an item's words that tiles must cover.
MIN_COVERAGE = 0.8
#: Words of benchmark text that tasks hold at once; larger benchmarks are taken in blocks.
BLOCK_WORDS = 4_000_000

_SEPARATES = IS_SPACE.copy()
_SEPARATES[[b for b in range(128) if not chr(b).isalnum()]] = True

Tile = tuple[int, int, int]


def _longest_matches(item: np.ndarray, doc: np.ndarray, by_hash: np.ndarray, seed: int) -> np.ndarray:
    """Matches that can't be extended, as rows of item positions, document positions and words.

    `item` and `doc` are the hashes of their seeds, `by_hash` sorts `doc`. One seed of the item at a time meets its
    places in the document, and only places where a match starts or ends are kept: texts that repeat a word without
    end share as many seeds as the product of their lengths, but few such places.
    """
    low, high = (np.searchsorted(doc, item, side, sorter=by_hash) for side in ("left", "right"))

    @cache
    def edges(low: int, high: int, beside: int, step: int) -> np.ndarray:
        """Places of a seed in the document where the next seed in direction `step` isn't `beside`."""
        at = by_hash[low:high]
        return at[(at + step < 0) | (at + step >= len(doc)) | (doc[(at + step) % len(doc)] != beside)]

    starts, ends = [], []
    for a in np.flatnonzero(low < high).tolist():
        span = int(low[a]), int(high[a])
        first = edges(*span, item[a - 1], -1) if a else by_hash[slice(*span)]
        last = edges(*span, item[a + 1], 1) if a + 1 < len(item) else by_hash[slice(*span)]
        starts.append(np.stack([np.full(len(first), a), first]))
        ends.append(np.stack([np.full(len(last), a), last]))
    if not starts:
        return np.zeros((3, 0), dtype=np.int64)
    start, end = (x[:, np.lexsort((x[0], x[1] - x[0]))] for x in (np.concatenate(starts, axis=1), np.concatenate(ends, axis=1)))
    return np.vstack([start, end[0] - start[0] + seed])


def _without(matches: np.ndarray, text: int, start: int, size: int) -> np.ndarray:
    """What is left of the matches on either side of `size` words that a tile takes in one of the two texts."""
    before = np.clip(start - matches[text], 0, matches[2])
    after = np.clip(start + size - matches[text], 0, matches[2])
    return np.concatenate([np.vstack([matches[:2], before]), np.vstack([matches[:2] + after, matches[2] - after])], axis=1)


def tiles(item: np.ndarray, doc: np.ndarray, by_hash: np.ndarray, seed: int) -> list[Tile]:
    """Greedy tiling of one item and one document from the hashes of their seeds of `seed` words.

    Returns (position in the item, position in the document, words) of each tile, longest first; of equally long
    matches the first in the item, then in the document, is taken.
    """
    matches = _longest_matches(item, doc, by_hash, seed)
    found = []
    while matches.shape[1]:
        longest = matches[:, matches[2] == matches[2].max()]
        longest = longest[:, longest[0] == longest[0].min()]
        a, b, n = longest[:, np.argmin(longest[1])].tolist()
        found.append((a, b, n))
        for text, start in enumerate((a, b)):
            matches = _without(matches, text, start, n)
            matches = matches[:, matches[2] >= seed]
    return found


def _seeds(piece: Piece, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every sequence of `seed` words within a text, and the bounds of each text's hashes."""
    words = piece.word_bounds()
    row = np.repeat(np.arange(piece.rows), np.diff(words))
    hashes = sequence_hashes(piece.hashes(), seed)
    return hashes[row[: len(hashes)] == row[len(row) - len(hashes) :]], np.append(0, np.cumsum(np.maximum(np.diff(words) - seed + 1, 0)))


class _Items:
    """The seeds of all benchmark items, one item after the other, and their order by hash."""

    def __init__(self, items: pa.Table, seed: int):
        seeds, sizes = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)]
        for chunk in items.to_batches():
            for piece in pieces(chunk["text"], _SEPARATES):
                hashes, bounds = _seeds(piece, seed)
                seeds.append(hashes)
                sizes.append(np.diff(bounds))
        self.ids, self.id_type = items["id"].to_pylist(), items["id"].type
        self.seeds = np.concatenate(seeds)
        self.bounds = np.cumsum(np.concatenate(sizes))
        self.by_hash = np.argsort(self.seeds)
        self.hashes = self.seeds[self.by_hash]

    def coverable(self, hashes: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Items with any of the seeds, and how many of their words these seeds cover; no tiling covers more."""
        hashes = np.unique(hashes)
        low = np.searchsorted(self.hashes, hashes)
        times = np.searchsorted(self.hashes, hashes, side="right") - low
        at = np.sort(self.by_hash[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())])
        item = np.searchsorted(self.bounds, at, side="right") - 1
        new = np.flatnonzero(np.diff(item, prepend=-1))
        covers = np.minimum(np.diff(at, append=0), seed)
        covers[np.append(new[1:], len(at)) - 1] = seed
        return item[new], np.add.reduceat(covers, new)


def _matches(piece: Piece, items: _Items, seed: int, min_coverage: float) -> Iterator[tuple[int, object, int, int, list[Tile]]]:
    """Text, item id, words covered, words of the item and tiles of each pair that meets the coverage."""
    hashes, bounds = _seeds(piece, seed)
    low = np.searchsorted(items.hashes, hashes)
    known = np.flatnonzero(items.hashes[np.minimum(low, len(items.hashes) - 1)] == hashes)
    row = np.searchsorted(bounds, known, side="right") - 1
    new = np.flatnonzero(np.diff(row, prepend=-1))
    for r, hits in zip(row[new].tolist(), np.split(known, new[1:])):
        item, coverable = items.coverable(hashes[hits], seed)
        size = items.bounds[item + 1] - items.bounds[item] + seed - 1
        enough = coverable >= min_coverage * size
        if enough.any():
            doc = hashes[bounds[r] : bounds[r + 1]]
            by_hash = np.argsort(doc, kind="stable")
            for k, words in zip(item[enough].tolist(), size[enough].tolist()):
                found = tiles(items.seeds[items.bounds[k] : items.bounds[k + 1]], doc, by_hash, seed)
                covered = sum(n for _, _, n in found)
                if covered >= min_coverage * words:
                    yield r, items.ids[k], covered, words, found


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: `id`, `item`, `covered_words`, `item_words`, and `tiles` (array of `item_at`, `doc_at`, `words`, counted
    in words from 0). Null and empty texts match nothing, nor do items of fewer than `min_match` words, which can't be
    told from chance. Repeated documents and items each give rows of their own; other columns play no part.

    The benchmark goes to all tasks in blocks of bounded size, chosen by hash, and each block is held against every
    document.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    items = benchmark.select(F.col(item_column).alias("id"), F.col(item_text_column).cast("string").alias("text")).where("text is not null")
    id_type, item_type = (x.schema["id"].dataType.simpleString() for x in (docs, items))
    schema = f"id {id_type}, item {item_type}, covered_words int, item_words int, tiles array<struct<item_at:int,doc_at:int,words:int>>"
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // (6 * BLOCK_WORDS)

    def held_against(block: int) -> DataFrame:
        chosen = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(_Items(chosen.toArrow(), min_match))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch["text"], _SEPARATES) if len(index.value.seeds) else ():
                    rows = list(_matches(piece, index.value, min_match, min_coverage))
                    if rows:
                        at, item, covered, size, found = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch["id"].take(pa.array([piece.first + a for a in at])),
                                pa.array(item, index.value.id_type),
                                pa.array(covered, pa.int32()),
                                pa.array(size, pa.int32()),
                                pa.array(
                                    [[dict(zip(("item_at", "doc_at", "words"), t)) for t in x] for x in found],
                                    pa.list_(pa.struct([(n, pa.int32()) for n in ("item_at", "doc_at", "words")])),
                                ),
                            ],
                            ["id", "item", "covered_words", "item_words", "tiles"],
                        )

        return docs.mapInArrow(run, schema)

    result = held_against(0)
    for block in range(1, blocks):
        result = result.union(held_against(block))
    return result
