"""Packing of tokenised documents into training sequences of fixed capacity.

Pieces longer than a third of the capacity fit at most twice into a sequence; they are matched greedily, the longest
with the longest partner that fits. Shorter pieces then go, longest first, where they leave the smallest gap.

Which piece goes where depends on lengths alone, so the packing is worked out for a count of pieces by length, of
which there are no more than the capacity, and many sequences are filled alike at once. Spark ranks the pieces of
each length and reads their places from that plan.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.tokens import load_encoder
from orderstar.sources.tables import stored

#: Pieces of one length that a task ranks at once, on average.
RANKED_TOGETHER = 50_000


@dataclass
class PackingPlan:
    """Places for pieces, by length. Each run puts `per` pieces of a length side by side into each of `bins` sequences."""

    capacity: int
    left: dict[int, int]
    sequences: int = 0
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)  # length, first rank, per, first sequence, offset
    _next: dict[int, int] = field(default_factory=dict)
    _gaps: dict[int, list[tuple[int, int]]] = field(default_factory=dict)  # gap: ranges of sequences (first, number)
    _sizes: list[int] = field(default_factory=list)  # gaps in order

    def __post_init__(self) -> None:
        for length in sorted(self.left, reverse=True):
            if 3 * length > self.capacity:
                self._match(length)
        for length in sorted((x for x, n in self.left.items() if n), reverse=True):
            self._fill(length)

    def _open(self, bins: int) -> int:
        self.sequences += bins
        return self.sequences - bins

    def _put(self, length: int, per: int, bins: int, first: int, offset: int) -> None:
        rank = self._next.get(length, 0)
        self.runs.append((length, rank, per, first, offset))
        self._next[length] = rank + per * bins
        self.left[length] -= per * bins

    def _leave(self, gap: int, first: int, bins: int) -> None:
        if gap and bins:
            if gap not in self._gaps:
                insort(self._sizes, gap)
            self._gaps.setdefault(gap, []).append((first, bins))

    def _match(self, length: int) -> None:
        while n := self.left[length]:
            fits = [x for x, m in self.left.items() if 3 * x > self.capacity and x + length <= self.capacity and m > (x == length)]
            partner = max(fits, default=0)
            bins = n if not partner else n // 2 if partner == length else min(n, self.left[partner])
            first = self._open(bins)
            self._put(length, 1, bins, first, 0)
            if partner:
                self._put(partner, 1, bins, first, length)
            self._leave(self.capacity - length - partner, first, bins)

    def _fill(self, length: int) -> None:
        while n := self.left[length]:
            at = bisect_left(self._sizes, length)
            if at == len(self._sizes):
                self._leave(self.capacity, self._open(max(1, n // (self.capacity // length))), max(1, n // (self.capacity // length)))
                continue
            gap = self._sizes[at]
            first, bins = self._gaps[gap].pop()
            if not self._gaps[gap]:
                del self._gaps[gap], self._sizes[at]
            per = min(n, gap // length)
            used = min(bins, n // per)
            self._put(length, per, used, first, self.capacity - gap)
            self._leave(gap - per * length, first, used)
            self._leave(gap, first + used, bins - used)

    def table(self) -> np.ndarray:
        """The runs sorted by length and first rank."""
        return np.array(sorted(self.runs), dtype=np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token pieces of at most `capacity` ids: `id`, `piece`, `start`, `length`, `ids` (packed little-endian, 32 bits each).

    A document is its text's ids and one id 0. A longer one is cut so that all pieces but the first are full. A null
    text is empty, so it has the one id.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows, cut = [], []
                for row, text in enumerate(batch["text"].slice(at, 256).to_pylist()):
                    ids = np.append(encode(text or ""), 0).astype("<u4")
                    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                    for k, end in enumerate(ends):
                        start = max(0, end - capacity)
                        rows.append(at + row)
                        cut.append((k, start, end - start, ids[start:end].tobytes()))
                parts = [pa.array(x, t) for x, t in zip(zip(*cut), (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
                if rows:
                    yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows)), *parts], ["id", "piece", "start", "length", "ids"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with the columns `id`, `piece`, `start` and `length` (1 to `capacity`).

    Every row gets a place of its own, also rows that are equal in all columns. Places in a sequence leave no gap
    from offset 0 on. No rows give no sequences. Pieces of one length, however many, are ranked in buckets.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    buckets = 1 + sum(counts.values()) // RANKED_TOGETHER
    runs = PackingPlan(capacity, counts).table()
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "piece", "start"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy("length", "bucket").agg(F.count("*").alias("n")).select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    own = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("id", "piece", "start")) - 1
    ranked = bucketed.withColumn("own", own).join(offsets, ["length", "bucket"]).withColumn("rank", F.col("own") + F.col("before")).drop("bucket", "own", "before")
    columns = [c for c in ranked.columns if c != "rank"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = int(runs[:, 1].max(initial=0)) + 1
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            lengths = np.searchsorted(runs[:, 0], length, side="right")
            at = np.zeros(len(rank), dtype=np.int64)
            for n in np.unique(length):
                mine = length == n
                low, high = np.searchsorted(runs[:, 0], n), lengths[mine][0]
                at[mine] = low + np.searchsorted(runs[low:high, 1], rank[mine], side="right") - 1
            _, first_rank, per, first, offset = runs[at].T
            sequence, place = np.divmod(rank - first_rank, per)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(first + sequence), pa.array(offset + place * length)], [*columns, "sequence_id", "offset"])

    kinds = ", ".join(f"`{c}` {ranked.schema[c].dataType.simpleString()}" for c in columns)
    return ranked.mapInArrow(run, f"{kinds}, sequence_id long, offset long")


def packed_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack all documents: `id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id`, `offset`.

    Only places are shuffled; the ids themselves come from `token_pieces`, of which `ids_crc32` is the checksum. Other
    columns of `docs` play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.array([zlib.crc32(x) for x in batch["ids"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), sums], [*names, "ids_crc32"])

    names = ["id", "piece", "start", "length"]
    cut = token_pieces(docs, tokenizer_file, capacity, id_column, text_column)
    kinds = ", ".join(f"{c} {cut.schema[c].dataType.simpleString()}" for c in names)
    return pack(stored(cut.mapInArrow(run, f"{kinds}, ids_crc32 long"), "pieces"), capacity)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
