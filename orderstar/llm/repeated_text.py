"""Removal of long byte strings that occur more than once in a corpus.

Repeats are found by merging Burrows-Wheeler transforms (see `bwt`). One transform of a whole corpus would not fit
anywhere, so text is first cut into fragments such that equal strings meet. Each window of `length` bytes belongs to
its anchor, the short sequence in it with the least hash. Equal windows have equal anchors, so only fragments around
equal anchors need to be compared, and a text whose anchors occur once has no repeats.

Equal fragments are one fragment with a count. The different fragments around one anchor are merged in buckets of
bounded size. An anchor that has too many of them, such as a short phrase found everywhere, is compared by the hashes
of its single windows instead, which Spark counts like any other values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm import bwt
from orderstar.llm.words import BYTE_CODES, in_slices, powers, span_hashes, text_bytes
from orderstar.sources.tables import stored

_ANCHOR_BYTES = 32
#: Bytes of fragments in one merge, on average, and in one of its shards.
BUCKET_BYTES = 60_000
SHARD_BYTES = 15_000
#: Fragments around one anchor that are merged together; beyond it single windows are counted.
MERGED_FRAGMENTS = 5_000
_PIECE_BYTES = 1 << 19


def _fragments(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, anchor hash and content hash of each fragment of some texts."""
    empty = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return empty, empty, empty, empty, empty
    k = _ANCHOR_BYTES
    n = len(data) - k + 1
    base = 0x9E3779B97F4A7C15
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(base, len(data)), dtype=np.uint64, out=sums[1:])
    grams = (sums[k:] - sums[:-k]) * powers(pow(base, -1, 1 << 64), n)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    width, span = 1, length - k + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)

    inside = np.ones(len(anchor), dtype=bool)  # windows within one text
    cut = np.zeros(len(anchor), dtype=bool)
    for shift in bounds[1:-1]:
        inside[max(0, shift - length + 1) : shift] = False
    cut[bounds[1:-1][bounds[1:-1] < len(cut)]] = True
    new = np.append(True, anchor[1:] != anchor[:-1]) | np.append(True, inside[1:] != inside[:-1]) | cut
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(anchor)))
    first, count = first[inside[first]], count[inside[first]]
    row = np.searchsorted(bounds, first, side="right") - 1
    content = span_hashes(BYTE_CODES[data], first, first + count + length - 1)
    return row, first - bounds[row], count, grams[anchor[first]].view(np.int64), content.view(np.int64)


def _cut(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, bounds = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _PIECE_BYTES, side="right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last
    pa.default_memory_pool().release_unused()


def _find_fragments(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in _cut(batch["text"]):
                row, *rest = _fragments(data, bounds, length)
                yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(first + row)), *map(pa.array, rest)], ["key", "start", "windows", "anchor", "fragment"])

    return texts.mapInArrow(run, "key long, start long, windows long, anchor long, fragment long")


def _with_text(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Content of the fragments in `wanted` (`key`, `start`, `windows`, `anchor`, `fragment`), each taken from one text."""
    asked = wanted.groupBy("key").agg(F.collect_list(F.struct("start", "windows", "anchor", "fragment")).alias("asked"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, parts in zip(batch["text"].to_pylist(), batch["asked"].to_pylist()):
                data = text.encode()
                rows += [(p["anchor"], p["fragment"], data[p["start"] : p["start"] + p["windows"] + length - 1]) for p in parts]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))], ["anchor", "fragment", "content"])

    return texts.join(asked, "key").select("text", "asked").mapInArrow(run, "anchor long, fragment long, content binary")


def _merge(contents: DataFrame, length: int) -> DataFrame:
    """Runs of windows that also start elsewhere in a fragment around the same anchor: `fragment`, `first`, `last`."""
    size = contents.agg(F.sum(F.length("content"))).first()[0] or 0

    def run(table: pa.Table) -> pa.Table:
        names, strings = table["fragment"].to_pylist(), table["content"].to_pylist()
        total = sum(map(len, strings))
        shards, owners, at = [], [], 0
        most = min(SHARD_BYTES, total // 2 + 1)
        while at < len(strings):
            end, held = at, 0
            while end < len(strings) and held < most:
                held += len(strings[end])
                end += 1
            shards.append(bwt.transform(strings[at:end]))
            owners.append((at, np.cumsum([0, *(len(s) + 1 for s in strings[at:end])])))
            at = end
        found, firsts, lasts = [], [], []
        for (at, bounds), places in zip(owners, bwt.repeated_places(shards, length)):
            which = np.searchsorted(bounds, places, side="right") - 1
            new = np.flatnonzero((np.diff(places, prepend=-2) != 1) | (np.diff(which, prepend=-1) != 0))
            found.append(at + which[new])
            firsts.append((places - bounds[which])[new])
            lasts.append((places - bounds[which])[np.append(new[1:], len(places)) - 1] if len(new) else new)
        fragment = np.array(names, dtype=np.int64)[np.concatenate(found)]
        return pa.table({"fragment": fragment, "first": np.concatenate(firsts), "last": np.concatenate(lasts)})

    bucket = F.pmod(F.xxhash64("anchor"), F.lit(1 + size // BUCKET_BYTES))
    return contents.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(run, "fragment long, first long, last long")


def _count_windows(contents: DataFrame, length: int) -> DataFrame:
    """As `_merge`, from the hashes of all windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fragment, content in zip(batch["fragment"].to_pylist(), batch["content"].to_pylist()):
                starts = np.arange(len(content) - length + 1)
                hashes = span_hashes(BYTE_CODES[np.frombuffer(content, dtype=np.uint8)], starts, starts + length)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), fragment)), pa.array(starts), pa.array(hashes.view(np.int64))], ["fragment", "start", "window"])

    windows = stored(contents.mapInArrow(run, "fragment long, start long, window long"), "windows")
    repeated = stored(windows.groupBy("window").count().where("count > 1").select("window"), "repeated-windows")
    return windows.join(repeated, "window").select("fragment", F.col("start").alias("first"), F.col("start").alias("last"))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """`key` and `spans` (array of `start`, `end` in bytes) of each text that has repeated strings.

    `texts` has the columns `key` (a long) and `text`; rows may share a key only if they share the text. Spans may
    touch and overlap.
    """
    fragments = stored(_find_fragments(texts, length), "fragments")
    anchors = fragments.groupBy("anchor").count().where("count > 1").select("anchor")
    met = stored(fragments.join(anchors, "anchor"), "met-fragments")
    distinct = stored(met.groupBy("anchor", "fragment").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "windows")).alias("one")), "distinct-fragments")
    # where every fragment has a copy, all windows are known to be repeated
    unsure = distinct.groupBy("anchor").agg(F.count("*").alias("variants"), F.min("copies").alias("least")).where("variants > 1 and least = 1")
    wanted = distinct.join(unsure.select("anchor", "variants"), "anchor").select("anchor", "fragment", "variants", "one.*")
    contents = stored(_with_text(texts, wanted, length).join(unsure.select("anchor", "variants"), "anchor"), "fragment-contents")
    several = F.col("variants") > MERGED_FRAGMENTS
    found = _merge(contents.where(~several), length).union(_count_windows(contents.where(several), length))
    copied = distinct.where("copies > 1").select("fragment", F.lit(0).cast("long").alias("first"), (F.col("one.windows") - 1).alias("last"))
    runs = stored(copied.union(found), "repeated-windows")
    spans = met.join(runs, "fragment").select("key", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end"))
    return spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _marked(docs: DataFrame, length: int, id_column: str, text_column: str) -> DataFrame:
    """The documents with a column `__spans` of repeated spans, null where there are none."""
    if length % bwt.STEP or length < 2 * _ANCHOR_BYTES:
        raise ValueError(f"length must be a multiple of {bwt.STEP}, at least {2 * _ANCHOR_BYTES}")
    keyed = docs.withColumn("__key", F.xxhash64(id_column, text_column))
    spans = repeated_spans(keyed.select(F.col("__key").alias("key"), F.col(text_column).alias("text")), length)
    return keyed.join(spans.select(F.col("key").alias("__key"), F.col("spans").alias("__spans")), "__key", "left").drop("__key")


def _remaining(data: bytes, spans: list[dict[str, int]] | None) -> tuple[list[dict[str, int]], bytes]:
    """The spans joined where they touch, and the bytes outside of them."""
    runs: list[dict[str, int]] = []
    for a, b in sorted((s["start"], s["end"]) for s in spans or ()):
        if runs and a <= runs[-1]["end"]:
            runs[-1]["end"] = max(b, runs[-1]["end"])
        else:
            runs.append({"start": a, "end": b})
    edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(data)]
    return runs, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find every byte covered by a `length`-byte string (a multiple of 40) that also starts elsewhere in the corpus.

    Strings are compared as the texts came in, within and across documents, and never reach over the end of one. All
    occurrences count, the first too. Returns `id`, `n_bytes`, `removed` (array of disjoint spans `start`, `end` in
    bytes, in order) and `kept` (the remaining bytes joined; a cut can fall inside a character). A null text is
    empty. Rows that repeat a text of `length` bytes lose all of it, whatever their ids. Other columns play no part.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in in_slices(batches):
            data = [(text or "").encode() for text in batch["text"].to_pylist()]
            found = [_remaining(x, spans) for x, spans in zip(data, batch["__spans"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(map(len, data), pa.int64()), pa.array([x[0] for x in found], span), pa.array([x[1] for x in found], pa.binary())],
                ["id", "n_bytes", "removed", "kept"],
            )

    kinds = f"id {docs.schema['id'].dataType.simpleString()}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return _marked(docs, length, "id", "text").mapInArrow(run, kinds)


def without_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns as before, without the bytes that `repeats` finds; halves of characters go too."""
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [
                _remaining(text.encode(), spans)[1].decode(errors="ignore") if spans else text
                for text, spans in zip(batch[text_column].to_pylist(), batch["__spans"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == text_column else batch[c] for c in columns], columns)

    return _marked(docs, length, id_column, text_column).mapInArrow(run, docs.schema)
