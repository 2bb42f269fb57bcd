"""Removal of long word sequences that a corpus has already had, by seeds that are extended both ways.

Each window of `length` words has a seed, the short sequence in it with the least hash (winnowing), so equal windows
have equal seeds. Consecutive windows with one seed are a fragment. Fragments whose seed occurs once have no match and
go no further. Equal fragments are counted as one, which stands for its first place in the corpus. The different
fragments around one seed are then laid over each other at the seed and extended word by word to the left and to the
right; those that still agree stay in one class. A window whose words are all in one class with an earlier one repeats it.

Classes are made for all fragments at once, never for pairs of them. A seed with very many different fragments, such as
a phrase found everywhere, is extended to whole windows at once, which Spark then groups like any other keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.hash_filter import HashFilter
from orderstar.llm.words import Piece, pieces, sequence_hashes, span_hashes
from orderstar.sources.tables import stored

SEED_WORDS = 5
#: Fragments that one task extends at a time, on average.
BUCKET_FRAGMENTS = 20_000
#: Different fragments around one seed that are extended together.
SEED_FRAGMENTS = 20_000


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of every `span` consecutive values."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - span + width], values[span - width :]) if span > width else values


def piece_fragments(piece: Piece, length: int) -> dict[str, np.ndarray]:
    """Text, first window, number of windows, place of the seed, seed and content of each fragment.

    `start` counts words of the text, and `lead` those between the start and the seed.
    """
    hashes, words = piece.hashes(lower=False), piece.word_bounds()
    windows = len(hashes) - length + 1
    if windows < 1:
        return dict.fromkeys(("row", "start", "windows", "lead", "seed", "content"), np.zeros(0, dtype=np.int64))
    grams = sequence_hashes(hashes, SEED_WORDS)
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    seed = (_least(ranked, length - SEED_WORDS + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(piece.rows), np.diff(words))
    inside = row[:windows] == row[length - 1 :]
    new = (seed[1:] != seed[:-1]) | (inside[1:] != inside[:-1]) | (row[1:windows] != row[: windows - 1])
    first = np.flatnonzero(np.append(True, new))
    count = np.diff(np.append(first, windows))
    first, count = first[inside[first]], count[inside[first]]
    return {
        "row": row[first],
        "start": first - words[row[first]],
        "windows": count,
        "lead": seed[first] - first,
        "seed": grams[seed[first]].view(np.int64),
        "content": span_hashes(hashes | np.uint64(1), first, first + count + length - 1).view(np.int64),
    }


def _fragments(texts: DataFrame, length: int, seeds: HashFilter) -> DataFrame:
    """Fragments whose seed is in the filter: `id`, `key`, `start`, `windows`, `lead`, `seed`, `content`."""
    shared = texts.sparkSession.sparkContext.broadcast(seeds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                found = piece_fragments(piece, length)
                kept = np.flatnonzero(shared.value.holds(found["seed"].view(np.uint64)))
                rows = pa.array(piece.first + found.pop("row")[kept])
                kinds = {"start": np.int32, "windows": np.int16, "lead": np.int16}
                columns = [pa.array(v[kept].astype(kinds.get(k, np.int64))) for k, v in found.items()]
                yield pa.RecordBatch.from_arrays([batch["id"].take(rows), batch["key"].take(rows), *columns], ["id", "key", *found])

    return texts.mapInArrow(run, f"{_typed_id(texts)}, key long, start int, windows short, lead short, seed long, content long")


def _typed_id(df: DataFrame) -> str:
    return f"id {df.schema['id'].dataType.simpleString()}"


def _repeated_seeds(texts: DataFrame, length: int) -> HashFilter:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                seeds, count = np.unique(piece_fragments(piece, length)["seed"], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seeds), pa.array(count)], ["seed", "count"])

    counts = texts.select("text").mapInArrow(run, "seed long, count long").groupBy("seed").agg(F.sum("count").alias("count"))
    return HashFilter(stored(counts.where("count > 1").select("seed"), "repeated-seeds"))


def _with_words(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The fragments in `wanted` with the hashes of their words, read from the texts."""
    asked = wanted.groupBy("key").agg(F.collect_list(F.struct("start", "windows", "lead", "seed", "crowded")).alias("asked"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                hashes, words = piece.hashes(lower=False), piece.word_bounds()
                asked = batch["asked"].slice(piece.first, piece.rows)
                parts = asked.flatten()
                row = np.repeat(np.arange(piece.rows), pc.list_value_length(asked).to_numpy(zero_copy_only=False))
                fields = dict(zip((f.name for f in parts.type), parts.flatten()))
                first = words[row] + fields["start"].to_numpy()
                last = first + fields["windows"].to_numpy() + length - 1
                contents = pa.array([hashes[a:b].tobytes() for a, b in zip(first.tolist(), last.tolist())], pa.binary())
                of = pa.array(piece.first + row)
                yield pa.RecordBatch.from_arrays([batch["id"].take(of), batch["key"].take(of), *fields.values(), contents], ["id", "key", *fields, "words"])

    joined = texts.join(asked, "key").select("id", "key", "text", "asked")
    return joined.mapInArrow(run, f"{_typed_id(texts)}, key long, start int, windows short, lead short, seed long, crowded boolean, words binary")


def _classes(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Classes of rows that were in one class before and have the same next word."""
    return np.unique(before * (int(words.max()) + 1) + words, return_inverse=True)[1]


def extended(seeds: np.ndarray, lead: np.ndarray, windows: np.ndarray, words: list[np.ndarray], length: int) -> np.ndarray:
    """Which windows of some fragments repeat one of an earlier fragment: a matrix with a row for each fragment.

    Fragments come in the order of their places. Column i is the window that starts i words before the seed.
    """
    reach = length - SEED_WORDS  # words that a window can have on either side of the seed
    size = np.array([len(w) for w in words])
    row = np.repeat(np.arange(len(words)), size)
    column = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + (reach - lead)[row]
    laid = np.zeros((len(words), 2 * reach + SEED_WORDS), dtype=np.int64)  # zero where a fragment has no word
    laid[row, column] = np.unique(np.concatenate(words), return_inverse=True)[1] + 1

    start = np.unique(seeds, return_inverse=True)[1]
    for i in range(SEED_WORDS):
        start = _classes(start, laid[:, reach + i])
    right, left = [start], start
    for i in range(reach):
        right.append(_classes(right[-1], laid[:, reach + SEED_WORDS + i]))
    repeats = np.zeros((len(words), reach + 1), dtype=bool)
    for before in range(reach + 1):
        if before:
            left = _classes(left, laid[:, reach - before])
        own = np.flatnonzero((lead >= before) & (lead - before < windows))
        both = left[own] * len(words) + right[reach - before][own]
        later = np.ones(len(own), dtype=bool)
        later[np.unique(both, return_index=True)[1]] = False
        repeats[own, before] = later
    return repeats


_SPAN = "key long, first int, last int"


def _extend(fragments: DataFrame, length: int) -> DataFrame:
    """Runs of windows that repeat an earlier one: the `key` of the text, and its words from `first` up to `last`."""
    buckets = 1 + fragments.count() // BUCKET_FRAGMENTS

    def run(table: pa.Table) -> pa.Table:
        order = [(c, "ascending") for c in ("id", "key", "start", "seed")]
        table = table.take(pc.sort_indices(table, sort_keys=order, null_placement="at_start"))
        key, start, lead, windows, seeds = (table[c].to_numpy() for c in ("key", "start", "lead", "windows", "seed"))
        once = np.append(True, (key[1:] != key[:-1]) | (start[1:] != start[:-1]))  # rows of one id and text give the same fragments
        words = [np.frombuffer(w, dtype=np.uint64) for w, kept in zip(table["words"].to_pylist(), once) if kept]
        key, start, lead = key[once], start[once].astype(np.int64), lead[once].astype(np.int64)
        repeats = extended(seeds[once], lead, windows[once], words, length)
        edge = np.diff(np.pad(repeats, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, nearest = np.nonzero(edge == 1)
        farthest = np.nonzero(edge == -1)[1] - 1
        at = (start + lead)[row]
        return pa.table({"key": key[row], "first": (at - farthest).astype(np.int32), "last": (at - nearest + length).astype(np.int32)})

    return fragments.withColumn("bucket", F.pmod(F.xxhash64("seed"), F.lit(buckets))).groupBy("bucket").applyInArrow(run, _SPAN)


def _group_windows(fragments: DataFrame, length: int) -> DataFrame:
    """As `_extend`, by grouping all windows by their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch["windows"].to_numpy().astype(np.int64)
            words = np.concatenate([np.zeros(0, dtype=np.uint64), *(np.frombuffer(w, dtype=np.uint64) for w in batch["words"].to_pylist())])
            row = np.repeat(np.arange(len(size)), size)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            first = (np.cumsum(size + length - 1) - size - length + 1)[row] + offset
            found = [span_hashes(words | np.uint64(1), first, first + length).view(np.int64), sequence_hashes(words, length)[first].view(np.int64)]
            start = batch["start"].to_numpy()[row] + offset
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row)), batch["key"].take(pa.array(row)), pa.array(start.astype(np.int32)), *map(pa.array, found)],
                ["id", "key", "start", "window", "check"],
            )

    windows = stored(fragments.mapInArrow(run, f"{_typed_id(fragments)}, key long, start int, window long, check long"), "windows")
    place = F.struct("id", "key", "start")
    first = windows.groupBy("window", "check").agg(F.min(place).alias("earliest"))
    later = windows.join(first, ["window", "check"]).where(~place.eqNullSafe(F.col("earliest")))
    return later.select("key", F.col("start").alias("first"), (F.col("start") + length).alias("last"))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """`key` and `spans` (array of `first`, `last`, in words) of the texts with windows that start earlier elsewhere."""
    met = stored(_fragments(texts, length, _repeated_seeds(texts, length)), "fragments")
    place = F.struct("id", "key", "start", "windows", "lead")
    distinct = stored(met.groupBy("seed", "content").agg(F.count("*").alias("copies"), F.min(place).alias("earliest")), "distinct-fragments")
    copied = met.join(distinct.where("copies > 1"), ["seed", "content"]).where(~place.eqNullSafe(F.col("earliest")))
    copied = copied.select("key", F.col("start").alias("first"), (F.col("start") + F.col("windows") + length - 1).alias("last"))

    several = distinct.groupBy("seed").agg(F.count("*").alias("variants")).where("variants > 1")
    wanted = distinct.join(several.withColumn("crowded", F.col("variants") > SEED_FRAGMENTS), "seed").select("seed", "crowded", "earliest.*")
    contents = stored(_with_words(texts, wanted, length), "fragment-words")
    found = _extend(contents.where("not crowded"), length).union(_group_windows(contents.where("crowded"), length))
    return copied.union(found).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word covered by `length` consecutive words that start earlier elsewhere in the corpus.

    Earlier means in a document with a smaller id, or further up in the same one, so each sequence stays where it first
    occurs. Documents are compared as they came in. Returns `id`, `n_words`, `removed` (disjoint spans `first`, `last`
    in words, in order) and `kept`, the other words joined by single spaces. A null text has no words. A null id comes
    before all others. Of rows that share an id the order is fixed but arbitrary; rows that share id and text count as
    one document and keep the same words. Other columns play no part.
    """
    if length <= SEED_WORDS:
        raise ValueError(f"length must be over {SEED_WORDS}")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    keyed = docs.withColumn("key", F.xxhash64("id", "text"))
    marked = keyed.join(repeated_spans(keyed, length), "key", "left").select("id", "text", "spans")
    span = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                words = piece.word_bounds()
                spans = batch["spans"].slice(piece.first, piece.rows)
                row = np.repeat(np.arange(piece.rows), pc.list_value_length(spans).fill_null(0).to_numpy())
                first, last = (x.to_numpy() for x in spans.flatten().flatten())
                depth = np.zeros(len(piece.starts) + 1, dtype=np.int64)
                np.add.at(depth, words[row] + first, 1)
                np.add.at(depth, words[row] + last, -1)
                gone = np.cumsum(depth)[:-1] > 0
                text, starts, ends = piece.joined(np.flatnonzero(~gone))
                text, left = text.tobytes(), np.append(0, np.cumsum(~gone))[words]
                kept = [text[starts[a] : ends[b - 1]] if b > a else b"" for a, b in zip(left[:-1], left[1:])]
                removed = []
                for a, b in zip(words[:-1], words[1:]):
                    edge = np.flatnonzero(np.diff(np.pad(gone[a:b], 1).astype(np.int8))).tolist()
                    removed.append([{"first": x, "last": y} for x, y in zip(edge[::2], edge[1::2])])
                own = batch["id"].slice(piece.first, piece.rows)
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array(np.diff(words)), pa.array(removed, span), pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "removed", "kept"]
                )

    return marked.mapInArrow(run, f"{_typed_id(docs)}, n_words long, removed array<struct<first:int,last:int>>, kept string")
