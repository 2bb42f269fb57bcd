"""Interpolated modified Kneser-Ney model of word pairs, counted in Spark and scored from memory-mapped arrays.

Tasks count the pairs of their texts and send them, packed, to buckets by hash. Each bucket adds up its pairs and
saves them as a sorted array of hashes with counts in the shared folder. What a word needs besides, its frequency, the
pairs it starts and the different words before it, is added up in one row per word and saved the same way. Workers map
these files and look words and pairs up by binary search, so the model may be larger than their memory.

Pairs rather than longer sequences: most longer sequences in a corpus occur once, and storing them would take several
times the space of the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.storage import array_folder, map_array, save_array
from orderstar.llm.words import Piece, mix, pieces
from orderstar.sources.tables import stored

#: Bytes of text for each bucket of pairs.
BUCKET_TEXT = 8_000_000
#: Pairs that a task holds before it passes them on.
HELD_PAIRS = 2_000_000
#: About so many of them go into one batch.
SENT_PAIRS = 200_000

START, END = np.uint64(1), np.uint64(2)  # stand for the start and the end of a text among the word hashes
_SUMS = ["frequency", "types", "total", "n1", "n2", "n3", "n4", "more"]
_VALUES = np.dtype([("frequency", "i8"), ("total", "i8"), ("backoff", "f4"), ("base", "f4")])


def tokens(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words and its end: their hashes, the hash before each, and the texts' bounds among them."""
    bounds = piece.word_bounds() + np.arange(piece.rows + 1)
    word = np.full(bounds[-1], END)
    is_word = np.ones(len(word), dtype=bool)
    is_word[bounds[1:] - 1] = False
    word[is_word] = piece.hashes()
    before = np.append(START, word[:-1])[: len(word)]
    before[bounds[:-1]] = START
    return word, before, bounds


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _sum_pairs(before: np.ndarray, word: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs in order of their keys: keys, words before, words, counts."""
    keys = pair_keys(before, word)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    total = np.add.reduceat(count[order], first) if len(first) else count
    return keys[first], before[order[first]], word[order[first]], total


def _discounts(n: list[int]) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and more, from the numbers of n-grams with counts 1 to 4."""
    if not all(n):
        return np.array([0, 0.5, 1, 1.5])
    y = n[0] / (n[0] + 2 * n[1])
    d = np.array([0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))])
    return np.clip(d, [0, 0.05, 0.1, 0.15], [0, 1, 2, 3])


@dataclass(frozen=True)
class Model:
    folder: str
    bits: int  # files are by so many leading bits of the hash
    train_tokens: int
    distinct: int
    pair_discounts: tuple[float, ...]
    unseen: float  # probability of a word that the model doesn't know, after any words


def _bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), dtype=np.int64)


def _packed(held: list[tuple[np.ndarray, ...]], bits: int) -> Iterator[pa.RecordBatch]:
    """Pairs with their counts, a row for each bucket; empties `held`. Few buckets go into a batch, so that no second copy of all pairs is in memory."""
    parts = [np.concatenate(x) for x in zip(*held)]
    held.clear()
    keys, before, word, count = _sum_pairs(*parts)
    del parts
    edges = np.searchsorted(_bucket(keys, bits), np.arange((1 << bits) + 1))
    del keys
    found = np.flatnonzero(np.diff(edges))
    ends = np.searchsorted(edges[found + 1], np.arange(SENT_PAIRS, edges[-1] + SENT_PAIRS, SENT_PAIRS))
    for some in np.split(found, np.unique(ends)):
        rows = []
        for b in some:
            own = np.arange(edges[b], edges[b + 1])
            own = own[np.argsort(before[own], kind="stable")]  # repeated values side by side take little space
            rows.append((int(b), before[own].tobytes(), word[own].tobytes(), count[own].astype(np.uint32).tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))], ["bucket", "before", "word", "count"])


def _count(texts: DataFrame, folder: str, bits: int) -> DataFrame:
    """Save the pairs' counts; return what each bucket knows of each word (`word` and the columns of _SUMS)."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for piece in pieces(batch["text"]):
                word, before, _ = tokens(piece)
                held.append(_sum_pairs(before, word, np.ones(len(word), dtype=np.int64))[1:])
                size += len(held[-1][0])
                if size > HELD_PAIRS:
                    yield from _packed(held, bits)
                    size = 0
        if size:
            yield from _packed(held, bits)

    def add_up(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(b"".join(table[c].to_pylist()), dtype=t) for c, t in (("before", np.uint64), ("word", np.uint64), ("count", np.uint32))]
        keys, before, word, count = _sum_pairs(parts[0], parts[1], parts[2].astype(np.int64))
        levels, code = np.unique(count, return_inverse=True)
        bucket = key[0].as_py()
        for name, array in (("keys", keys), ("levels", levels), ("codes", code.astype(np.min_scalar_type(len(levels))))):
            save_array(f"{folder}/pairs-{bucket}-{name}.npy", array)
        names, at = np.unique(np.concatenate([word, before]), return_inverse=True)
        of_word, of_before = at[: len(word)], at[len(word) :]
        add = lambda of, weight=None: np.bincount(of, weight, minlength=len(names)).astype(np.int64)
        sums = [add(of_word, count), add(of_word), add(of_before, count), *(add(of_before[count == k]) for k in (1, 2, 3, 4)), add(of_before[count > 4])]
        return pa.table({"word": names.view(np.int64), **dict(zip(_SUMS, sums))})

    emitted = texts.mapInArrow(emit, "bucket int, before binary, word binary, count binary")
    return emitted.groupBy("bucket").applyInArrow(add_up, "word long, " + ", ".join(f"{c} long" for c in _SUMS))


def train(docs: DataFrame, text_column: str = "text") -> Model:
    """Learn from all texts; a null text is an empty one. Every text ends with a token of its own."""
    texts = docs.select(F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(16, int(size // BUCKET_TEXT).bit_length())
    files = array_folder(docs.sparkSession, "language-model")
    words = stored(_count(texts, files, bits).groupBy("word").agg(*(F.sum(c).alias(c) for c in _SUMS)), "model-words")
    of_types = [F.count(F.when(F.col("types") == k, 1)) for k in (1, 2, 3, 4)]
    found = words.agg(*(F.sum(c) for c in ("frequency", "types", "n1", "n2", "n3", "n4")), F.count(F.when(F.col("types") > 0, 1)), *of_types).first()
    frequency, types, *pairs, distinct = (x or 0 for x in found[:7])
    by_types = list(found[7:])
    discounts, lower = _discounts(pairs), _discounts(by_types)
    freed = lower[1] * by_types[0] + lower[2] * by_types[1] + lower[3] * (distinct - by_types[0] - by_types[1])
    unseen = freed / types / (distinct + 1) if types else 1.0

    def save(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        columns = {c: table[c].to_numpy() for c in ["word", *_SUMS]}
        hashes = columns["word"].view(np.uint64)
        order = np.argsort(hashes)
        values = np.zeros(len(hashes), dtype=_VALUES)
        values["frequency"], values["total"] = columns["frequency"], columns["total"]
        followed = discounts[1] * columns["n1"] + discounts[2] * columns["n2"] + discounts[3] * (columns["n3"] + columns["n4"] + columns["more"])
        values["backoff"] = np.where(columns["total"] > 0, followed / np.maximum(columns["total"], 1), 1)
        seen = columns["types"]
        values["base"] = np.maximum(seen - lower[np.minimum(seen, 3)], 0) / max(types, 1) + unseen
        bucket = key[0].as_py()
        save_array(f"{files}/words-{bucket}-keys.npy", hashes[order])
        save_array(f"{files}/words-{bucket}-values.npy", values[order])
        return pa.table({"bucket": pa.array([bucket], pa.int64())})

    bucket = F.shiftrightunsigned("word", 64 - bits) if bits else F.lit(0).cast("long")
    words.groupBy(bucket.alias("bucket")).applyInArrow(save, "bucket long").agg(F.count("*")).first()
    return Model(files, bits, frequency, distinct, tuple(discounts.tolist()), unseen)


@lru_cache(maxsize=100_000)
def _mapped(path: str) -> np.ndarray | None:
    try:
        return map_array(path)
    except FileNotFoundError:  # no hash fell into this bucket
        return None


def _find(model: Model, kind: str, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Of sorted hashes, those that a file of the model has: its bucket, positions in `hashes` and in the file."""
    buckets = _bucket(hashes, model.bits)
    for bucket in np.unique(buckets).tolist():
        keys = _mapped(f"{model.folder}/{kind}-{bucket}-keys.npy")
        if keys is not None and len(keys):
            low, high = np.searchsorted(buckets, [bucket, bucket + 1])
            at = np.minimum(np.searchsorted(keys, hashes[low:high]), len(keys) - 1)
            hit = np.flatnonzero(keys[at] == hashes[low:high])
            yield bucket, low + hit, at[hit]


def probabilities(model: Model, word: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each word after the one before it, and the word's frequency in training."""
    names, at = np.unique(np.concatenate([word, before]), return_inverse=True)
    known = np.zeros(len(names), dtype=_VALUES)
    known["backoff"], known["base"] = 1, model.unseen
    for bucket, own, place in _find(model, "words", names):
        known[own] = _mapped(f"{model.folder}/words-{bucket}-values.npy")[place]
    of_word, of_before = known[at[: len(word)]], known[at[len(word) :]]
    keys, at = np.unique(pair_keys(before, word), return_inverse=True)
    count = np.zeros(len(keys), dtype=np.int64)
    for bucket, own, place in _find(model, "pairs", keys):
        levels, codes = (_mapped(f"{model.folder}/pairs-{bucket}-{x}.npy") for x in ("levels", "codes"))
        count[own] = levels[codes[place]]
    count = count[at]
    direct = (count - np.array(model.pair_discounts)[np.minimum(count, 3)]) / np.maximum(of_before["total"], 1)
    return direct + of_before["backoff"].astype(np.float64) * of_word["base"], of_word["frequency"]


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` of every text.

    `score` is the log10 probability of the text's words and its end; `base_score` that of the words' frequencies alone,
    with 0.1 added to each. A null text is empty, so it has only its end. Rows that repeat an id are scored each for
    itself; other columns play no part.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    names = ["id", "n_tokens", "n_known", "base_score", "score", "perplexity"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                word, before, bounds = tokens(piece)
                p, frequency = probabilities(model, word, before)
                base = np.log10((frequency + 0.1) / (model.train_tokens + 0.1 * (model.distinct + 1)))
                per_text = [np.add.reduceat(x, bounds[:-1]) for x in ((frequency > 0).astype(np.int64), base, np.log10(p))]
                n = np.diff(bounds)
                columns = [n, *per_text, 10 ** (-per_text[2] / n)]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(piece.first, piece.rows), *map(pa.array, columns)], names)

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double, perplexity double")
