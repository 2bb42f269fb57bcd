"""Phrases whose words occur together far more often than apart, for each language.

Words and phrases that occur often enough are found level by level. Hashes of all words are counted, then those of longer
phrases whose parts were frequent. Different phrases with one hash can only count too much, so no frequent phrase is lost.
One more pass over the texts takes the longest such phrase that starts at each word. These are dealt to tries of bounded
size, where the states of all of them advance together, one word at a time: a state's phrase occurs as often as the
phrases that pass it. So the texts are read as many times as phrases have words, and once more, however many phrases
there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.double_array import DoubleArray
from orderstar.llm.hash_filter import HashFilter
from orderstar.llm.words import IS_SPACE, LOWER, Piece, mix, pieces
from orderstar.sources.tables import stored

#: Phrases of one trie; more of them make more tries. A trie of this size has some 12 MB.
TRIE_PHRASES = 200_000

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SEPARATORS = IS_SPACE | _BREAKS
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _runs(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """The text of each word, and a number that words share if no break lies between them."""
    row = np.repeat(np.arange(piece.rows), np.diff(piece.word_bounds()))
    return row, np.cumsum(_BREAKS[piece.data])[piece.starts] + row


def _phrase_hashes(piece: Piece, langs: np.ndarray, filters: list[HashFilter], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, first words and hashes of the phrases of 1 to `longest` words whose shorter parts pass their filters."""
    row, run = _runs(piece)
    words = piece.hashes()
    hashes = mix(words + langs[row] * _FACTOR)
    usable = np.ones(len(words), dtype=bool)
    for length in range(1, longest + 1):
        if length > 1:
            n = max(0, len(words) - length + 1)
            usable = usable[:n] & usable[1 : n + 1] & (run[:n] == run[length - 1 :])
            hashes = mix(hashes[:n] * _FACTOR + words[length - 1 :])
        first = np.flatnonzero(usable)
        yield length, first, hashes[first]
        if length < longest:
            usable[first] = filters[length - 1].holds(hashes[first])


def _frequent(texts: DataFrame, length: int, least: int, shorter: list[HashFilter]) -> HashFilter:
    """Hashes of phrases with `length` words that may occur `least` times."""
    shared = texts.sparkSession.sparkContext.broadcast(shorter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["code"].to_numpy().view(np.uint64)
            for piece in pieces(batch["text"], _SEPARATORS):
                *_, (_, _, hashes) = _phrase_hashes(piece, codes[piece.first : piece.first + piece.rows], shared.value, length)
                found, count = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count.astype(np.int32))], ["hash", "count"])

    counts = texts.select("code", "text").mapInArrow(run, "hash long, count int").groupBy("hash").agg(F.sum("count").alias("count"))
    return HashFilter(stored(counts.where(F.col("count") >= least).select("hash"), "frequent-phrases"))


def _texts_of(piece: Piece, first: np.ndarray, length: int) -> pa.Array:
    """The phrases of `length` words that start at the words `first`."""
    text, starts, ends = piece.joined((first[:, None] + np.arange(length)).ravel())
    kept = np.ones(len(text), dtype=bool)
    kept[ends[length - 1 :: length]] = False
    offsets = np.append(starts[::length] - np.arange(len(first)), kept.sum()).astype(np.int32)
    return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(LOWER[text[kept]]))


def _longest_phrases(texts: DataFrame, filters: list[HashFilter]) -> DataFrame:
    """The longest phrase that passes the filters from each word on: `lang`, `phrase` and `count`.

    The phrase is empty where the word itself does not pass, so the counts of a language add up to its words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["code"].to_numpy().view(np.uint64)
            for piece in pieces(batch["text"], _SEPARATORS):
                langs = codes[piece.first : piece.first + piece.rows]
                row, _ = _runs(piece)
                hashes, lengths = langs[row], np.zeros(len(row), dtype=np.int64)
                for length, first, found in _phrase_hashes(piece, langs, shared.value, len(filters)):
                    passed = shared.value[length - 1].holds(found)
                    hashes[first[passed]], lengths[first[passed]] = found[passed], length
                _, first, count = np.unique(hashes, return_index=True, return_counts=True)
                for length in np.unique(lengths[first]).tolist():
                    these = lengths[first] == length
                    phrases = _texts_of(piece, first[these], length) if length else pa.array([""] * these.sum())
                    names = batch["lang"].take(pa.array(piece.first + row[first[these]]))
                    yield pa.RecordBatch.from_arrays([names, phrases, pa.array(count[these])], ["lang", "phrase", "count"])

    return texts.mapInArrow(run, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _sequences(piece: Piece, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language and words of each phrase as one ragged list of hashes."""
    words = piece.word_bounds()
    return np.insert(piece.hashes(), words[:-1], langs), words + np.arange(len(words))


def trie_counts(phrases: pa.Table) -> pa.Table:
    """How often each phrase occurs that some of the different `phrases` start with, by their own counts."""
    piece = next(pieces(phrases["phrase"].combine_chunks(), _SEPARATORS, most=1 << 62))
    symbols, bounds = _sequences(piece, phrases["code"].to_numpy().view(np.uint64))
    trie, words, count = DoubleArray(symbols, bounds), piece.word_bounds()[:-1], phrases["count"].to_numpy()
    codes, length, row = trie.codes(symbols), np.diff(bounds), np.arange(len(count))
    states, found = trie.step(np.zeros(len(row), dtype=np.int64), codes[bounds[:-1]]), []
    for depth in range(1, int(length.max())):
        longer = length[row] > depth
        row = row[longer]
        states = trie.step(states[longer], codes[bounds[row] + depth])
        _, first, own = np.unique(states, return_index=True, return_inverse=True)
        total = np.zeros(len(first), dtype=np.int64)
        np.add.at(total, own, count[row])
        first = row[first]
        found.append(pa.table({"lang": phrases["lang"].take(pa.array(first)), "phrase": _texts_of(piece, words[first], depth), "count": total}))
    return pa.concat_tables(found)


def _count(longest_phrases: DataFrame) -> DataFrame:
    """Exact `count` of each `lang` and `phrase` that the longest phrases start with."""
    phrases = longest_phrases.where("phrase != ''").select("lang", "phrase", "count", F.xxhash64("lang").alias("code"))
    tries = 1 + phrases.count() // TRIE_PHRASES
    # Dealt by their first two words, so that a frequent word does not make one trie large; its own counts are added up.
    dealt = phrases.groupBy(F.pmod(F.xxhash64("lang", F.substring_index("phrase", " ", 2)), F.lit(tries)))
    return dealt.applyInArrow(trie_counts, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _parts(phrase: Column, least: int, most: int) -> Column:
    """All runs of `least` to `most` words in a phrase, fewer than it has itself."""
    words = F.split(phrase, " ")
    return F.flatten(
        F.transform(
            F.sequence(F.lit(least), F.lit(most)),
            lambda n: F.when(
                n < F.size(words), F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))
            ).otherwise(F.array().cast("array<string>")),
        )
    )


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    longest: int = 3,
    least_count: int = 10,
    covered_percent: int = 50,
    most: int = 2000,
) -> DataFrame:
    """The phrases of 2 to `longest` words with the strongest bonds, at most `most` for each language.

    Texts are lower-cased (A to Z) and split at punctuation and line breaks, which no phrase spans. A phrase needs
    `least_count` occurrences. Each way to cut it in two gives a score, a million times a * a / (l * r), rounded down,
    from the counts of the phrase and its parts; the lowest counts, of equal ones that with the shortest first part.
    Phrases inside a longer one with `covered_percent` of their occurrences or more are left out. Returns `lang`, `rank`
    (from 1), `phrase`, `a`, `l`, `r`, `n` (words of the language) and `score`, by score, count and phrase. A null text
    is empty and a null language is `und`. Rows count as often as they are there; other columns play no part.
    """
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("code"), F.col(text_column).cast("string").alias("text"))
    filters: list[HashFilter] = []
    for length in range(1, longest + 1):
        filters.append(_frequent(texts, length, least_count, filters))
    found = stored(_longest_phrases(texts, filters), "longest-phrases")
    totals = found.groupBy("lang").agg(F.sum("count").alias("n"))
    # the parts of a phrase occur as often as the phrase at least
    counts = stored(_count(found).where(F.col("count") >= least_count), "counted-phrases")

    often = counts.where(F.col("phrase").contains(" ")).withColumnRenamed("count", "a")
    words = F.split("phrase", " ")
    cuts = often.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(words, 1, F.col("k")), " ").alias("first"), F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("rest")
    )
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
    # decimals of 38 digits are exact for counts below 10**15
    score = F.expr("(1000000BD * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    covered = often.select("lang", F.explode(_parts(F.col("phrase"), 2, longest - 1)).alias("phrase"), F.col("a").alias("longer")) if longest > 2 else None
    if covered is not None:
        scored = scored.join(covered.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left")
        scored = scored.where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
