"""Quality rules from line frequency: lines that many documents of one host share are boilerplate.

Normalised lines (lower case, single spaces) are hashed, and the different documents of a host that hold a line are
counted. Lines at or above the limit are removed, and a document of which too little is left is rejected.

A document that was copied is not boilerplate, so rows whose texts have the same words count as one document. Documents
that differ in any word are different ones, however much they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.words import BYTE_CODES, IS_SPACE, Piece, in_slices, lean_pieces, mix, pieces, sequence_hashes, span_hashes
from orderstar.sources.tables import stored

#: A line is boilerplate in a host where at least so many different documents hold it, however large the host is.
MIN_DOCUMENTS = 20
#: A document is rejected if less than this share of its words is left.
MIN_WORDS_LEFT = 0.3

SYMBOLS = "#*$%&|<>"

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[[ord(c) for c in SYMBOLS]] = True
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PROFILE = ", ".join(f"{c} long" for c in _STATISTICS) + ", content long, lines array<long>, line_words array<long>"


def _lines(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of all lines, which also end where a text ends."""
    breaks = np.flatnonzero(piece.data == 0x0A)
    starts = np.sort(np.concatenate([piece.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([piece.bounds[1:], breaks]))
    return starts, ends


def _line_hashes(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes, normalised hash and number of words of each line with a word."""
    starts, ends = _lines(piece)
    first, last = np.searchsorted(piece.starts, starts), np.searchsorted(piece.starts, ends)
    full = last > first
    first, last = first[full], last[full]
    return starts[full], ends[full], span_hashes(piece.hashes() | np.uint64(1), first, last), last - first


def _per_text(piece: Piece, at: np.ndarray) -> np.ndarray:
    """How many of the sorted byte positions lie in each text."""
    return np.diff(np.searchsorted(at, piece.bounds))


def _distinct(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of one of each pair of row and hash, by row."""
    order = np.lexsort((hashes, row))
    r, h = row[order], hashes[order]
    return order[np.append(True, (r[1:] != r[:-1]) | (h[1:] != h[:-1]))[: len(order)]]


def profile(piece: Piece) -> dict[str, np.ndarray | pa.Array]:
    """Statistics, hashes and lines of each text of a piece."""
    rows, data = piece.rows, piece.data
    words = piece.word_bounds()
    row_of_word = np.repeat(np.arange(rows), np.diff(words))
    in_word = np.flatnonzero(~IS_SPACE[data] & ((data & 0xC0) != 0x80))

    # words in three-word windows that occur twice in their text
    windows = sequence_hashes(piece.hashes(lower=False), 3)
    inside = np.flatnonzero(row_of_word[2:] == row_of_word[:-2]) if len(windows) else np.zeros(0, dtype=np.int64)
    owner = row_of_word[inside]
    keys = mix(windows[inside] + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = inside[order[np.append(same, False) | np.append(False, same)]] if len(order) else inside
    repeated = np.zeros(len(row_of_word) + 2, dtype=bool)
    for i in range(3):
        repeated[twice + i] = True

    starts, ends, normal, n_words = _line_hashes(piece)
    row = np.searchsorted(piece.bounds, starts, side="right") - 1
    exact = _distinct(row, span_hashes(BYTE_CODES[data], starts, ends))
    order = np.lexsort((normal, row))
    new = np.append(True, (row[order][1:] != row[order][:-1]) | (normal[order][1:] != normal[order][:-1]))[: len(order)]
    firsts = np.flatnonzero(new)
    line_row, line_hash = row[order][firsts], normal[order][firsts]
    line_words = np.add.reduceat(n_words[order], firsts) if len(firsts) else n_words
    offsets = pa.array(np.searchsorted(line_row, np.arange(rows + 1)).astype(np.int32))

    content = span_hashes(piece.hashes(), words[:-1], words[1:])
    return {
        "n_words": np.diff(words),
        "word_chars": _per_text(piece, in_word),
        "n_symbols": _per_text(piece, np.flatnonzero(_IS_SYMBOL[data])),
        "n_dup_lines": np.bincount(row, minlength=rows) - np.bincount(row[exact], minlength=rows),
        "n_repeat_words": np.bincount(row_of_word[repeated[: len(row_of_word)]], minlength=rows),
        "content": content.view(np.int64),
        "lines": pa.ListArray.from_arrays(offsets, pa.array(line_hash.view(np.int64))),
        "line_words": pa.ListArray.from_arrays(offsets, pa.array(line_words.astype(np.int64))),
    }


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in lean_pieces(batch["text"]):
            found = profile(piece)
            own = batch.slice(piece.first, piece.rows)
            yield pa.RecordBatch.from_arrays([own["id"], own["host"], *map(pa.array, found.values())], ["id", "host", *found])


def line_verdicts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    min_words_left: float = MIN_WORDS_LEFT,
) -> DataFrame:
    """One row per document: `id`, text statistics, `boilerplate` (hashes of its lines to remove), `words_left`, `depleted`.

    The statistics are `n_words`, `word_chars` (characters in words), `n_symbols`, `n_dup_lines` (lines equal to an
    earlier one) and `n_repeat_words` (words in three-word sequences that the text has twice or more).

    A null text has no words. A document without words is depleted. Documents with a null host form a host of their
    own. Each row is judged by itself, also where ids are null or repeated. Other columns play no part.
    """
    docs = docs.select(
        F.col(id_column).alias("id"), F.col(host_column).cast("string").alias("host"), F.col(text_column).cast("string").alias("text")
    )
    id_type = docs.schema["id"].dataType.simpleString()
    profiles = docs.mapInArrow(_profiles, f"id {id_type}, host string, {_PROFILE}")
    profiles = stored(profiles.withColumn("row", F.monotonically_increasing_id()), "line-profiles")
    lines = profiles.select("row", F.coalesce("host", F.lit("")).alias("host"), "content", F.explode(F.arrays_zip("lines", "line_words")).alias("line"))
    lines = lines.select("row", "host", "content", F.col("line.lines").alias("line"), F.col("line.line_words").alias("words"))
    holders = lines.select("host", "line", "content").distinct().groupBy("host", "line").agg(F.count("*").alias("holders"))
    frequent = stored(holders.where(F.col("holders") >= min_documents).select("host", "line"), "frequent-lines")
    removed = lines.join(frequent, ["host", "line"]).groupBy("row").agg(F.collect_set("line").alias("boilerplate"), F.sum("words").alias("removed"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return profiles.join(removed, "row", "left").select(
        "id",
        *_STATISTICS,
        "boilerplate",
        left.alias("words_left"),
        ((F.col("n_words") == 0) | (left < min_words_left * F.col("n_words"))).alias("depleted"),
    )


def _without_lines(text: str, boilerplate: set[int]) -> str:
    piece = next(pieces(pa.array([text])))
    starts, ends, hashes, _ = _line_hashes(piece)
    gone = {int(a): int(b) for a, b, h in zip(starts, ends, hashes.view(np.int64)) if int(h) in boilerplate}
    data, kept = piece.data.tobytes(), []
    for a, b in zip(*_lines(piece)):
        if int(a) not in gone:
            kept.append(data[a:b])
    return b"\n".join(kept).decode()


def remove_boilerplate(docs: DataFrame, verdicts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that `verdicts` (columns `id`, `boilerplate`) has, without the lines to remove; columns as before.

    Ids must be unique here; a null id is one of them. A null text stays null.
    """
    columns = docs.columns
    marks = verdicts.select(F.col("id").alias("__id"), F.col("boilerplate").alias("__boilerplate"))
    joined = docs.join(marks, docs[id_column].eqNullSafe(marks["__id"])).drop("__id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [
                _without_lines(text, set(lines)) if text and lines else text
                for text, lines in zip(batch[text_column].to_pylist(), batch["__boilerplate"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == text_column else batch[c] for c in columns], columns
            )
        pa.default_memory_pool().release_unused()

    return joined.mapInArrow(run, docs.schema)
