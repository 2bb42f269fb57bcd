"""Text quality by compression: good text packs tighter with a dictionary of good examples than with one of bad ones.

Two zstandard dictionaries are built from excerpts of labelled documents. A text's raw score is the difference of its
compressed sizes over the smaller one, and labelled documents outside of the dictionaries calibrate it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.labelled import Calibration, class_sizes, sample
from orderstar.llm.words import in_slices

#: Labelled documents of each class that make a dictionary, and as many that calibrate.
EXAMPLES_PER_CLASS = 2000
#: Characters of a dictionary, taken in equal excerpts from its documents, from places that their hashes choose.
DICTIONARY_CHARS = 500_000
_LEVEL = 3


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    if len(content) < 8:  # too short for a dictionary
        return zstandard.ZstdCompressor(level=_LEVEL, write_content_size=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(level=_LEVEL, dict_data=dictionary, write_content_size=False)


def size_difference(text: bytes, bad: bytes, good: bytes) -> float:
    """How much larger the text is with the bad examples than with the good ones, over the smaller size."""
    with_bad, with_good = (len(_compressor(x).compress(text)) for x in (bad, good))
    return (with_bad - with_good) / min(with_bad, with_good)


def _differences(docs: DataFrame, dictionaries: object) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, good = dictionaries.value
        for batch in in_slices(batches):
            raw = [size_difference((text or "").encode(), bad, good) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(raw, pa.float64())], [*names, "difference"])

    names = [c for c in docs.columns if c != "text"]
    return docs.mapInArrow(run, ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in names) + ", difference double")


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    examples_per_class: int = EXAMPLES_PER_CLASS,
) -> DataFrame:
    """`id`, `difference` and `score` (0 to 1, probability of label 1) of every document.

    `labels` has the columns `id` and `label`; null ids and labels are ignored. Null and empty texts get the score of
    a text that neither dictionary helps. Without labels of both classes all scores are the share of label 1. Rows
    that repeat an id are scored each for itself; other columns play no part.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    chosen = sample(labels, 2 * examples_per_class)
    rank = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(2))
    known = docs.where("text is not null").join(F.broadcast(chosen), "id").withColumn("part", rank)
    sizes = class_sizes(labels)
    per_text = [DICTIONARY_CHARS // max(1, min(n // 2, examples_per_class)) for n in sizes]
    size = F.when(F.col("label") == 0, per_text[0]).otherwise(per_text[1])
    place = F.pmod(F.xxhash64("id", F.lit("place")), F.greatest(F.length("text") - size, F.lit(0)) + 1).cast("int") + 1
    excerpts = known.where("part = 0").select("id", "label", F.col("text").substr(place, size).alias("text")).collect()
    joined = ["\n".join(r["text"] for r in sorted(excerpts, key=lambda r: (str(r["id"]), r["text"])) if r["label"] == k).encode() for k in (0, 1)]
    even = min(map(len, joined))  # the larger dictionary would win by its size
    contents = tuple(x[len(x) - even :] for x in joined)
    dictionaries = docs.sparkSession.sparkContext.broadcast(contents)

    held = _differences(known.where("part = 1").select("id", "label", "text"), dictionaries).collect()
    calibrate = Calibration.fit(np.array([r["difference"] for r in held]), np.array([r["label"] for r in held], dtype=int), sizes)
    score = 1 / (1 + F.exp(-(F.lit(calibrate.slope) * F.col("difference") + F.lit(calibrate.offset))))
    return _differences(docs, dictionaries).withColumn("score", score)
