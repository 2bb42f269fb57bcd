"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes what the one before it kept, written as Parquet in the shared work folder, so a lost executor costs no
more than the stage at hand. ``run(spark, tables_dir)`` applies all stages to the table `documents` of a folder.

Ids of documents may be null or repeated, so the first stage gives every row a key of its own, by which all stages go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import decontamination, line_frequency, packing, repeated_text, simhash
from orderstar.llm.queries import LEAST_WORDS
from orderstar.sources.tables import read_table, stored


ROW_KEY = "_row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """The rows with their keys, which are stored when they are new: computed again, they could differ."""
    return docs if ROW_KEY in docs.columns else stored(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-documents")


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """Measure the texts of `changed` anew; columns as in `docs`."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove boilerplate lines; drop texts that are too short, mostly repetition, or boilerplate for the most part."""
    docs = _keyed(docs)
    verdicts = line_frequency.line_verdicts(docs, ROW_KEY)
    good = (F.col("n_words") >= LEAST_WORDS) & (2 * F.col("n_repeat_words") <= F.col("n_words")) & ~F.col("depleted")
    return _with_text(docs, line_frequency.remove_boilerplate(docs, verdicts.where(good), ROW_KEY))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id; a null id comes last."""
    docs = _keyed(docs)
    ranked = docs.select(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW_KEY).alias("rank"), "text")
    groups = simhash.near_duplicates(ranked, "rank", shingle_words=3, max_distance=3)
    first = groups.where(F.col("id")[ROW_KEY] == F.col("component_id")[ROW_KEY])
    return docs.join(first.select(F.col("id")[ROW_KEY].alias(ROW_KEY)), ROW_KEY, "left_semi").select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut strings of 200 bytes that occur more than once; a character that a cut goes through is dropped."""
    docs = _keyed(docs)
    return _with_text(docs, repeated_text.without_repeats(docs, length=200, id_column=ROW_KEY))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    docs = _keyed(docs)
    found = decontamination.benchmark_matches(docs, read_table(spark, tables, "benchmark"), ROW_KEY)
    return docs.join(found.select(F.col("id").alias(ROW_KEY)).distinct(), ROW_KEY, "left_anti").select(*docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 2,048; the row key tells documents of one id apart."""
    named = _keyed(docs).select(F.struct("doc_id", ROW_KEY).alias("id"), "text")
    packed = packing.packed_documents(named, packing.tokenizer_path(), id_column="id")
    return packed.select("id.doc_id", *packed.columns[1:], f"id.{ROW_KEY}")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", benchmark_decontamination),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
