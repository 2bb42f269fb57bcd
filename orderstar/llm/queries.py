"""Jobs over a folder of tables, one per operator: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import compression_quality, decontamination, hard_negatives, language_model, license_scan, line_frequency, packing, phrases, repeated_sequences, repeated_text, simhash, toxicity_neighbours, warc
from orderstar.sources.tables import read_table

#: A text with fewer words, or with more than half of them in repeated three-word sequences, fails without more ado.
LEAST_WORDS = 50


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept: boilerplate lines must leave enough of it."""
    verdicts = line_frequency.line_verdicts(read_table(spark, tables, "documents"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return verdicts.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.col("depleted")).alias("kept"),
        "words_left",
    )


def document_packing(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences of at most 2,048 tokens: the place of every piece."""
    packed = packing.packed_documents(read_table(spark, tables, "documents"), packing.tokenizer_path())
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once in the corpus."""
    left = repeated_text.repeats(read_table(spark, tables, "documents"), length=200)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or in reordered parts, with the words covered."""
    found = decontamination.benchmark_matches(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    coverage = F.col("covered_words") / F.col("item_words")
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "covered_words", "item_words", coverage.alias("coverage"), "tiles")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash of every document and the group of near copies it belongs to, named by its smallest id."""
    groups = simhash.near_duplicates(read_table(spark, tables, "documents"), shingle_words=3, max_distance=3)
    return groups.select(F.col("id").alias("doc_id"), "fingerprint", "component_id")


def _fold(folds: int) -> Column:
    """Which of so many folds a document belongs to, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    scores = scores.withColumnRenamed("id", "doc_id")
    rest = [c for c in scores.columns if c not in ("doc_id", "score")]
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *rest)


def quality_by_compression(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; documents of fold 1 of 3 are held out from learning."""
    labels = read_table(spark, tables, "labels").where(_fold(3) != 1).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return _scored(compression_quality.quality_scores(read_table(spark, tables, "documents"), labels), _fold(3) == 1)


def toxicity_by_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document with its nearest labelled examples; documents of fold 0 of 5 are held out."""
    labels = read_table(spark, tables, "labels").where(_fold(5) != 0).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return _scored(toxicity_neighbours.toxicity_scores(read_table(spark, tables, "documents"), labels), _fold(5) == 0)


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document; the model learns from all but fold 0 of 10, which is held out."""
    docs = read_table(spark, tables, "documents")
    model = language_model.train(docs.where(_fold(10) != 0))
    scores = language_model.score(docs, model).withColumnRenamed("id", "doc_id")
    trained = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return scores.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", trained, "base_score", "score", "perplexity")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in all documents, with the licence each resembles most."""
    return license_scan.license_notices(read_table(spark, tables, "documents")).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages written to web archives and read back, in order of URL and time.

    The pages come without capture times; their ids are taken as seconds from the start of 2024.
    """
    pages = read_table(spark, tables, "pages").withColumn("captured_at", F.timestamp_seconds(F.lit(1_704_067_200) + F.col("page_id")))
    index = warc.archived(pages).withColumnRenamed("id", "page_id")
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "file", "position")


def mined_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for one in a hundred embeddings, scored against all.

    Labels of every seventh id are shifted by one, so that classes are not clean clusters.
    """
    embeddings = read_table(spark, tables, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = embeddings.select(F.col("vec_id").alias("id"), label.alias("label"), hard_negatives.whole_numbers(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.hard_negatives(rows, F.col("id") % 100 == 0)


def repeated_word_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without sequences of 20 words that the corpus has earlier."""
    left = repeated_sequences.without_repeats(read_table(spark, tables, "documents"), length=20)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return left.select(F.col("id").alias("doc_id"), "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 two- and three-word phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables, "documents"))
