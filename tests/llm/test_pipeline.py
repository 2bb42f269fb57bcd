"""The whole pipeline on rows whose ids are null or repeated. All texts are made up for the test."""

import random

import corpus_pipeline

LETTERS = random.Random(3)


def prose(n):
    return " ".join("".join(LETTERS.choice("abcdefgh") for _ in range(6)) for _ in range(n))


def test_one_row_of_each_text_is_left_whatever_its_id(spark, tmp_path):
    repeated, unnamed, lone, named, other = (prose(100) for _ in range(5))
    rows = [(1, repeated)] * 3 + [(None, unnamed)] * 2 + [(None, lone), (None, named), (7, named), (9, named), (1, other), (2, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "en", "h", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, left, str(tmp_path)), "stage")
    expected = [(1, repeated), (None, unnamed), (None, lone), (7, named), (1, other)]
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(expected, key=str)
    packed = corpus_pipeline.run(spark, str(tmp_path)).where("piece = 0").collect()
    assert sorted((r.doc_id for r in packed), key=str) == [1, 1, 7, None, None]
