"""Hard negatives, repeated word sequences and collocations against brute force. All rows are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from orderstar.llm import hard_negatives, phrases, queries, repeated_sequences
from orderstar.llm.double_array import DoubleArray
from orderstar.llm.hash_filter import HashFilter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n, kinds=400):
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


def expected_negatives(rows):
    rows = {i: (label, np.array(v, dtype=np.int64)) for i, label, v in rows if None not in (i, label, v)}
    found = set()
    for a in (i for i in rows if i % 10 == 0):
        score = {i: int(rows[a][1] @ v) for i, (_, v) in rows.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if rows[i][0] == rows[a][0]][:5]:
            close = [i for i in ranked if rows[i][0] != rows[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(a, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(close[:5])}
    return found


@pytest.mark.parametrize("small", [1 << 12, 40])
def test_hard_negatives_equal_an_exhaustive_search(spark, monkeypatch, small):
    monkeypatch.setattr(hard_negatives, "SMALL_SHARD_ROWS", small)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 2)
    rng = random.Random(1)
    rows = [(i, rng.randrange(3), [rng.randrange(-4, 5) for _ in range(6)]) for i in range(400)]  # many ties
    rows += [(1000, None, [1] * 6), (1010, 1, None), (1020, 7, [0] * 6), (1030, 1, [9] * 6), (None, 1, [1] * 6)]
    table = spark.createDataFrame([(i, label, v and [float(x) for x in v], "x") for i, label, v in rows], "id long, label int, vector array<double>, query string")
    found = [tuple(r) for r in hard_negatives.hard_negatives(table, table.id % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_negatives(rows)
    twice = hard_negatives.hard_negatives(table.union(table), table.id % 10 == 0).collect()
    assert sorted(map(tuple, twice)) == sorted(found)
    assert hard_negatives.hard_negatives(table.where("false"), table.id % 10 == 0).count() == 0


def test_vectors_with_odd_components_take_no_part(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, [None, 1.0]), (5, None)]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    found = dict(table.select("id", hard_negatives.whole_numbers(table.v, 256)).collect())
    assert found == {1: [128.0, -1.0], 2: None, 3: None, 4: None, 5: None}


def without_earlier(texts, length):
    """Kept words by text, texts in the order of their ids."""
    seen, kept = set(), []
    for text in texts:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        kept.append((len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return kept


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_only_the_first_of_equal_sequences_stays(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_sequences, "SEED_FRAGMENTS", crowd)
    rng = random.Random(2)
    shared, copied = prose(rng, 30), prose(rng, 90)
    texts = [None, "", " \n", "one", copied, copied, copied + " end", prose(rng, 19), shared, "a " * 300]
    texts += [f"{prose(rng, rng.randrange(30))}\t{shared}\x0b{prose(rng, rng.randrange(30))}" for _ in range(12)]
    for _ in range(10):  # near copies with one word changed
        words = copied.split()
        words[rng.randrange(90)] = "ünlike"
        texts.append(" ".join(words))
    texts.append(prose(rng, 200_000))
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, key string, start long").repartition(5)
    found = {r.id: r for r in repeated_sequences.without_repeats(docs, 20).collect()}
    for i, expected in enumerate(without_earlier(texts, 20)):
        assert (found[i].n_words, sum(s.last - s.first for s in found[i].removed), found[i].kept) == expected, i
    assert repeated_sequences.without_repeats(docs.where("false"), 20).count() == 0


def test_rows_of_one_id_and_text_are_one_document(spark):
    text = prose(random.Random(3), 50)
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text)], "doc_id long, text string")
    left = sorted((str(r.id), r.kept) for r in repeated_sequences.without_repeats(docs, 20).collect())
    assert left == [("1", ""), ("1", ""), ("None", text), ("None", text)]


def expected_collocations(rows, least):
    found, total, counts = [], Counter(), {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                own.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * own[q]}
        ranked = []
        for p, a in often.items():
            if p not in covered:
                cuts = [(10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:50]):
            found.append((lang, rank + 1, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("size", [500_000, 60])
def test_collocations_equal_plain_counting(spark, monkeypatch, size):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", size)
    rng = random.Random(4)
    names = ["New York", "new york City", "São Paulo", "x-y z", "ok"]
    rows = [(None, "en"), ("", None), (" .,\n", "en"), ("the " * 50, "fr")]
    for _ in range(300):
        parts = [rng.choice(names) if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.6)) % 60}" for _ in range(40)]
        rows.append(("".join(p + rng.choice([" ", " ", "\t", "  ", ", ", "\n"]) for p in parts), rng.choice(["en", "en", "fr", None])))
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, phrase int").repartition(3)
    found = phrases.collocations(docs, least_count=5, most=50)
    assert sorted(map(tuple, found.collect())) == expected_collocations(rows, 5)
    assert phrases.collocations(docs.where("false")).count() == 0


def test_collocations_read_the_texts_equally_often_for_many_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 10)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rng = random.Random(7)
    rows = [(" ".join(f"w{rng.randrange(12)}" for _ in range(40)), "en") for _ in range(50)]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1).mapInArrow(counted, "text string, lang string")
    assert phrases.collocations(docs, least_count=2).count() > 100
    assert read.value == 4 * len(rows)  # for words, for phrases of two and of three words, and to count them


def test_double_array_finds_its_sequences_only():
    rng = np.random.default_rng(5)
    symbols = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    sequences = sorted({tuple(rng.integers(0, 300, rng.integers(1, 4))) for _ in range(5000)})
    bounds = np.cumsum([0, *map(len, sequences)])
    trie = DoubleArray(symbols[np.concatenate(sequences)], bounds)
    known = {s: i for i, s in enumerate(sequences)}
    asked = [tuple(rng.integers(0, 300, 3)) for _ in range(3000)] + [s for s in sequences if len(s) == 3]
    states = np.zeros(len(asked), dtype=np.int64)
    for depth in range(3):
        states = trie.step(states, trie.codes(symbols[[s[depth] for s in asked]]))
        assert trie.accepts[states].tolist() == [known.get(s[: depth + 1], len(sequences)) for s in asked]
    assert trie.codes(np.array([7], dtype=np.uint64)).tolist() == [-1]


def test_hash_filter_holds_all_members_and_few_others(spark):
    rng = np.random.default_rng(6)
    members, others = rng.integers(-(1 << 63), 1 << 63, (2, 20_000))
    found = HashFilter(spark.createDataFrame([(int(x),) for x in members], "hash long"))
    assert found.holds(members.view(np.uint64)).all()
    assert found.holds(others.view(np.uint64)).mean() < 0.01


def test_columns_of_the_jobs(spark, tiny_tables):
    assert dict(queries.mined_negatives(spark, tiny_tables).dtypes) == {
        "anchor_id": "bigint", "positive_id": "bigint", "rank": "int", "negative_id": "bigint", "positive_score": "bigint", "negative_score": "bigint",
    }
    left = queries.repeated_word_sequences(spark, tiny_tables)
    assert dict(left.dtypes) == {"doc_id": "bigint", "n_words": "bigint", "n_removed": "bigint", "kept_sha256": "string"}
