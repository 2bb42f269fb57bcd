"""Each operator against a brute-force version on small texts, odd rows included. All texts are made up for the tests."""

import hashlib
import pickle
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from orderstar.llm import (
    bwt,
    compression_quality,
    decontamination,
    language_model,
    license_scan,
    line_frequency,
    packing,
    repeated_text,
    simhash,
    toxicity_neighbours,
    warc,
    words,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
random.seed(7)
VOCABULARY = ["".join(random.choice("abcdeéfgh") for _ in range(random.randint(2, 7))) for _ in range(300)]


def prose(n):
    return " ".join(random.choice(VOCABULARY) for _ in range(n))


SHARED = prose(60)
COPY = prose(120)
TEXTS = [
    None, "", " \n\t ", "One", "two Words", COPY, COPY, COPY + " end", f"{prose(30)} {SHARED} {prose(20)}", f"{SHARED}\n{prose(40)}",
    "a " * 700, prose(5000), "ünï\x0bcödé ÄB ab", *(prose(80) for _ in range(10)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with extra columns whose names operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "h", i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id long, key string").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_words_of_touching_texts_stay_apart():
    piece = next(words.pieces(pa.array(["a b", "b", None, " c\n", "B"])))
    assert [bytes(piece.data[a:b]) for a, b in zip(piece.starts, piece.ends)] == [b"a", b"b", b"b", b"c", b"B"]
    assert piece.word_bounds().tolist() == [0, 2, 3, 3, 4, 5]
    h = piece.hashes()
    assert h[1] == h[2] == h[4] != h[0]


def test_simhash_groups(docs, none):
    def fingerprint(text):
        w = WORD.findall(lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = {r.id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [fingerprint(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j in range(len(TEXTS)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(TEXTS))]
    assert found == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    assert simhash.near_duplicates(none).count() == 0


def test_fingerprints_link_up_to_the_distance(spark):
    base = random.getrandbits(63)
    flipped = [base ^ 7, base ^ (1 << 40 | 1 << 3), base ^ (1 << 62 | 1 << 33 | 1 << 2) ^ 7, base ^ 0xFFFF00]
    frame = spark.createDataFrame([(x,) for x in {base, *flipped}], "fingerprint long")
    for distance in range(4):
        links = {frozenset(r) for r in simhash.close_fingerprints(frame, distance).collect()}
        assert all((a ^ b).bit_count() <= distance for a, b in links)
        assert (frozenset((base, flipped[0])) in links) == (distance == 3)


def test_line_statistics_and_boilerplate(spark, docs, none):
    for r in line_frequency.line_verdicts(docs).collect():
        text = TEXTS[r.id] or ""
        w = WORD.findall(text)
        windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.depleted == (not w) and r.boilerplate is None
    sites = [(i, f"Home |  News\n{prose(30)}\nhome | news", "h") for i in range(30)] + [(99, "home | news\n", "h"), (100, "home | news\nx", "other")]
    pages = spark.createDataFrame(sites, "doc_id long, text string, source string")
    verdicts = line_frequency.line_verdicts(pages)
    assert {r.id for r in verdicts.where("depleted").collect()} == {99}
    left = {r.doc_id: r.text for r in line_frequency.remove_boilerplate(pages, verdicts).collect()}
    assert left[100] == "home | news\nx" and all(left[i] == sites[i][1].split("\n")[1] for i in range(30))
    copies = spark.createDataFrame([(i, COPY, "h") for i in range(50)], "doc_id long, text string, source string")
    assert line_frequency.line_verdicts(copies).where("depleted").count() == 0
    assert line_frequency.line_verdicts(none).count() == 0


def test_pages_that_are_mostly_boilerplate_are_told_from_copies(spark):
    frame = "\n".join(prose(30) for _ in range(10))
    original = prose(400).split()
    pages = [(i, f"{frame}\n{prose(60)}", "framed") for i in range(60)]
    copies = [(100 + i, "\n".join([" ".join(original[:200]), " ".join([*original[200:399], f"edit{i}"])]), "copied") for i in range(60)]
    verdicts = line_frequency.line_verdicts(spark.createDataFrame(pages + copies, "doc_id long, text string, source string"))
    assert {(r.id, r.words_left) for r in verdicts.where("depleted").collect()} == {(i, 60) for i in range(60)}


@pytest.mark.parametrize("own", [5, 10, 20, 40])
def test_pages_in_a_shared_frame_are_depleted_however_little_is_their_own(spark, own):
    frame = "\n".join(prose(30) for _ in range(10))
    pages = spark.createDataFrame([(i % 50 or None, f"{frame}\n{prose(own)} {i}", "h") for i in range(60)], "doc_id long, text string, source string")
    verdicts = line_frequency.line_verdicts(pages).collect()  # some ids are null or repeated
    assert len(verdicts) == 60 and all(r.depleted and r.words_left == own + 1 for r in verdicts)


def test_symbols_are_counted(spark):
    text = "a#b * $5 % & | < > ü\n##"
    page = spark.createDataFrame([(1, text, "h")], "doc_id long, text string, source string")
    assert line_frequency.line_verdicts(page).first().n_symbols == 10


def test_long_white_space_is_encoded():
    from tokenizers import Tokenizer

    from orderstar.llm.tokens import load_encoder

    text = "one" + " " * 1_200_000 + "two"
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    assert load_encoder(packing.tokenizer_path())(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_long_text_is_fingerprinted_in_little_memory():
    import tracemalloc

    data = pa.array([" ".join(f"w{i * 7919 % 999983}" for i in range(2_500_000))])
    piece = next(words.pieces(data))
    tracemalloc.start()
    assert simhash.piece_fingerprints(piece, 3)[0]
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    pages = [(i, f"home | news\n{prose(30)}", "h") for i in range(25)] + [(100 + i, COPY, "h") for i in range(3000)]
    verdicts = line_frequency.line_verdicts(spark.createDataFrame(pages, "doc_id long, text string, source string"))
    assert {r.id for r in verdicts.where("boilerplate is not null").collect()} == set(range(25))


def test_packing_places_every_token_once(docs, none):
    from tokenizers import Tokenizer

    path = packing.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    places, sequences = {}, {}
    for r in packing.packed_documents(docs, path, 256).collect():
        places.setdefault(r.id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted(places[i], key=lambda r: r.piece)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist() and sum(r.length for r in own) == len(ids)
        assert all(r.length == 256 for r in own[1:])
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist() and sum(n for _, n in parts) <= 256
    assert len(sequences) <= 1.1 * sum(n for parts in sequences.values() for _, n in parts) / 256 + 1
    assert packing.packed_documents(none, path).count() == 0


def test_merged_transforms_find_all_repeats():
    text = prose(200)
    strings = [(text[random.randrange(300) :][: random.randint(80, 400)] + random.choice("xyz")).encode() for _ in range(30)] + [b"", b"ab" * 100]
    groups = [strings[:10], strings[10:17], strings[17:]]
    counts = Counter(s[i : i + 80] for s in strings for i in range(len(s) - 79))
    for group, places in zip(groups, bwt.repeated_places([bwt.transform(g) for g in groups], 80)):
        bounds = np.cumsum([0, *(len(s) + 1 for s in group)])
        assert places.tolist() == [int(b) + i for b, s in zip(bounds, group) for i in range(len(s) - 79) if counts[s[i : i + 80]] > 1]


@pytest.mark.parametrize("merged", [5000, 1])
def test_repeated_strings_are_removed(docs, none, monkeypatch, merged):
    monkeypatch.setattr(repeated_text, "MERGED_FRAGMENTS", merged)
    data = [(t or "").encode() for t in TEXTS]
    counts = Counter(x[i : i + 200] for x in data for i in range(len(x) - 199))
    for r in repeated_text.repeats(docs).collect():
        own = data[r.id]
        gone = {i + k for i in range(len(own) - 199) if counts[own[i : i + 200]] > 1 for k in range(200)}
        assert r.n_bytes == len(own) and sum(s["end"] - s["start"] for s in r.removed) == len(gone)
        assert hashlib.sha256(r.kept).digest() == hashlib.sha256(bytes(b for i, b in enumerate(own) if i not in gone)).digest()
    left = repeated_text.without_repeats(docs)
    assert left.schema == docs.schema and {r.doc_id for r in left.where("text = ''").collect()} >= {1, 5, 6}
    assert repeated_text.repeats(none).count() == 0


def test_reordered_benchmark_passages_are_found(spark, docs, none):
    parts = [prose(12).replace("é", "e") for _ in range(4)]
    items = spark.createDataFrame([(1, ". ".join(parts)), (2, prose(40)), (3, None), (4, "too short"), (5, ""), (2, SHARED)], "item_id long, text string")
    mixed = spark.createDataFrame([(7, f"{prose(50)} {parts[2]}, {prose(3)} {parts[0].title()}! {parts[3]} {parts[1]}"), (8, parts[0] + prose(90))], "doc_id long, text string")
    found = decontamination.benchmark_matches(mixed, items).collect()
    assert [(r.id, r.item, r.covered_words, len(r.tiles)) for r in found] == [(7, 1, 48, 4)]
    assert {(r.id, r.item) for r in decontamination.benchmark_matches(docs, items).collect()} == {(8, 2), (9, 2)}
    assert decontamination.benchmark_matches(none, items).count() == decontamination.benchmark_matches(docs, items.where("false")).count() == 0


def greedy_tiles(item, doc, least):
    """Greedy string tiling word by word: again and again the longest common run of words that no tile has taken."""
    item, doc, found = list(item), list(doc), []
    while True:
        longest = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(doc)):
                n = 0
                while a + n < len(item) and b + n < len(doc) and item[a + n] is not None and item[a + n] == doc[b + n]:
                    n += 1
                longest = max(longest, (n, -a, -b))
        n, a, b = longest[0], -longest[1], -longest[2]
        if n < least:
            return found
        found.append((a, b, n))
        item[a : a + n] = doc[b : b + n] = [None] * n


def test_tiles_equal_those_found_word_by_word(spark):
    chance = random.Random(3)
    texts = [[chance.choice("abc"[:k]) for _ in range(n)] for k in (1, 2, 3) for n in (4, 5, 17, 30)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = decontamination.benchmark_matches(
        spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame(rows, "item_id int, text string"), min_coverage=0.5
    )
    expected = {}
    for i, doc in enumerate(texts):
        for k, item in enumerate(texts):
            tiles = greedy_tiles(item, doc, 5)
            if tiles and sum(n for *_, n in tiles) >= 0.5 * len(item):
                expected[i, k] = tiles
    assert {(r.id, r.item): [tuple(t) for t in r.tiles] for r in found.collect()} == expected


def test_a_text_of_one_word_a_million_times_is_searched(spark):
    docs = spark.range(1).selectExpr("id AS doc_id", "repeat('la ', 1000000) AS text")
    items = spark.createDataFrame([(1, "la " * 400), (2, "five words of its own " + "la " * 300), (3, prose(50))], "item_id int, text string")
    assert {(r.item, r.covered_words) for r in decontamination.benchmark_matches(docs, items).collect()} == {(1, 400), (2, 300)}


def test_model_adds_up_to_one_and_beats_word_frequencies(docs, none):
    model = language_model.train(docs)
    known = Counter(w for t in TEXTS for w in [*WORD.findall(lower(t)), None])
    assert (model.train_tokens, model.distinct) == (sum(known.values()), len(known))
    every = np.unique(np.concatenate([language_model.tokens(p)[0] for p in words.pieces(pa.array(TEXTS))]))
    for before in (language_model.START, every[3], np.uint64(12345)):
        p, _ = language_model.probabilities(model, np.append(every, np.uint64(99)), np.full(len(every) + 1, before))
        assert p.min() > 0 and abs(p.sum() - 1) < 1e-5
    scores = {r.id: r for r in language_model.score(docs, model).collect()}
    assert scores[0].n_tokens == scores[1].n_tokens == 1 and scores[0].score == scores[1].score
    assert scores[5].score > scores[5].base_score
    assert language_model.score(docs, language_model.train(none)).count() == len(TEXTS)


def test_archives_round_trip_in_order(spark):
    html = ["<p>é\r\n\r\nWARC/1.1\r\n</p>\n", "", None, "same", "same", "x\r\n", "same"]
    rows = [(i, None if i == 5 else f"http://b{i % 2}.example.com/p?q={i}#f", h, None) for i, h in enumerate(html)] + [(None, "http://x", "lost", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at timestamp").repartition(3)
    found = warc.archived(pages).collect()
    assert [(r.url_key, r.captured_at, r.id) for r in found] == sorted((r.url_key, r.captured_at, r.id) for r in found)
    by_id = {r.id: r for r in found}
    assert len(found) == len(by_id) == len(html)
    for i, h in enumerate(html):
        same = max(j for j, x in enumerate(html) if (x or "") == (h or ""))
        r = by_id[i]
        assert (r.payload_bytes, r.payload_digest) == (len((h or "").encode()), warc.base32_sha1((h or "").encode()))
        assert (r.record_type, r.refers_to) == (("response", None) if same == i else ("revisit", same))
    repeated = warc.archived(spark.createDataFrame([(1, "u", "a", None), (1, "u", "b", None), (2, "u", "a", None)], pages.schema)).collect()
    assert sorted((r.id, r.payload_digest == warc.base32_sha1(b"a"), r.refers_to) for r in repeated if r.id == 1) == [(1, False, None), (1, True, 2)]
    for k in (1, 2, 3, 7):
        runs = [sorted(random.randrange(50) for _ in range(random.randrange(9))) for _ in range(k)]
        assert list(warc.merge([[(x,) for x in r] for r in runs])) == sorted((x,) for r in runs for x in r)


def dice(a, b):
    a, b = (re.findall(r"[^\W_]+", x.lower()) for x in (a, b))
    pairs = set(zip(a, a[1:])) & set(zip(b, b[1:]))
    return 2 * len(pairs) / (max(len(a) - 1, 0) + len(set(zip(b, b[1:]))))


def test_licence_versions_and_damaged_notices_against_every_template(spark):
    """Notices with words left out, changed or added: the best of all templates, computed without pruning."""
    texts = [t for _, t in license_scan.TEMPLATES]
    for text in list(texts):
        parts = text.split()
        for share in (0.05, 0.1, 0.2):
            changed = [random.choice([w, "", prose(2)]) if random.random() < share else w for w in parts]
            texts.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: (r.license, round(r.dice, 9)) for r in license_scan.license_notices(docs).collect()}
    best = [max((dice(t, template), name) for name, template in license_scan.TEMPLATES) for t in texts]
    assert found == {i: (name, round(d, 9)) for i, (d, name) in enumerate(best) if d >= license_scan.MIN_DICE}
    # a template that has a bigram twice stays a little below 1
    assert all(found[i][0] == name and found[i][1] > 0.9 for i, (name, _) in enumerate(license_scan.TEMPLATES))
    header = "/*\n * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version.\n *\n * More text.\n */"
    (notice,) = license_scan.license_notices(spark.createDataFrame([(1, header)], docs.schema)).collect()
    assert notice.license == "GPL-2.0" and notice.dice > 0.95


def test_licence_notices(spark, docs, none):
    texts = [f"{prose(50)}\n# Released under the MIT license\n", "Permission is hereby granted,\nfree of charge, to any person obtaining a copy\nof this software and associated documentation files", "mit license " * 50]
    found = license_scan.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.id, r.license, round(r.dice, 6)) for r in sorted(found)] == [(0, "MIT", 1.0), (1, "MIT", 1.0)]
    assert license_scan.license_notices(docs).count() == license_scan.license_notices(none).count() == 0


def test_classifiers_rank_held_out_texts(spark, none):
    def text(label):
        return " ".join(w + ("***" if label else "") for w in prose(60).split()) + (" vile wretch" if label else "")

    rows = [(i, text(i % 2), i % 2) for i in range(400)] + [(1000, None, None), (1001, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = docs.where("doc_id < 300 or doc_id > 999").selectExpr("doc_id as id", "label")
    for scored in (compression_quality.quality_scores, toxicity_neighbours.toxicity_scores):
        found = {r.id: r.score for r in scored(docs, labels).collect()}
        assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values()) and found[1000] == found[1001]
        assert np.mean([(found[i] >= 0.5) == (i % 2 == 1) for i in range(300, 400)]) > 0.95
        assert scored(docs, labels.where("false")).count() == len(rows)


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(1)
    hashes = [rng.zipf(1.3, rng.integers(0, 80)).astype(np.uint64) % np.uint64(500) for _ in range(400)]
    index = toxicity_neighbours.BlockMaxIndex.build(list(range(400)), rng.integers(0, 2, 400), hashes)
    assert set(index.terms.tolist()) == set(np.concatenate(hashes).tolist())
    index = pickle.loads(pickle.dumps(index))
    weights = np.zeros((len(index.terms), 400))
    for t in range(len(index.terms)):
        own = slice(index.pointers[t, 0], index.pointers[t, -1])
        weights[t, index.members[own]] = index.weights[own]
    for term, weight in index.vectors(np.concatenate(hashes), np.cumsum([0, *map(len, hashes)])):
        every = np.sort(weight @ weights[term])[::-1][:20]
        assert np.allclose(index.nearest(term, weight, 20)[1], every[every > 0])


def test_word_pairs_are_sent_in_small_batches():
    words = np.arange(10**6, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    held = [(words, words[::-1].copy(), np.ones(len(words), dtype=np.int64))] * 2
    batches = list(language_model._packed(held, bits=7))
    assert not held and len(batches) >= 4
    assert max(b.nbytes for b in batches) < 6_000_000  # all pairs take 20 MB
    assert sum(len(x) for b in batches for x in b["word"].to_pylist()) == 8 * len(words)
    assert sum(np.frombuffer(x, dtype=np.uint32).sum() for b in batches for x in b["count"].to_pylist()) == 2 * len(words)
    buckets = [x for b in batches for x in b["bucket"].to_pylist()]
    assert buckets == sorted(set(buckets))
