"""Toxicity by the nearest labelled documents, with exact cosine of weighted TF-IDF vectors over a block-max inverted index.

The index holds a bounded sample of labelled documents, in blocks. For each term and block it knows the largest weight,
so a text's best possible cosine in a block is known before any document of it is scored. The blocks with the best
bounds are scored first, then only those whose bound beats the last neighbour found; the neighbours are exact. They
vote with their cosines, and the vote is calibrated on the examples themselves, each without its own vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.labelled import Calibration, class_sizes, sample
from orderstar.llm.words import IS_SPACE, pieces

#: Labelled documents of each class in the index.
EXAMPLES_PER_CLASS = 2000
NEIGHBOURS = 20
BLOCK = 64

_SEPARATES = IS_SPACE.copy()
_SEPARATES[[b for b in range(128) if not chr(b).isalnum()]] = True


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All integers of the ranges, one after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _by_block(term: np.ndarray, member: np.ndarray, weight: np.ndarray, terms: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the postings of each term and block start and end, and their largest weight."""
    blocks = -(-n // BLOCK)
    slot = term * blocks + member // BLOCK
    most = np.zeros(terms * blocks)
    np.maximum.at(most, slot, weight)
    bounds = np.searchsorted(slot, np.arange(terms * blocks + 1))
    pointers = np.lib.stride_tricks.sliding_window_view(bounds, blocks + 1)[::blocks] if terms else np.zeros((0, blocks + 1), dtype=np.int64)
    return np.ascontiguousarray(pointers), most.reshape(terms, blocks)


@dataclass
class BlockMaxIndex:
    terms: np.ndarray  # hashes, sorted
    idf: np.ndarray  # times the emphasis on terms that tell the classes apart
    ids: list
    labels: np.ndarray
    pointers: np.ndarray  # postings of term t in block b: pointers[t, b] to pointers[t, b + 1]
    most: np.ndarray  # largest weight by term and block
    members: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(cls, ids: list, labels: np.ndarray, hashes: list[np.ndarray]) -> BlockMaxIndex:
        """`hashes` has the words of each example, `labels` its class, 0 or 1."""
        n = len(ids)
        owner = np.repeat(np.arange(n), [len(h) for h in hashes])
        pairs = np.stack([np.concatenate([np.zeros(0, dtype=np.uint64), *hashes]), owner.astype(np.uint64)], axis=1)
        pairs, counts = np.unique(pairs, axis=0, return_counts=True)
        terms, term, holders = np.unique(pairs[:, 0], return_inverse=True, return_counts=True)
        member = pairs[:, 1].astype(np.int64)
        ones = np.bincount(term, labels[member], minlength=len(terms))
        n1 = max(1, int(labels.sum()))
        n0 = max(1, n - n1)
        # in standard errors; without this emphasis, texts would mostly be alike that share a subject
        share = (holders + 1) / (n + 2)
        difference = np.abs(ones / n1 - (holders - ones) / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
        idf = (np.log((1 + n) / (1 + holders)) + 1e-9) * (1 + difference)
        weight = (1 + np.log(counts)) * idf[term]
        norm = np.sqrt(np.bincount(member, weight**2, minlength=n))
        weight = weight / norm[member]
        return cls(terms, idf, ids, labels, *_by_block(term, member, weight, len(terms), n), member, weight)

    def __getstate__(self) -> dict:
        """Without the tables by term and block, which are large, mostly empty and quickly made again."""
        sizes = self.pointers[:, -1] - self.pointers[:, 0]
        return {k: v for k, v in self.__dict__.items() if k not in ("pointers", "most")} | {"sizes": sizes}

    def __setstate__(self, state: dict) -> None:
        term = np.repeat(np.arange(len(state["terms"])), state.pop("sizes"))
        self.__dict__.update(state)
        self.pointers, self.most = _by_block(term, self.members, self.weights, len(self.terms), len(self.ids))

    def vectors(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Terms and normalised weights of each text, of which text i has the words bounds[i] to bounds[i + 1]."""
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        term = np.searchsorted(self.terms, hashes)
        known = np.append(self.terms, 0)[term] == hashes
        keys, counts = np.unique(rows[known] * (len(self.terms) + 1) + term[known], return_counts=True)
        row, term = np.divmod(keys, len(self.terms) + 1)
        weight = (1 + np.log(counts)) * self.idf[term]
        edges = np.searchsorted(row, np.arange(len(bounds)))
        for a, b in zip(edges[:-1], edges[1:]):
            yield term[a:b], weight[a:b] / (np.sqrt((weight[a:b] ** 2).sum()) or 1)

    def _score(self, term: np.ndarray, weight: np.ndarray, blocks: np.ndarray, scores: np.ndarray) -> None:
        starts, ends = self.pointers[term][:, blocks], self.pointers[term][:, blocks + 1]
        at = _ranges(starts.ravel(), ends.ravel())
        by = np.repeat(weight, (ends - starts).sum(axis=1))
        scores += np.bincount(self.members[at], by * self.weights[at], minlength=len(scores))

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the largest cosines above 0, best first; of equal ones, the first in the index."""
        scores = np.zeros(len(self.ids))
        bound = weight @ self.most[term]
        order = np.argsort(-bound, kind="stable")
        first = order[: -(-2 * k // BLOCK)]
        self._score(term, weight, first, scores)
        last = np.partition(scores, -k)[-k] if len(scores) > k else 0.0
        rest = order[len(first) :]
        rest = rest[bound[rest] >= max(last - 1e-12, 1e-300)]
        if len(rest):
            self._score(term, weight, rest, scores)
        best = np.argsort(-scores, kind="stable")[:k] if len(scores) <= k else None
        if best is None:
            last = np.partition(scores, -k)[-k]
            best = np.flatnonzero(scores >= last)
            best = best[np.argsort(-scores[best], kind="stable")][:k]
        best = best[scores[best] > 0]
        return best, scores[best]

    def vote(self, best: np.ndarray, cosine: np.ndarray) -> float:
        """Share of label 1 among the neighbours by cosine, with one neighbour's worth of doubt."""
        doubt = 0.1
        return float(((cosine * self.labels[best]).sum() + doubt / 2) / (cosine.sum() + doubt))


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    examples_per_class: int = EXAMPLES_PER_CLASS,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """`id`, `score` (0 to 1, probability of label 1) and `evidence` (ids of the three nearest examples) of every document.

    `labels` has the columns `id` and `label`; null ids and labels are ignored. Null and empty texts, and texts
    without a term of the index, have no neighbours and get the score of an even vote. Rows that repeat an id are
    scored each for itself; other columns play no part.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in pieces(batch["text"], _SEPARATES):
                own = batch.slice(p.first, p.rows)
                lists = pa.ListArray.from_arrays(pa.array(p.word_bounds().astype(np.int32)), pa.array(p.hashes().view(np.int64)))
                yield pa.RecordBatch.from_arrays([own["id"], own["label"], lists], ["id", "label", "words"])

    chosen = docs.where("text is not null").join(F.broadcast(sample(labels, examples_per_class)), "id").select("id", F.col("label").cast("int").alias("label"), "text")
    examples = chosen.mapInArrow(words, f"id {id_type}, label int, words array<long>").orderBy("label", "id").toArrow()
    hashes = [np.array(x.as_py(), dtype=np.int64).view(np.uint64) for x in examples["words"]]
    marks = np.array(examples["label"].to_pylist(), dtype=np.int64)
    index = BlockMaxIndex.build(examples["id"].to_pylist(), marks, hashes)
    votes = []
    bounds = np.cumsum([0, *map(len, hashes)])
    for own, (term, weight) in enumerate(index.vectors(np.concatenate([np.zeros(0, dtype=np.uint64), *hashes]), bounds)):
        best, cosine = index.nearest(term, weight, neighbours + 1)
        others = best != own
        votes.append(index.vote(best[others][:neighbours], cosine[others][:neighbours]))
    calibrate = Calibration.fit(np.array(votes), marks, class_sizes(labels))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for p in pieces(batch["text"], _SEPARATES):
                raw, evidence = [], []
                for term, weight in index.vectors(p.hashes(), p.word_bounds()):
                    best, cosine = index.nearest(term, weight, neighbours)
                    raw.append(index.vote(best, cosine))
                    evidence.append([index.ids[i] for i in best[:3]])
                own = batch["id"].slice(p.first, p.rows)
                yield pa.RecordBatch.from_arrays([own, pa.array(calibrate(np.array(raw))), pa.array(evidence, pa.list_(own.type))], ["id", "score", "evidence"])

    return docs.mapInArrow(run, f"id {id_type}, score double, evidence array<{id_type}>")
