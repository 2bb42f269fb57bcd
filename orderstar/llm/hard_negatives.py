"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are inner products of integer vectors, and the best rows are found by Fagin's threshold algorithm. All rows are
dealt out to shards. A shard keeps one list per dimension, sorted by that component. For a query, the lists are read
from their high end where its own component is positive, and from their low end where it is negative. Each row met is
scored in full. No row that is still unmet can score more than the sum of the last components read, weighted by the
query: its threshold. A window of scores is settled once so many rows in it score more than the threshold.

Queries are copied to every shard and streamed past it, so memory is bounded by one shard, however many queries there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from orderstar.sources.tables import stored


#: Most values (rows times dimensions) of a shard, and its rows while there are fewer shards than cores.
SHARD_VALUES = 1 << 22
SMALL_SHARD_ROWS = 4096
#: Queries that are answered side by side.
BLOCK = 64
#: Entries of each sorted list that the first round reads; every further round reads four times as many.
FIRST_DEPTH = 16

_ANY = 1 << 62
_WINDOWS = "array<struct<low:long,high:long>>"


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """The rows of a list column as a matrix; short vectors end in zeros."""
    lengths = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == dims).all():
        return values.reshape(-1, dims)
    matrix = np.zeros((len(lengths), dims))
    row = np.repeat(np.arange(len(lengths)), lengths)
    matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return matrix


class Shard:
    """Some rows with their sorted lists; rows are in the order that breaks ties."""

    def __init__(self, labels: np.ndarray, vectors: np.ndarray):
        self.labels, self.vectors = labels, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)

    def best(self, labels: np.ndarray, vectors: np.ndarray, windows: list[list[tuple[int, int]]], k: int, same_label: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Query, window, rows and scores of the first `k` rows in each window of scores, for a block of queries."""
        rows, dims = self.vectors.shape
        width = max(map(len, windows))
        low, high = (np.array([[w[i] for w in own] + [(1, 0)[i]] * (width - len(own)) for own in windows], dtype=np.float64) for i in (0, 1))
        scores = np.full((len(vectors), rows), -np.inf)
        met = np.zeros(rows, dtype=bool)
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        rising, falling = np.flatnonzero(up.any(axis=0)), np.flatnonzero(down.any(axis=0))
        done, depth = 0, FIRST_DEPTH
        while True:
            depth = min(depth, rows)
            seen = np.zeros(rows, dtype=bool)
            seen[self.order[rows - depth : rows - done, rising]] = True
            seen[self.order[done:depth, falling]] = True
            new = np.flatnonzero(seen & ~met)
            met[new] = True
            found = vectors @ self.vectors[new].T
            found[(self.labels[new] == labels[:, None]) != same_label] = -np.inf
            scores[:, new] = found
            if depth == rows:
                threshold = np.full(len(vectors), -np.inf)
            else:
                threshold = up @ self.sorted[rows - depth] + down @ self.sorted[depth - 1]
            floor = np.maximum(threshold[:, None], low - 1)  # scores are whole numbers
            above = np.stack([((scores > floor[:, [w]]) & (scores <= high[:, [w]])).sum(axis=1) for w in range(width)], axis=1)
            if ((above >= k) | (threshold[:, None] < low)).all():
                break
            done, depth = depth, 4 * depth
        for q, own in enumerate(windows):
            for w in range(len(own)):
                inside = np.flatnonzero((scores[q] > floor[q, w]) & (scores[q] <= high[q, w]))
                first = inside[np.argsort(-scores[q, inside], kind="stable")[:k]]
                if len(first):
                    yield q, w, first, scores[q, first]


def best_in_windows(rows: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first `k` rows by score in each of a query's windows: `query`, `window` (from 0), `rank` (from 1), `id`, `score`.

    `rows` has `id`, `label` and `vector` (whole numbers as doubles); `queries` has the same and `windows`, bounds of
    scores, both included. Rows of the query's label take part if `same_label`, else all others; the row with the
    query's id never does. Higher scores come first, then smaller ids. Scores are exact below 2**53.
    """
    size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    count, dims = size[0], max(size[1] or 1, 1)
    spread = min(rows.sparkSession.sparkContext.defaultParallelism, -(-count // SMALL_SHARD_ROWS))
    shards = max(1, spread, -(-count * dims // SHARD_VALUES))
    own = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "id", "label", "vector", F.lit(None).cast(_WINDOWS).alias("windows"))
    asked = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(True).alias("asks"), "id", "label", "vector", "windows")
    id_type = rows.schema["id"].dataType.simpleString()

    def answer(index: Shard, ids: pa.Array, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        place = {x: i for i, x in enumerate(ids.to_pylist())}
        for at in range(0, batch.num_rows, BLOCK):
            block = batch.slice(at, BLOCK)
            windows = [[(w["low"], w["high"]) for w in own] for own in block["windows"].to_pylist()]
            labels = np.array(block["label"].to_pylist(), dtype=object)
            # one more than asked for, as the query itself may be among them
            found = list(index.best(labels, _matrix(block["vector"], dims), windows, k + 1, same_label))
            names = block["id"].to_pylist()
            found = [(q, w, r[keep], s[keep]) for q, w, r, s in found for keep in [r != place.get(names[q], -1)]]
            if found:
                of = np.repeat([f[0] for f in found], [len(f[2]) for f in found])
                window = np.repeat([f[1] for f in found], [len(f[2]) for f in found])
                hits = np.concatenate([f[2] for f in found])
                score = np.concatenate([f[3] for f in found]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [block["id"].take(pa.array(of)), pa.array(window.astype(np.int32)), ids.take(pa.array(hits)), pa.array(score)],
                    ["query", "window", "id", "score"],
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, index = None, [], None
        for batch in batches:
            key = 2 * batch["shard"].to_numpy() + batch["asks"].to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                if key[a] // 2 != shard:
                    shard, held, index = key[a] // 2, [], None
                part = batch.slice(a, b - a)
                if key[a] % 2 == 0:
                    held.append(part)
                    continue
                if index is None and held:
                    table = pa.Table.from_batches(held).combine_chunks()
                    held, ids = [], table["id"].chunk(0)
                    index = Shard(np.array(table["label"].to_pylist(), dtype=object), _matrix(table["vector"].chunk(0), dims))
                if index is not None:
                    yield from answer(index, ids, part)

    dealt = own.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks", "id")
    found = dealt.mapInArrow(run, f"query {id_type}, window int, id {id_type}, score long")
    order = Window.partitionBy("query", "window").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "window", "rank", "id", "score")


def whole_numbers(vector: Column, factor: int) -> Column:
    """Each component times `factor`, rounded down; null for a vector that is null or has a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("double")))


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100
) -> DataFrame:
    """Hard negatives of every anchor and positive, one per row.

    `rows` has `id`, `label` and `vector` (whole numbers, see `whole_numbers`); those with a null take no part, and of
    rows that repeat an id only one does. Anchors are the rows where `is_anchor` holds. Its `positives` best other rows
    of the same label are an anchor's positives. The negatives of a positive are the `negatives` best rows of other
    labels that score `least_percent` to `most_percent` of its score. Shorter vectors count as ending in zeros. Returns
    `anchor_id`, `positive_id`, `rank` (from 1), `negative_id`, `positive_score` and `negative_score`; an anchor
    without positives or negatives has no row. Other columns of `rows` play no part.
    """
    usable = rows.select("id", "label", "vector", is_anchor.alias("anchor")).where("id is not null and label is not null and vector is not null")
    usable = stored(usable.groupBy("id").agg(F.min_by(F.struct("label", "vector", "anchor"), F.struct("label", "vector")).alias("row")).select("id", "row.*"), "vectors")
    rows, anchors = usable.drop("anchor"), usable.where("anchor").drop("anchor")
    everything = F.array(F.struct(F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high")))
    pairs = best_in_windows(rows, anchors.withColumn("windows", everything), positives, same_label=True)
    pairs = stored(pairs.select("query", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("window")), "positives")

    # 100 * score lies between the two percentages of the positive's score
    bounds = F.struct(
        "window",
        F.expr(f"({least_percent} * positive_score + pmod(-{least_percent} * positive_score, 100)) div 100").alias("low"),
        F.expr(f"({most_percent} * positive_score - pmod({most_percent} * positive_score, 100)) div 100").alias("high"),
    )
    asked = pairs.groupBy(F.col("query").alias("id")).agg(F.transform(F.array_sort(F.collect_list(bounds)), lambda w: F.struct(w["low"], w["high"])).alias("windows"))
    found = best_in_windows(rows, anchors.join(asked.withColumn("windows", F.col("windows").cast(_WINDOWS)), "id"), negatives, same_label=False)
    return found.join(pairs, ["query", "window"]).select(
        F.col("query").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
