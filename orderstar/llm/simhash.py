"""Near-duplicate texts by SimHash, found by meeting in the middle.

Every fingerprint emits its variants, the values within half the allowed distance; two fingerprints that are close
enough share a variant. Distances of odd length need one longer half: flipping one bit changes the parity of the
number of ones, so fingerprints an odd distance apart differ in parity, and only even ones emit the longer half.
Of three differing bits two lie in one half of the word, so variants with two flipped bits need flip only bits of
one half. That makes 1,057 variants for an even fingerprint and 65 for an odd one at a distance of 3.

Variants are shuffled by hash into buckets of bounded size. Texts with one fingerprint are a single fingerprint
there, and no variant can have more fingerprints than there are values around it, so copies never pile up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.words import LOWER, Piece, lean_pieces
from orderstar.operators.components import connected_components
from orderstar.sources.tables import stored

#: Variants that one bucket holds on average; a task sorts one bucket at a time.
BUCKET_VARIANTS = 1_000_000
#: Fingerprints whose variants are made at once.
CHUNK = 512
#: Shingles that are hashed at once.
SLICE = 16_384


def piece_fingerprints(piece: Piece, shingle_words: int, seed: int = 42) -> np.ndarray:
    """The 64-bit SimHash of each text: bits set in over half of the XXH64 values of its word shingles.

    Words are lower-cased (A to Z) and joined by single spaces; shingles count as often as they occur. A text with
    fewer words is one shingle, and a text without words has fingerprint zero. Shingles are taken some thousand at a
    time, so a long text needs little more memory than a short one.
    """
    words = piece.word_bounds()
    count = np.diff(words)
    shingles = np.where(count > 0, np.maximum(count - shingle_words + 1, 1), 0)
    bounds = np.append(0, np.cumsum(shingles))
    ones = np.zeros((piece.rows, 64), dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, int(bounds[-1]), SLICE):
        index = np.arange(at, min(at + SLICE, bounds[-1]))
        row = np.searchsorted(bounds, index, side="right") - 1
        left = words[row] + index - bounds[row]
        right = np.minimum(left + shingle_words, words[row + 1]) - 1
        text, starts, ends = piece.joined(np.arange(left[0], right[-1] + 1))
        text = LOWER[text].tobytes()
        spans = zip(starts[left - left[0]].tolist(), ends[right - left[0]].tolist())
        hashes = np.fromiter((digest(text[a:b], seed) for a, b in spans), np.uint64, len(index))
        head = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        ones[row[head]] += np.add.reduceat(bits, head, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > shingles[:, None], axis=1).view(np.uint64).ravel()


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """Columns `id` and `fingerprint` (a signed long with the fingerprint's bits); a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [piece_fingerprints(p, shingle_words) for p in lean_pieces(batch["text"])]
            prints = np.concatenate([np.zeros(0, dtype=np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints)], ["id", "fingerprint"])

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, fingerprint long")


def flips(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit masks that odd and even fingerprints apply to themselves, those with fewer bits first."""
    one = [1 << i for i in range(64)]
    two = [1 << (i + h) | 1 << (j + h) for h in (0, 32) for i, j in combinations(range(32), 2)]
    odd = [0, *(one if max_distance >= 2 else [])]
    even = [0, *(one if max_distance >= 1 else []), *(two if max_distance >= 3 else [])]
    return np.array(odd, dtype=np.uint64), np.array(even, dtype=np.uint64)


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links `a`, `b` between distinct fingerprints at most `max_distance` bits apart.

    `prints` has one column of distinct fingerprints. Of the fingerprints that meet in a variant, the nearest to it
    is linked to each other one within the distance. The rest of the pairs there are linked through it, or, if they
    are within the distance without it, meet in another variant; so the links connect all that should be connected.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")
    odd, even = flips(max_distance)
    name = prints.columns[0]
    buckets = max(1, prints.count() * (len(odd) + len(even)) // 2 // BUCKET_VARIANTS)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch[0].to_numpy(zero_copy_only=False).view(np.uint64)
            parity = np.bitwise_count(own) & 1
            for masks, group in ((odd, own[parity == 1]), (even, own[parity == 0])):
                for at in range(0, len(group), CHUNK):
                    chunk = group[at : at + CHUNK]
                    variants = (chunk[:, None] ^ masks).ravel()
                    bucket = ((variants * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(buckets)
                    order = np.argsort(bucket, kind="stable")
                    of, mask = np.divmod(order, len(masks))
                    ends = np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))
                    filled = np.flatnonzero(np.diff(ends, prepend=0))
                    parts = [slice(ends[b - 1] if b else 0, ends[b]) for b in filled]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(filled.astype(np.int32)),
                            pa.array([chunk[of[p]].tobytes() for p in parts], pa.binary()),
                            pa.array([mask[p].astype(np.uint16).tobytes() for p in parts], pa.binary()),
                        ],
                        ["bucket", "prints", "masks"],
                    )

    def meet(table: pa.Table) -> pa.Table:
        own = np.frombuffer(b"".join(table["prints"].to_pylist()), dtype=np.uint64)
        # odd masks are a beginning of the even ones, so one list serves both
        mask = np.frombuffer(b"".join(table["masks"].to_pylist()), dtype=np.uint16)
        variant = own ^ even[mask] if len(even) >= len(odd) else own ^ odd[mask]
        order = np.argsort(variant)
        same = variant[order[1:]] == variant[order[:-1]]
        order = order[np.append(same, False) | np.append(False, same)]
        own, variant, mask = own[order], variant[order], mask[order]
        order = np.lexsort((own, np.bitwise_count(even[mask]), variant))
        own, variant = own[order], variant[order]
        new = np.append(True, variant[1:] != variant[:-1])[: len(variant)]
        centre = own[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(own) else own
        linked = (centre != own) & (np.bitwise_count(centre ^ own) <= max_distance)
        pairs = np.unique(np.stack([centre[linked], own[linked]], axis=1), axis=0).view(np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    emitted = prints.select(F.col(name).cast("long")).mapInArrow(emit, "bucket int, prints binary, masks binary")
    return emitted.groupBy("bucket").applyInArrow(meet, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """One row per row of `docs`: `id`, `fingerprint` (16 hex digits) and `component_id`.

    `component_id` is the smallest id that can be reached over fingerprints at most `max_distance` bits apart, the
    text's own included. Null and empty texts have fingerprint zero and are linked like any other. Rows that repeat
    an id are fingerprinted each for itself; a null id is never a component's id unless all its ids are null. Other
    columns of `docs` play no part, whatever their names.
    """
    prints = stored(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(close_fingerprints(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    owners = stored(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(owners, "fingerprint").select(
        "id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
