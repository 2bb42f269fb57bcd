"""Join helpers: null-safe key matching and size-checked broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows and in bytes, that is broadcast after its size has been checked.
DEFAULT_BROADCAST_ROWS = 500_000
DEFAULT_BROADCAST_BYTES = 100_000_000


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], right_keys: Sequence[str] | None = None) -> Column:
    """``left.k <=> right.k`` for every key: NULL matches NULL."""
    right_keys = list(right_keys or keys)
    cond = None
    for lk, rk in zip(keys, right_keys):
        c = left[lk].eqNullSafe(right[rk])
        cond = c if cond is None else cond & c
    return cond


def anti_join_keys(df: DataFrame, existing: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Rows of ``df`` whose key matches no row of ``existing`` (NULL equal to NULL unless ``null_safe=False``)."""
    other = existing.select(*[F.col(k).alias(f"_x_{k}") for k in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(other[f"_x_{k}"]) if null_safe else (df[k] == other[f"_x_{k}"])
        cond = c if cond is None else cond & c
    return df.join(other, cond, "left_anti")


def _row_bytes(df: DataFrame) -> Column:
    """About what a row takes: 16 bytes a column, and the length of its texts."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind in ("string", "binary")]
    return sum(texts, F.lit(16 * len(df.columns)))


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only after measuring it; beyond either limit leave the join to a shuffle.

    A small side stays persisted so that measuring and broadcasting share one
    computation; a large side is released again and joined with a shuffle join,
    which adaptive execution can split on skewed keys.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows, size = cached.agg(F.count(F.lit(1)), F.sum(_row_bytes(cached))).first()
    if rows <= max_rows and (size or 0) <= max_bytes:
        return F.broadcast(cached)
    cached.unpersist()
    return df
