"""Limits and ranked top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def limit_rows(df: DataFrame, columns: Sequence[str], n: int, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``n`` rows of a projection; ordered first when ``order_by`` is given (a top-n sort)."""
    out = df.select(*columns)
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by a total order (``row_number``).

    Spark plans the rank filter as a per-partition group limit before the shuffle,
    so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)
