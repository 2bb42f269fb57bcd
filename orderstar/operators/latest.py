"""Newest delivery per group.

Keeps every row whose version (the file modification time) equals the largest
version of its group; rows of older versions are dropped and ties all survive.
A ``rank() = 1`` window would put each group in one task, and one order day can
hold a large share of all rows, so the maximum is computed as a grouped aggregate
(partial aggregation map-side, one small row per group) and joined back.  The
group table is broadcast when its checked size allows; otherwise the join is a
shuffle join that adaptive execution can split on skewed groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small

_LATEST = "_latest_version"


def latest_versions(df: DataFrame, partition_by: Sequence[str], version: str) -> DataFrame:
    return df.groupBy(*partition_by).agg(F.max(version).alias(_LATEST))


def latest_delivery(
    df: DataFrame,
    partition_by: Sequence[str] = ("market", "order_dt"),
    version: str = "file_modified",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    versions_from: DataFrame | None = None,
) -> DataFrame:
    """Rows whose ``version`` is the newest of their ``partition_by`` group (groups with NULL keys are dropped).

    ``versions_from`` may supply the same rows in a cheaper form for computing the
    group maxima -- e.g. before de-duplication, since repeated rows cannot change a
    maximum -- so the size check does not repeat the expensive part of the plan.
    """
    keys = list(partition_by)
    source = versions_from if versions_from is not None else df
    latest = broadcast_if_small(latest_versions(source.select(*keys, version), keys, version), max_broadcast_rows)
    return df.join(latest, keys, "inner").filter(F.col(version) == F.col(_LATEST)).drop(_LATEST)


def partial_versions(df: DataFrame, partition_by: Sequence[str], version: str, least_share: float) -> DataFrame:
    """Versions with fewer rows than ``least_share`` of the largest earlier version of their group.

    One row each, with ``delivery_rows`` and ``largest_rows``. Rows are counted first, so the window sees one row per
    version. Groups with NULL keys are dropped.
    """
    keys = list(partition_by)
    sizes = df.dropna(subset=keys).groupBy(*keys, version).agg(F.count(F.lit(1)).alias("delivery_rows"))
    earlier = Window.partitionBy(*keys).orderBy(version).rowsBetween(Window.unboundedPreceding, -1)
    compared = sizes.withColumn("largest_rows", F.max("delivery_rows").over(earlier))
    return compared.where(F.col("delivery_rows") < F.col("largest_rows") * F.lit(least_share))
