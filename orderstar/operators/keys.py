"""Surrogate keys that continue above the keys already stored.

A global ``row_number`` would run in a single task, and
``monotonically_increasing_id`` depends on partitioning, so keys are built from a
fixed number of hash buckets of the natural key instead:

* every row gets ``bucket = pmod(xxhash64(natural key), buckets)``;
* bucket sizes are counted (map-side partial counts, one row per bucket), and
  each bucket's offset is the running total of the sizes before it;
* within its bucket a row is numbered by its natural key.

``key = start_after + offset(bucket) + number within bucket``.  Keys are dense
(1..n above ``start_after``), unique and deterministic for the same input and
bucket count, so a recomputed task reproduces the same keys.  Natural keys are
unique, so buckets are balanced and no single task receives a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_key_bucket"
_OFFSET = "_key_offset"
_NUMBER = "_key_number"


# Rows per bucket to aim for when the row count is known: a bucket is numbered in one task.
ROWS_PER_BUCKET = 2_000_000


def default_buckets(df: DataFrame, rows: int | None = None) -> int:
    """Four buckets per shuffle partition, and more when ``rows`` would make buckets large."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    buckets = max(64, 4 * partitions)
    if rows is not None:
        buckets = max(buckets, rows // ROWS_PER_BUCKET + 1)
    return buckets


def assign_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    key_name: str,
    start_after: int = 0,
    buckets: int | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Add ``key_name``: a dense unique bigint per row, starting at ``start_after + 1``.

    ``natural_key`` must identify rows uniquely; it orders rows within a bucket.
    ``rows``, when known, sizes the bucket count so that no bucket gets large.
    """
    nb = buckets or default_buckets(df, rows)
    cols = list(natural_key)
    bucketed = df.withColumn(_BUCKET, F.pmod(F.xxhash64(*cols), F.lit(nb)).cast("int"))
    # One row per bucket: bounded by the bucket count, so a single-partition running total is cheap.
    sizes = bucketed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_BUCKET, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias(_OFFSET))
    numbered = bucketed.withColumn(
        _NUMBER, F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in cols]))
    )
    keyed = numbered.join(F.broadcast(offsets), _BUCKET).withColumn(
        key_name, (F.lit(int(start_after)) + F.col(_OFFSET) + F.col(_NUMBER)).cast("bigint")
    )
    return keyed.drop(_BUCKET, _OFFSET, _NUMBER)


def max_key(df: DataFrame, key_name: str) -> int:
    """Largest stored key, 0 for an empty table (one scalar to the driver)."""
    row = df.agg(F.max(key_name).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0
