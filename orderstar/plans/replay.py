"""Replaying the feed batch by batch for the insert-only customer dimension, as one set-based job.

Replaying day by day means: files are grouped into batches by the date of their
modification time; after each batch the curated rows over all files so far are
computed and their new customers inserted.  A customer's key then depends only
on the first batch in which one of its rows was curated, and keys grow with that
batch.

Running ~1,000 sequential jobs would not scale, so the same result is computed in
one pass.  A paid and delivered row of file ``f`` (batch ``b_f``) is curated after
batch ``b`` exactly while ``f`` is the newest qualifying delivery of its market-day
among batches up to ``b``; it therefore first appears at ``b_f`` if and only if no
file of the same market-day in batches up to ``b_f`` is newer.  Per market-day and
batch only one row (the batch's newest time) is needed to test that, and the
running maximum over batches is a window over those few rows.  A customer's first
batch is the earliest batch of its curated rows; keys are then numbered in
(first batch, bucket, natural key) order so that earlier batches get smaller keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.markets import MARKETS
from orderstar.operators.joins import broadcast_if_small
from orderstar.plans.curate import candidates
from orderstar.plans.dimensions import CUSTOMER

_BATCH = "first_batch"


def first_curated_batch(loaded: DataFrame, markets=None) -> DataFrame:
    """Curation candidates that are curated at their own file's batch, with that batch date."""
    markets = list(markets or MARKETS.values())
    rows = candidates(loaded, markets).withColumn("batch", F.to_date("file_modified"))
    per_batch = rows.groupBy("market", "order_dt", "batch").agg(F.max("file_modified").alias("_batch_newest"))
    running = Window.partitionBy("market", "order_dt").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    newest_so_far = per_batch.withColumn("_newest_so_far", F.max("_batch_newest").over(running)).select(
        "market", "order_dt", "batch", "_newest_so_far"
    )
    # One row per market-day and batch: broadcast after a size check, else a shuffle join.
    joined = rows.join(broadcast_if_small(newest_so_far), ["market", "order_dt", "batch"])
    return joined.filter(F.col("file_modified") == F.col("_newest_so_far")).drop("_newest_so_far")


def replay_customer_keys(loaded: DataFrame, markets=None, buckets: int = 64) -> DataFrame:
    """The customer dimension a day-by-day replay builds, with each member's first batch."""
    markets = list(markets or MARKETS.values())
    region = None
    for m in markets:
        region = F.when(F.col("market") == m.code, F.lit(m.region)) if region is None else region.when(
            F.col("market") == m.code, F.lit(m.region)
        )
    curated = first_curated_batch(loaded, markets).select(
        "customer_name", "contact_no", "shipping_address", F.col("market").alias("country"), region.alias("region"), "batch"
    )
    natural = list(CUSTOMER.natural_key)
    members = curated.groupBy(*natural).agg(F.min("batch").alias(_BATCH))
    # Keys ordered by first batch: per (batch, bucket) sizes are tiny (batches x buckets rows).
    bucketed = members.withColumn("_b", F.pmod(F.xxhash64(*natural), F.lit(buckets)).cast("int"))
    sizes = bucketed.groupBy(_BATCH, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_BATCH, "_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_BATCH, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = bucketed.withColumn(
        "_rn",
        F.row_number().over(Window.partitionBy(_BATCH, "_b").orderBy(*[F.col(c).asc_nulls_first() for c in natural])),
    )
    keyed = numbered.join(F.broadcast(offsets), [_BATCH, "_b"]).withColumn(
        CUSTOMER.key, (F.col("_off") + F.col("_rn")).cast("bigint")
    )
    return keyed.select(CUSTOMER.key, *natural, _BATCH)
