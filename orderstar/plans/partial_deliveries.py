"""Sales with and without the guard against correction deliveries that broke off.

A correction replaces a whole day, so one that breaks off would erase most of the day's sales. Curation can hold such
deliveries back (``least_share`` in :func:`orderstar.plans.curate.curate_into`); this shows what that saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.joins import broadcast_if_small
from orderstar.plans.curate import DELIVERY, curate
from orderstar.schemas import USD_SUM
from orderstar.sources.warehouse import Warehouse

#: A delivery with fewer rows than this share of the largest earlier one of its day is held back.
LEAST_SHARE = 0.5


def effect_of_held_deliveries(wh: Warehouse) -> DataFrame:
    """One row per held delivery: its size, and the day's stored sales against those it would have left."""
    found = F.max_by(F.struct("delivery_rows", "largest_rows"), "run_at").alias("found")
    held = wh.read_held_deliveries().groupBy(*DELIVERY).agg(found).select(F.col("market").alias("country"), "order_dt", "file_modified", "found.*")
    days = broadcast_if_small(held.select("country", "order_dt").distinct())
    source = wh.read_source().join(days.withColumnRenamed("country", "market"), ["market", "order_dt"], "left_semi")

    def totals(curated: DataFrame, suffix: str = "") -> DataFrame:
        of_day = curated.join(days, ["country", "order_dt"], "left_semi").groupBy("country", "order_dt")
        return of_day.agg(F.count(F.lit(1)).alias(f"orders{suffix}"), F.sum("usd_total_order_amt").cast(USD_SUM).alias(f"usd{suffix}"))

    compared = held.join(totals(wh.read_curated()), ["country", "order_dt"], "left")
    compared = compared.join(totals(curate(source, wh.read_rates()), "_unguarded"), ["country", "order_dt"], "left")
    return compared.select(
        "country", "order_dt", "file_modified", "delivery_rows", "largest_rows",
        F.coalesce("orders", F.lit(0)).alias("orders"), F.col("usd").alias("usd_total"),
        F.coalesce("orders_unguarded", F.lit(0)).alias("orders_unguarded"), "usd_unguarded",
    )
