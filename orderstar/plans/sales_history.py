"""Every version of each market-day's sales, with the time span in which it was current.

The curated table holds only the newest delivery of a day. To repeat an old report, this table keeps the paid and
delivered rows of all deliveries: a delivery is valid from its file time until that of the day's next one.

The table is stored by country and day. A new delivery, also one with an older file time, or a changed exchange rate
rewrites its own days and no others.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.markets import MARKETS, Market
from orderstar.operators.joins import broadcast_if_small
from orderstar.plans.curate import candidates, curated_layout
from orderstar.plans.progress import Progress
from orderstar.schemas import CURATED_SCHEMA
from orderstar.sources.warehouse import Warehouse

HISTORY_SCHEMA = T.StructType(
    CURATED_SCHEMA.fields
    + [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_row", T.LongType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
    ]
)


def sales_versions(loaded: DataFrame, rates: DataFrame, markets: Iterable[Market] | None = None) -> DataFrame:
    """All deliveries' curated rows with ``valid_from`` and ``valid_to``, NULL for the current ones."""
    markets = list(markets or MARKETS.values())
    rows = candidates(loaded, markets)
    # One row per delivery of a day; files of the same time are one delivery.
    deliveries = rows.select("market", "order_dt", "file_modified").distinct()
    following = F.lead("file_modified").over(Window.partitionBy("market", "order_dt").orderBy("file_modified"))
    spans = broadcast_if_small(deliveries.withColumn("valid_to", following))
    versions = rows.join(spans, ["market", "order_dt", "file_modified"]).withColumnRenamed("file_modified", "valid_from")
    return curated_layout(versions, rates, markets, also=["file_path", "file_row", "valid_from", "valid_to"])


def history_path(wh: Warehouse) -> str:
    return f"{wh.root}/curated/sales_history"


def update_history(wh: Warehouse) -> int:
    """Bring the stored history up to date with all loads and rates; returns how many market-days were rewritten."""
    progress = Progress(wh, "sales_history")
    days = progress.days()
    count, first, last = days.agg(F.count(F.lit(1)), F.min("order_dt"), F.max("order_dt")).first()
    if count:
        # The range lets Parquet statistics skip other days; the join then takes exactly the touched ones.
        touched = wh.read_source().where(F.col("order_dt").between(first, last)).join(F.broadcast(days), ["market", "order_dt"], "left_semi")
        wh.replace_partitions(sales_versions(touched, wh.read_rates()), history_path(wh), ["country", "order_dt"])
    progress.finish()
    return count


def stored_history(wh: Warehouse) -> DataFrame:
    return wh.read(history_path(wh), HISTORY_SCHEMA).select(*HISTORY_SCHEMA.names)


def sales_as_of(history: DataFrame, time: str) -> DataFrame:
    """The curated rows as they stood at a time, over all files that had arrived by then."""
    at = F.lit(time).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.isnull("valid_to") | (F.col("valid_to") > at))).select(*CURATED_SCHEMA.names)
