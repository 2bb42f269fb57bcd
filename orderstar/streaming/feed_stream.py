"""Streaming loads: delivery files arrive over time and are applied micro-batch by micro-batch.

The source is a directory of staged-record files (one Parquet file per landed
delivery file, in the staged layout), read with Spark's file stream source:

* files are taken oldest modification time first, a bounded amount of data per
  trigger: deliveries are small, and a micro-batch costs much the same for ten as for
  ten thousand of them;
* ``maxFileAge`` is effectively unlimited, because a correction may carry a very
  old modification time and must still be loaded;
* the stream's checkpoint records which files were processed, so each file is
  processed once across restarts.

Every micro-batch goes through ``foreachBatch`` into idempotent warehouse writes:
the batch's load replaces its own ``load_id`` output (history last), and curated
rows and daily totals are recomputed for the (market, order month) partitions the
batch touches and replaced whole.  A batch that is re-run after a stop therefore
ends in the same state, with no lost or repeated rows.  No watermark is used:
corrections of any age must still replace a day's figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.markets import MARKETS
from orderstar.plans.curate import curate_into
from orderstar.plans.progress import Progress
from orderstar.schemas import STAGED_SCHEMA, USD_SUM
from orderstar.sources.load import load_feed, refresh_rates
from orderstar.sources.warehouse import Warehouse

# Files older than this (relative to the newest seen) would be ignored by the file source.
NO_AGE_LIMIT = "365000d"

# Files that one micro-batch takes, in bytes, unless their number is limited.
BATCH_BYTES = 1 << 30

# Tasks that look up the files of a micro-batch; Spark would start one for each file, and each reports to the driver.
LISTING_TASKS = 64
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def staged_file_stream(spark: SparkSession, staged_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return (
        spark.readStream.schema(STAGED_SCHEMA)
        .option(*limit)
        .option("maxFileAge", NO_AGE_LIMIT)
        .option("latestFirst", "false")
        .parquet(staged_dir)
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    conf = stream.sparkSession.conf
    before = conf.get(_LISTING)
    conf.set(_LISTING, str(LISTING_TASKS))
    try:
        query = (
            stream.writeStream.foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        conf.set(_LISTING, before)
    if query.exception() is not None:
        raise query.exception()


def load_stream(
    spark: SparkSession,
    staged_dir: str,
    wh: Warehouse,
    earlier_log: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Load every staged file not loaded before (by this warehouse or ``earlier_log``), one load per micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_feed(wh, batch, earlier_log=earlier_log)

    _run(staged_file_stream(spark, staged_dir, max_files_per_trigger), handle, wh.checkpoint("load_stream"))


def daily_totals_path(wh: Warehouse) -> str:
    return f"{wh.root}/consumption/daily_usd_totals"


def _replace_daily_totals(wh: Warehouse, touched: DataFrame) -> None:
    months = F.broadcast(touched.select(F.col("market").alias("country"), "order_month").distinct())
    curated = wh.read_curated().join(months, ["country", "order_month"], "left_semi")
    totals = curated.groupBy("country", "order_month", "order_dt").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("usd_total_order_amt").cast(USD_SUM).alias("usd_total")
    )
    wh.replace_partitions(totals, daily_totals_path(wh), ["country", "order_month"])


def curated_upsert_stream(
    spark: SparkSession,
    staged_dir: str,
    wh: Warehouse,
    raw_rates: DataFrame,
    with_daily_totals: bool = False,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep curated rows (and optionally daily totals) current as files stream in.

    Each batch is loaded, then every (market, order month) it touches is curated
    again from all rows loaded so far and replaced whole, which upserts each
    touched market-day with the rows of its newest delivery.  Loads that a stopped
    batch left unfinished are made up for by the next batch.
    """
    refresh_rates(wh, raw_rates)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_feed(wh, batch)
        progress = Progress(wh, "curated_stream_with_totals" if with_daily_totals else "curated_stream")
        touched = progress.months()
        if not touched.isEmpty():
            curate_into(wh, MARKETS.values(), touched=touched)
            if with_daily_totals:
                _replace_daily_totals(wh, touched)
        progress.finish()

    _run(staged_file_stream(spark, staged_dir, max_files_per_trigger), handle, wh.checkpoint("curated_stream"))


def read_daily_totals(wh: Warehouse) -> DataFrame:
    schema = "order_dt date, orders bigint, usd_total decimal(33,8), country string, order_month string"
    return wh.read(daily_totals_path(wh), _schema(schema)).select("country", "order_dt", "orders", "usd_total")


def _schema(ddl: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(ddl)
