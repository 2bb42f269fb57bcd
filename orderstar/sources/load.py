"""Loading staged records into the warehouse's source table.

One call is one load: it takes staged records (from the readers, the staged-feed
table or one streaming micro-batch), skips files that an earlier load already
took, parses the rest, keys the good rows above the stored keys and writes, for
its own ``load_id``:

* the typed rows to ``source/sales/load_id=<n>/market=<m>``;
* the failing field values to ``audit/rejects/load_id=<n>``;
* one history row per file to ``audit/load_history/load_id=<n>``, last.

History is written last, so a load that stops midway has no history; the next
call takes the same ``load_id`` and its plain overwrite replaces the partial
output.  Keys continue above the largest key of *earlier* loads, so a retried load
gets the same keys again.

Whole records are written where they were read, without a shuffle.  A record's key
follows from its file and its position there, and only files that were staged more than
once are searched for repeated records.
"""

from __future__ import annotations

import logging

from collections.abc import Iterable
from dataclasses import dataclass

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.markets import Market
from orderstar.operators.joins import broadcast_if_small
from orderstar.operators.keys import max_key
from orderstar.schemas import SOURCE_COLUMNS
from orderstar.sources.feed import distinct_records, file_reconcile, first_errors, loaded_rows, parse_records, reject_rows
from orderstar.sources.rates import RateFileError, load_rates

from orderstar.sources.warehouse import HISTORY_SCHEMA, LOADED_STATUSES, Warehouse

log = logging.getLogger(__name__)

# Records that one task of a load writes, about.
ROWS_PER_TASK = 1_000_000


@dataclass
class LoadResult:
    load_id: int
    files: int
    loaded_any: bool


def loaded_files(wh: Warehouse, earlier_log: DataFrame | None = None) -> DataFrame:
    """Paths already loaded (fully or partly) by this warehouse or by an earlier system's log."""
    done = wh.read_history().filter(F.col("status").isin(*LOADED_STATUSES)).select("file_path")
    if earlier_log is not None:
        done = done.unionByName(
            earlier_log.filter(F.col("status").isin(*LOADED_STATUSES)).select("file_path")
        )
    return done.distinct()


def not_yet_loaded(wh: Warehouse, files: DataFrame, earlier_log: DataFrame | None = None) -> DataFrame:
    """Rows of ``files`` (with ``file_path`` and ``file_modified``) whose file is still to be loaded.

    A file of which nothing loaded is tried again once its modification time has changed.
    """
    failed = wh.read_history().filter(F.col("status") == "LOAD_FAILED").select("file_path", F.col("file_modified").alias("_tried")).distinct()
    unchanged = (files["file_path"] == failed["file_path"]) & files["file_modified"].eqNullSafe(failed["_tried"])
    return files.join(loaded_files(wh, earlier_log), "file_path", "left_anti").join(failed, unchanged, "left_anti")


def file_positions(records: DataFrame) -> DataFrame:
    """Per file: ``records``, how many different ``positions`` they have, and ``keys_before``, the positions of the files before it.

    Positions are marked in bitmaps, which Spark merges map-side, so no record goes through the shuffle.
    """
    at = F.col("file_row")
    marked = records.groupBy("file_path", F.bitmap_bucket_number(at).alias("part")).agg(
        F.count(at).alias("records"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(at))).alias("positions"),
        F.min(at).alias("first"),
        F.max(at).alias("last"),
    )
    files = marked.groupBy("file_path").agg(
        F.sum("records").alias("records"), F.sum("positions").alias("positions"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    span = F.coalesce(F.col("last") - F.col("first") + 1, F.lit(0))
    # One row per file, so a single-partition running total is cheap.
    before = F.sum(span).over(Window.orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1))
    return files.select("file_path", "records", "positions", "first", span.alias("span"), F.coalesce(before, F.lit(0)).alias("keys_before"))


def without_copies(records: DataFrame, files: DataFrame) -> DataFrame:
    """``records`` with each (file, position) once; only the records of files that have repeats are compared."""
    repeated = broadcast_if_small(files.where("records > positions").select("file_path"))
    if repeated.isEmpty():
        return records
    once = distinct_records(records.join(repeated, "file_path", "left_semi")).persist(StorageLevel.MEMORY_AND_DISK)
    return records.join(repeated, "file_path", "left_anti").unionByName(once)


def load_feed(
    wh: Warehouse,
    staged: DataFrame,
    markets: Iterable[Market] | None = None,
    earlier_log: DataFrame | None = None,
) -> LoadResult:
    """Load the not-yet-loaded files among ``staged`` as one new load."""
    history = wh.read_history()
    load_id = max_key(history, "load_id") + 1
    new = not_yet_loaded(wh, staged, earlier_log)
    records = parse_records(new, markets).persist(StorageLevel.MEMORY_AND_DISK)
    files = file_positions(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found, positions, read = files.agg(F.count(F.lit(1)), F.sum("span"), F.sum("records")).first()
        if found == 0:
            return LoadResult(load_id, 0, False)
        base = _key_base(wh, history, load_id)
        parsed = without_copies(records, files)
        key = (F.lit(base) + F.col("keys_before") + F.col("file_row") - F.col("first") + 1).alias("sales_order_key")
        starts = broadcast_if_small(files.select("file_path", "first", "keys_before"))
        keyed = loaded_rows(parsed).join(starts, "file_path").select("*", key)
        # Small loads end in few files, and large ones in files of a million records at most per task.
        tasks = max(staged.sparkSession.sparkContext.defaultParallelism, (read or 0) // ROWS_PER_TASK + 1)
        # Source rows and rejects are independent writes; history is written after both, last.
        with ThreadPoolExecutor(max_workers=2) as pool:
            written = [
                # A delivery's records lie together and share few days, so Parquet min/max statistics stay useful for date filters.
                pool.submit(
                    wh.replace_unshuffled, keyed.select(*SOURCE_COLUMNS).coalesce(tasks), f"{wh.source}/load_id={load_id}", ["market"]
                ),
                pool.submit(wh.replace, reject_rows(parsed), f"{wh.rejects}/load_id={load_id}", ["market"]),
            ]
            for w in written:
                w.result()
        counts = file_reconcile(records, parsed).join(first_errors(parsed), "file_path", "left")
        malformed = F.col("malformed_rows") if "malformed_rows" in counts.columns else F.lit(0).cast("long")
        status = (
            F.when((F.col("loaded_rows") > 0) & (F.col("rejected_rows") + malformed == 0), F.lit("LOADED"))
            .when(F.col("loaded_rows") > 0, F.lit("PARTIALLY_LOADED"))
            .otherwise(F.lit("LOAD_FAILED"))
        )
        hist = counts.select(
            F.lit(load_id).cast("bigint").alias("load_id"),
            "file_path",
            F.localtimestamp().alias("loaded_at"),
            status.alias("status"),
            "first_error",
            "error_line",
            "market",
            "file_modified",
            "staged_rows",
            "loaded_rows",
            "rejected_rows",
            "repeated_rows",
            F.lit(base + positions).cast("bigint").alias("max_key"),
            malformed.alias("malformed_rows"),
        )
        wh.replace(hist.select(*[c for c in HISTORY_SCHEMA.names if c != "load_id"]), f"{wh.history}/load_id={load_id}")
        return LoadResult(load_id, 1, True)
    finally:
        files.unpersist()
        records.unpersist()


def _key_base(wh: Warehouse, history: DataFrame, load_id: int) -> int:
    """Largest key of earlier completed loads, from their history rows (small), not from the source rows.

    A load that stopped before writing its history has no history rows, so its
    partial output never raises the base and a retry reuses the same keys.
    """
    earlier = history.filter(F.col("load_id") < load_id)
    recorded = earlier.agg(F.max("max_key").alias("m"), F.count(F.when(F.col("max_key").isNull(), True)).alias("missing")).first()
    if recorded["missing"]:
        return max_key(wh.read_source().filter(F.col("load_id") < load_id), "sales_order_key")
    return int(recorded["m"] or 0)


def load_rates_into(wh: Warehouse, raw_rates: DataFrame) -> DataFrame:
    """Validate the rate file and replace the stored rate table as a whole; nothing is written on failure."""
    rates = load_rates(raw_rates)
    wh.replace(rates.coalesce(1), wh.rates)
    return wh.read_rates()


def refresh_rates(wh: Warehouse, raw_rates: DataFrame) -> DataFrame:
    """Like :func:`load_rates_into`, but a refused file keeps the stored rates (logged) instead of stopping the run."""
    try:
        return load_rates_into(wh, raw_rates)
    except RateFileError as exc:
        log.warning("%s; keeping the stored rates", exc)
        return wh.read_rates()
