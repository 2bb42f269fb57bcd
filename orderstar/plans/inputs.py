"""Lazy inputs shared by the reports: staged records, loaded rows, rates and curated sales.

These build plans only.  Reports that need curated rows but not stored keys use
``curated_sales``: the status filter is applied to the raw records before
de-duplication and parsing (copies are identical and statuses are text the load
never changes), so it reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.markets import Market
from orderstar.plans.curate import curate
from orderstar.sources.feed import loaded_rows, parse_feed, parse_records
from orderstar.sources.rates import rates_or_none
from orderstar.sources.tables import read_table


def staged_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_feed")


def loaded_feed(
    spark: SparkSession,
    tables_dir: str,
    markets: Iterable[Market] | None = None,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Typed rows of every distinct staged record that parses (no surrogate key).

    ``columns`` names the text columns a report uses, see ``narrowed``; without it all are there.
    """
    staged = staged_feed(spark, tables_dir)
    return loaded_rows(parse_feed(staged if columns is None else narrowed(staged, columns), markets))


def fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated daily rates; none when the rate file is refused (see ``rates_or_none``)."""
    return rates_or_none(read_table(spark, tables_dir, "fx_rates"))


# Staged columns every curated row depends on: lineage, statuses and the parsed fields
# (a record with any unparseable field is not loaded).
CURATION_INPUTS = [
    "market", "file_path", "file_row", "file_modified", "payment_status", "shipping_status",
    "order_quantity", "unit_price", "order_value", "final_order_amount", "tax_amount", "order_dt",
]
# Optional staged text fields, by the curated column that copies them.
TEXT_INPUTS = {
    "order_id": "order_id", "customer_name": "customer_name", "mobile_key": "mobile_key",
    "promotion_code": "promotion_code", "payment_method": "payment_method",
    "payment_provider": "payment_provider", "contact_no": "phone", "shipping_address": "shipping_address",
}


def narrowed(staged: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Staged records with the fields that decide whether they load, and the text fields of ``columns``.

    Repeated records are removed with a distinct over whole records, which Catalyst cannot prune, so
    narrowing the records first keeps wide text (names, addresses) out of the shuffle when a report
    does not need it.
    """
    wanted = set(columns)
    return staged.select(*CURATION_INPUTS, *[raw for cur, raw in TEXT_INPUTS.items() if cur in wanted])


def curated_sales(
    spark: SparkSession,
    tables_dir: str,
    markets: Iterable[Market] | None = None,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Curated rows without ``sales_order_key``, for reports.

    ``columns`` names the curated columns a report uses, see ``narrowed``.
    """
    staged = staged_feed(spark, tables_dir)
    if columns is not None:
        staged = narrowed(staged, columns)
    staged = staged.filter((F.col("payment_status") == "Paid") & (F.col("shipping_status") == "Delivered"))
    loaded = loaded_rows(parse_feed(staged, markets))
    with_repeats = loaded_rows(parse_records(staged, markets))
    return curate(loaded, fx_rates(spark, tables_dir), markets, loaded_with_repeats=with_repeats)
