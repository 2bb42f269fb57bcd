"""Curation: paid and delivered orders of each market-day's newest delivery, in US dollars.

Per market:

1. keep rows with payment status exactly ``Paid``, shipping status exactly
   ``Delivered`` and an order date (the status filter runs first, so when the
   newest file of a day has no qualifying row an older file wins);
2. keep the rows of the newest delivery of each (market, order day) -- every row
   of that file time survives, repeated orders and same-time files included;
3. tag country, region and currency, and look up the day's rate in the market's
   rate column (a missing day or blank rate leaves the rate NULL);
4. divide local amount and tax by the rate, rounded half away from zero to 8 places;
5. project the 22 curated columns.

The rate table has one row per day and is broadcast; the newest-delivery step
shuffles only one small row per market-day (see ``operators.latest``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.numbers import to_usd
from orderstar.markets import MARKETS, Market
from orderstar.operators.joins import broadcast_if_small
from orderstar.operators.latest import latest_delivery, partial_versions
from orderstar.sources.feed import LOADED_FEED_SQL
from orderstar.sources.rates import FX_RATES_SQL
from orderstar.schemas import CURATED_COLUMNS, CURATED_SCHEMA
from orderstar.sources.warehouse import Warehouse, order_month


def _by_market(markets: list[Market], value) -> Column:
    expr = None
    for m in markets:
        v = value(m)
        expr = F.when(F.col("market") == m.code, v) if expr is None else expr.when(F.col("market") == m.code, v)
    return expr


def fulfilled(df: DataFrame) -> Column:
    return (F.col("payment_status") == F.lit("Paid")) & (F.col("shipping_status") == F.lit("Delivered"))


def candidates(loaded: DataFrame, markets: list[Market]) -> DataFrame:
    codes = [m.code for m in markets]
    return loaded.filter(F.col("market").isin(codes) & fulfilled(loaded) & F.col("order_dt").isNotNull())


def with_rates(rows: DataFrame, rates: DataFrame, markets: list[Market]) -> DataFrame:
    """Each row with the ``exchange_rate`` of its market and day; NULL on a day without one."""
    rate_cols = sorted({m.rate_column for m in markets})
    # One row per day, validated unique on load: bounded by the calendar, not by sales volume.
    day_rates = F.broadcast(rates.select(F.col("rate_date"), *rate_cols))
    rate = _by_market(markets, lambda m: F.col(m.rate_column)).cast("decimal(15,7)")
    joined = rows.join(day_rates, rows["order_dt"] == day_rates["rate_date"], "left")
    return joined.withColumn("exchange_rate", rate).drop("rate_date", *rate_cols)


def curate(
    loaded: DataFrame,
    rates: DataFrame,
    markets: Iterable[Market] | None = None,
    loaded_with_repeats: DataFrame | None = None,
) -> DataFrame:
    """Curated rows of ``loaded`` (source layout); ``sales_order_key`` is carried when present.

    ``loaded_with_repeats`` may give the same rows before de-duplication; it is
    used only to find each day's newest delivery, which repeats cannot change.
    """
    markets = list(markets or MARKETS.values())
    kept = candidates(loaded, markets)
    versions = candidates(loaded_with_repeats, markets) if loaded_with_repeats is not None else None
    newest = latest_delivery(kept, ["market", "order_dt"], "file_modified", versions_from=versions)
    return curated_layout(newest, rates, markets)


def curated_layout(loaded: DataFrame, rates: DataFrame, markets: list[Market], also: Iterable[str] = ()) -> DataFrame:
    """Loaded rows in the curated columns, with the day's rate and US-dollar amounts, and with the columns ``also``."""
    joined = with_rates(loaded, rates, markets)
    rate = F.col("exchange_rate")
    has_key = "sales_order_key" in loaded.columns
    cols = {
        "sales_order_key": F.col("sales_order_key") if has_key else F.lit(None).cast("bigint"),
        "order_id": F.col("order_id"),
        "order_dt": F.col("order_dt"),
        "customer_name": F.col("customer_name"),
        "mobile_key": F.col("mobile_key"),
        "country": F.col("market"),
        "region": _by_market(markets, lambda m: F.lit(m.region)),
        "order_quantity": F.col("order_quantity"),
        "local_currency": _by_market(markets, lambda m: F.lit(m.currency)),
        "local_unit_price": F.col("unit_price"),
        "promotion_code": F.col("promotion_code"),
        "local_total_order_amt": F.col("final_order_amount"),
        "local_tax_amt": F.col("tax_amount"),
        "exchange_rate": rate,
        "usd_total_order_amt": to_usd(F.col("final_order_amount"), rate),
        "usd_tax_amt": to_usd(F.col("tax_amount"), rate),
        "payment_status": F.col("payment_status"),
        "shipping_status": F.col("shipping_status"),
        "payment_method": F.col("payment_method"),
        "payment_provider": F.col("payment_provider"),
        "contact_no": F.col("contact_no"),
        "shipping_address": F.col("shipping_address"),
    }
    # A narrowed input (see ``curated_sales``) carries only some text fields; project what is there.
    source_of = {"contact_no": "contact_no", "country": "market", "local_unit_price": "unit_price"}
    present = [
        f for f in CURATED_SCHEMA.fields
        if f.name not in PASS_THROUGH or source_of.get(f.name, f.name) in loaded.columns
    ]
    out = joined.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in present], *also)
    return out if has_key else out.drop("sales_order_key")


# Curated columns copied from an optional text field of the loaded rows.
PASS_THROUGH = {
    "order_id", "customer_name", "mobile_key", "promotion_code", "payment_method", "payment_provider",
    "contact_no", "shipping_address", "local_unit_price", "order_quantity",
}


def union_markets(*curated: DataFrame) -> DataFrame:
    """Union of per-market curated outputs by column name; rows equal in every column are kept once."""
    out = curated[0]
    for df in curated[1:]:
        out = out.unionByName(df)
    return out.distinct()


def curate_into(
    wh: Warehouse,
    markets: Iterable[Market] | None = None,
    touched: DataFrame | None = None,
    least_share: float | None = None,
) -> None:
    """Recompute curated partitions (country, order month) and replace them in the warehouse.

    ``touched`` limits the work to the (market, order_month) pairs it lists, e.g.
    the months that newly loaded files contain; without it every partition of the
    markets is rebuilt.  Each curated partition is recomputed from all source
    rows of its month, so superseded deliveries drop out and nothing is appended twice.

    With ``least_share``, a delivery with fewer rows than that share of the largest
    earlier one of its day is taken for broken off: it replaces nothing, and the
    audit records it.
    """
    markets = list(markets or MARKETS.values())
    codes = [m.code for m in markets]
    source = wh.read_source().filter(F.col("market").isin(codes))
    if touched is not None:
        # Touched months are bounded by markets x calendar months: a small list, broadcast.
        months = F.broadcast(touched.select("market", "order_month").distinct())
        # Their date range lets Parquet statistics skip row groups of other days.
        lo, hi = touched.agg(F.min("order_month"), F.max("order_month")).first()
        if lo is not None:
            first_day = F.to_date(F.lit(lo + "-01"))
            end_day = F.add_months(F.to_date(F.lit(hi + "-01")), 1)
            source = source.filter((F.col("order_dt") >= first_day) & (F.col("order_dt") < end_day))
        source = (
            source.withColumn("order_month", order_month(F.col("order_dt")))
            .join(months, ["market", "order_month"], "left_semi")
            .drop("order_month")
        )
    if least_share is not None:
        source = _without_partial_deliveries(wh, source, least_share)
    rates = wh.read_rates()
    cur = curate(source, rates, markets).withColumn("order_month", order_month(F.col("order_dt")))
    wh.replace_partitions(cur, wh.curated, ["country", "order_month"])
    _record_curate_run(wh, codes, touched)


DELIVERY = ["market", "order_dt", "file_modified"]


def _without_partial_deliveries(wh: Warehouse, source: DataFrame, least_share: float) -> DataFrame:
    """Source rows but for those of deliveries that broke off, which are recorded first."""
    held = partial_versions(source, ["market", "order_dt"], "file_modified", least_share)
    run = F.localtimestamp().alias("run_at")
    held = broadcast_if_small(held.select(run, *DELIVERY, "delivery_rows", "largest_rows"))
    wh.append(held.coalesce(1), wh.held_deliveries)
    # Undated rows have no delivery and stay: an anti join keeps what matches nothing.
    return source.join(held, DELIVERY, "left_anti")


def _record_curate_run(wh: Warehouse, codes: list[str], touched: DataFrame | None) -> None:
    """Audit counts per country and month: curated rows, rows without a rate, undated paid+delivered rows.

    Undated rows belong to no month, so every run counts those of all loads.
    """
    source = wh.read_source().filter(F.col("market").isin(codes))
    curated = wh.read_curated().filter(F.col("country").isin(codes))
    if touched is not None:
        curated = curated.join(
            F.broadcast(touched.select(F.col("market").alias("country"), "order_month").distinct()),
            ["country", "order_month"],
            "left_semi",
        )
    counts = curated.groupBy("country", "order_month").agg(
        F.count(F.lit(1)).alias("curated_rows"),
        F.count(F.when(F.col("exchange_rate").isNull(), True)).alias("rows_without_rate"),
        F.lit(0).cast("bigint").alias("undated_rows"),
    )
    undated = (
        source.filter(F.col("order_dt").isNull() & fulfilled(source))
        .groupBy(F.col("market").alias("country"))
        .agg(F.count(F.lit(1)).alias("undated_rows"))
        .select(
            "country",
            F.lit(None).cast("string").alias("order_month"),
            F.lit(0).cast("bigint").alias("curated_rows"),
            F.lit(0).cast("bigint").alias("rows_without_rate"),
            "undated_rows",
        )
    )
    run = counts.unionByName(undated).withColumn("run_at", F.localtimestamp())
    wh.append(run.select("run_at", "country", "order_month", "curated_rows", "rows_without_rate", "undated_rows").coalesce(1), wh.curate_runs)


def latest_run_audit(wh: Warehouse) -> DataFrame:
    """The audit counts of the last curation of each country and order month."""
    counts = ["curated_rows", "rows_without_rate", "undated_rows"]
    last = wh.read_curate_runs().groupBy("country", "order_month").agg(F.max_by(F.struct(*counts), "run_at").alias("last"))
    return last.select("country", "order_month", *[F.col(f"last.{c}") for c in counts])


def stored_curated(wh: Warehouse) -> DataFrame:
    return wh.read_curated().select(*CURATED_COLUMNS)


def usd_sql(amount: str, rate: str) -> str:
    """Exact amount / rate rounded half away from zero to 8 places, in integer arithmetic."""
    a = f"CAST({amount} * 100 AS HUGEINT)"
    r = f"CAST({rate} * 10000000 AS HUGEINT)"
    q = f"((2 * abs({a}) * 10000000000000 + {r}) // (2 * {r}))"
    signed = f"(CASE WHEN {a} < 0 THEN -1 ELSE 1 END) * {q}"
    return f"CAST(CAST({signed} AS DECIMAL(24,0)) * CAST('0.00000001' AS DECIMAL(9,8)) AS DECIMAL(23,8))"


# DuckDB statement of curated sales without the surrogate key.
CURATED_SALES_SQL = f"""
WITH loaded AS ({LOADED_FEED_SQL}),
rates AS ({FX_RATES_SQL}),
cand AS (
  SELECT * FROM loaded
  WHERE market IN ('IN', 'US', 'FR') AND payment_status = 'Paid' AND shipping_status = 'Delivered'
    AND order_dt IS NOT NULL),
latest AS (SELECT market, order_dt, max(file_modified) AS newest FROM cand GROUP BY market, order_dt),
kept AS (
  SELECT c.* FROM cand c JOIN latest l
    ON c.market = l.market AND c.order_dt = l.order_dt AND c.file_modified = l.newest),
priced AS (
  SELECT k.*,
    CAST(CASE k.market WHEN 'IN' THEN r.usd2inr WHEN 'US' THEN r.usd2usd WHEN 'FR' THEN r.usd2eu END AS DECIMAL(15,7)) AS rate
  FROM kept k LEFT JOIN rates r ON k.order_dt = r.rate_date)
SELECT order_id, order_dt, customer_name, mobile_key, market AS country,
  CASE market WHEN 'IN' THEN 'APAC' WHEN 'US' THEN 'NA' WHEN 'FR' THEN 'EU' END AS region,
  order_quantity,
  CASE market WHEN 'IN' THEN 'INR' WHEN 'US' THEN 'USD' WHEN 'FR' THEN 'EUR' END AS local_currency,
  unit_price AS local_unit_price, promotion_code,
  final_order_amount AS local_total_order_amt, tax_amount AS local_tax_amt,
  rate AS exchange_rate,
  {usd_sql("final_order_amount", "rate")} AS usd_total_order_amt,
  {usd_sql("tax_amount", "rate")} AS usd_tax_amt,
  payment_status, shipping_status, payment_method, payment_provider, contact_no, shipping_address
FROM priced
"""
