"""Audits of the staged feed and the typed load.

Profiles and reconciliations over staged records, loaded rows and rejects.  They
aggregate first (map-side partial aggregation), so a hot file, day or product
never lands whole in one task; per-field profiles aggregate once per market and
only then unpivot the few result rows.

``*_SQL`` constants are DuckDB statements of the same results, used as checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import month_start
from orderstar.functions.numbers import to_usd
from orderstar.functions.text import brand_of, part_count, split_key
from orderstar.markets import MARKETS
from orderstar.operators.latest import latest_delivery
from orderstar.plans.curate import CURATED_SALES_SQL, candidates, fulfilled, with_rates
from orderstar.schemas import BUSINESS_FIELDS, USD_SUM
from orderstar.sources.feed import LOAD_REJECTS_SQL, LOADED_FEED_SQL, PARSED_FEED_SQL, distinct_records

STATUS_FIELDS = {"payment": ("payment_status", "Paid"), "shipping": ("shipping_status", "Delivered")}


def _with_loaded(sql: str) -> str:
    return f"WITH loaded AS ({LOADED_FEED_SQL})\n{sql}"


# --- staged records -----------------------------------------------------------------------------

def feed_row_counts(staged: DataFrame) -> DataFrame:
    """Delivery files, distinct records and raw rows per market and format directory."""
    fmt = F.regexp_extract("file_path", r"format=([^/]*)", 1)
    per_file = staged.groupBy("market", fmt.alias("file_format"), "file_path").agg(
        F.count_distinct("file_row").alias("records"),
        F.count(F.lit(1)).alias("rows"),
        F.min("file_modified").alias("first_modified"),
        F.max("file_modified").alias("last_modified"),
    )
    return per_file.groupBy("market", "file_format").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.min("first_modified").alias("first_modified"),
        F.max("last_modified").alias("last_modified"),
    )


FEED_ROW_COUNTS_SQL = """SELECT market, regexp_extract(file_path, 'format=([^/]*)', 1) AS file_format,
  CAST(count(DISTINCT file_path) AS BIGINT) AS files, CAST(count(DISTINCT (file_path, file_row)) AS BIGINT) AS records,
  CAST(count(*) AS BIGINT) AS rows, min(file_modified) AS first_modified, max(file_modified) AS last_modified
FROM order_feed GROUP BY ALL"""


def field_null_profile(staged: DataFrame) -> DataFrame:
    """Per market and business field: records, NULLs, empty or blank texts and the words null/NULL."""
    records = distinct_records(staged)
    aggs = [F.count(F.lit(1)).alias("records")]
    for f in BUSINESS_FIELDS:
        c = F.col(f)
        aggs += [
            F.count(F.when(c.isNull(), True)).alias(f"{f}__null"),
            F.count(F.when(c.rlike(r"^\s*$"), True)).alias(f"{f}__empty"),
            F.count(F.when(c.isin("null", "NULL"), True)).alias(f"{f}__word"),
        ]
    per_market = records.groupBy("market").agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__null`, `{f}__empty`, `{f}__word`" for f in BUSINESS_FIELDS)
    return per_market.selectExpr(
        "market",
        "records",
        f"stack({len(BUSINESS_FIELDS)}, {stack}) AS (column_name, null_count, empty_count, null_word_count)",
    ).select("market", "column_name", "records", "null_count", "empty_count", "null_word_count")


FIELD_NULL_PROFILE_SQL = (
    "WITH r AS (SELECT DISTINCT * FROM order_feed) "
    + " UNION ALL ".join(
        f"SELECT market, '{f}' AS column_name, CAST(count(*) AS BIGINT) AS records, "
        f"CAST(count(*) FILTER (WHERE {f} IS NULL) AS BIGINT) AS null_count, "
        f"CAST(count(*) FILTER (WHERE regexp_full_match({f}, '\\s*')) AS BIGINT) AS empty_count, "
        f"CAST(count(*) FILTER (WHERE {f} IN ('null', 'NULL')) AS BIGINT) AS null_word_count FROM r GROUP BY market"
        for f in BUSINESS_FIELDS
    )
)


def status_value_profile(staged: DataFrame) -> DataFrame:
    """Exact spellings of payment and shipping status per market, and whether curation keeps them."""
    records = distinct_records(staged)
    parts = []
    for kind, (col, keep) in STATUS_FIELDS.items():
        parts.append(
            records.groupBy("market", F.col(col).alias("status_value"))
            .agg(F.count(F.lit(1)).alias("records"))
            .select(
                "market",
                F.lit(kind).alias("status_kind"),
                "status_value",
                "records",
                F.coalesce(F.col("status_value") == F.lit(keep), F.lit(False)).alias("kept"),
            )
        )
    return parts[0].unionByName(parts[1])


STATUS_VALUE_PROFILE_SQL = """WITH r AS (SELECT DISTINCT * FROM order_feed)
SELECT market, 'payment' AS status_kind, payment_status AS status_value, CAST(count(*) AS BIGINT) AS records,
  coalesce(payment_status = 'Paid', false) AS kept FROM r GROUP BY ALL
UNION ALL
SELECT market, 'shipping', shipping_status, CAST(count(*) AS BIGINT), coalesce(shipping_status = 'Delivered', false) FROM r GROUP BY ALL"""


def duplicate_order_ids(staged: DataFrame) -> DataFrame:
    """Orders sent more than once within one delivery file, and whether the copies agree."""
    records = distinct_records(staged).filter(F.col("order_id").isNotNull())
    fields = F.struct(*[F.col(f) for f in BUSINESS_FIELDS])
    return (
        records.groupBy("file_path", "order_id")
        .agg(
            F.first("market").alias("market"),
            F.count(F.lit(1)).alias("occurrences"),
            F.min("file_row").alias("first_row"),
            F.max("file_row").alias("last_row"),
            F.min(fields).alias("_lo"),
            F.max(fields).alias("_hi"),
        )
        .filter(F.col("occurrences") >= 2)
        .select(
            "file_path", "order_id", "market", "occurrences", "first_row", "last_row",
            F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        )
    )


DUPLICATE_ORDER_IDS_SQL = (
    "WITH r AS (SELECT DISTINCT * FROM order_feed WHERE order_id IS NOT NULL) "
    "SELECT file_path, order_id, any_value(market) AS market, CAST(count(*) AS BIGINT) AS occurrences, "
    "min(file_row) AS first_row, max(file_row) AS last_row, "
    "count(DISTINCT {" + ", ".join(f"'{f}': {f}" for f in BUSINESS_FIELDS) + "}) = 1 AS identical "
    "FROM r GROUP BY file_path, order_id HAVING count(*) >= 2"
)


def split_mobile_keys(staged: DataFrame) -> DataFrame:
    """Every distinct product key split into brand, model, colour and memory, with its part count."""
    keys = staged.select("mobile_key").filter(F.col("mobile_key").isNotNull()).distinct()
    return keys.select("mobile_key", *[c.alias(n) for n, c in split_key(F.col("mobile_key")).items()],
                       part_count(F.col("mobile_key")).alias("part_count"))


SPLIT_MOBILE_KEYS_SQL = """SELECT mobile_key, string_split(mobile_key, '/')[1] AS brand, string_split(mobile_key, '/')[2] AS model,
  string_split(mobile_key, '/')[3] AS color, string_split(mobile_key, '/')[4] AS memory,
  CAST(len(string_split(mobile_key, '/')) AS INTEGER) AS part_count
FROM (SELECT DISTINCT mobile_key FROM order_feed WHERE mobile_key IS NOT NULL)"""


def mobile_key_format_issues(staged: DataFrame) -> DataFrame:
    """Product keys that do not split into four clean parts, or differ from another key only in case or outer space."""
    records = distinct_records(staged.select("file_path", "file_row", "mobile_key")).filter(
        F.col("mobile_key").isNotNull()
    )
    keys = records.groupBy("mobile_key").agg(F.count(F.lit(1)).alias("records"))
    norm = F.lower(F.regexp_replace("mobile_key", r"^\s+|\s+$", ""))
    variants = keys.withColumn("_norm", norm).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("_norm"))
    )
    parts = F.split("mobile_key", "/", -1)
    issues = F.array(
        F.when(F.size(parts) != 4, F.lit("part_count")),
        F.when(F.exists(parts, lambda p: p == F.lit("")), F.lit("empty_part")),
        F.when(F.col("mobile_key").rlike(r"^\s|\s$"), F.lit("outer_space")),
        F.when(F.col("_n") > 1, F.lit("case_or_space_variant")),
    )
    return variants.select("mobile_key", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"), "records")


MOBILE_KEY_FORMAT_ISSUES_SQL = r"""WITH k AS (SELECT mobile_key, CAST(count(*) AS BIGINT) AS records FROM (SELECT DISTINCT file_path, file_row, mobile_key FROM order_feed) WHERE mobile_key IS NOT NULL GROUP BY mobile_key),
v AS (SELECT *, count(*) OVER (PARTITION BY lower(regexp_replace(mobile_key, '^\s+|\s+$', '', 'g'))) AS n FROM k)
SELECT mobile_key, 'part_count' AS issue, records FROM v WHERE len(string_split(mobile_key, '/')) <> 4
UNION ALL SELECT mobile_key, 'empty_part', records FROM v WHERE list_contains(string_split(mobile_key, '/'), '')
UNION ALL SELECT mobile_key, 'outer_space', records FROM v WHERE regexp_matches(mobile_key, '^\s|\s$')
UNION ALL SELECT mobile_key, 'case_or_space_variant', records FROM v WHERE n > 1"""


# --- loaded rows and deliveries ----------------------------------------------------------------------

def latest_delivery_rows(loaded: DataFrame) -> DataFrame:
    """Loaded rows of each market-day's newest delivery, before any status filter."""
    dated = loaded.filter(F.col("order_dt").isNotNull())
    return latest_delivery(dated, ["market", "order_dt"], "file_modified").select(
        "file_path", "file_row", "market", "order_dt", "order_id", "file_modified", "payment_status", "shipping_status"
    )


LATEST_DELIVERY_ROWS_SQL = _with_loaded(
    """, d AS (SELECT * FROM loaded WHERE order_dt IS NOT NULL)
SELECT file_path, file_row, market, order_dt, order_id, file_modified, payment_status, shipping_status FROM d
WHERE file_modified = (SELECT max(file_modified) FROM d d2 WHERE d2.market = d.market AND d2.order_dt = d.order_dt)""".lstrip()
)


def superseded_files(loaded: DataFrame) -> DataFrame:
    """Per market, day and file: its rows, its paid+delivered rows, and whether it is the newest / the one curated."""
    dated = loaded.filter(F.col("order_dt").isNotNull())
    per_file = dated.groupBy("market", "order_dt", "file_path").agg(
        F.max("file_modified").alias("file_modified"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(fulfilled(dated), True)).alias("qualifying_rows"),
    )
    # One row per file and day from here on, so a window per market-day is small.
    day = Window.partitionBy("market", "order_dt")
    newest = F.max("file_modified").over(day)
    newest_used = F.max(F.when(F.col("qualifying_rows") > 0, F.col("file_modified"))).over(day)
    return per_file.select(
        "market", "order_dt", "file_path", "file_modified", "rows", "qualifying_rows",
        (F.col("file_modified") == newest).alias("is_latest"),
        ((F.col("qualifying_rows") > 0) & (F.col("file_modified") == newest_used)).alias("is_used"),
    )


SUPERSEDED_FILES_SQL = _with_loaded(
    """, f AS (SELECT market, order_dt, file_path, max(file_modified) AS file_modified, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE payment_status = 'Paid' AND shipping_status = 'Delivered') AS BIGINT) AS qualifying_rows
  FROM loaded WHERE order_dt IS NOT NULL GROUP BY ALL)
SELECT market, order_dt, file_path, file_modified, rows, qualifying_rows,
  file_modified = max(file_modified) OVER (PARTITION BY market, order_dt) AS is_latest,
  qualifying_rows > 0 AND file_modified = max(CASE WHEN qualifying_rows > 0 THEN file_modified END) OVER (PARTITION BY market, order_dt) AS is_used
FROM f""".lstrip()
)


def status_changes_between_deliveries(loaded: DataFrame) -> DataFrame:
    """Orders re-sent in a later delivery for the same day, with their statuses in each file."""
    rows = loaded.filter(F.col("order_id").isNotNull() & F.col("order_dt").isNotNull())
    order = ["market", "order_dt", "order_id"]
    versions = rows.select(*order, "file_path", "file_modified", "payment_status", "shipping_status").distinct()
    resent = (
        versions.groupBy(*order)
        .agg(F.count_distinct("file_modified").alias("_times"))
        .filter(F.col("_times") >= 2)
        .drop("_times")
    )
    kept = versions.join(resent, order, "left_semi")
    rank = F.dense_rank().over(Window.partitionBy(*order).orderBy(F.col("file_modified").desc()))
    return kept.withColumn("delivery_rank", rank.cast("int"))


STATUS_CHANGES_BETWEEN_DELIVERIES_SQL = _with_loaded(
    """, v AS (SELECT DISTINCT market, order_dt, order_id, file_path, file_modified, payment_status, shipping_status
  FROM loaded WHERE order_id IS NOT NULL AND order_dt IS NOT NULL),
r AS (SELECT market, order_dt, order_id FROM v GROUP BY ALL HAVING count(DISTINCT file_modified) >= 2)
SELECT v.*, CAST(dense_rank() OVER (PARTITION BY v.market, v.order_dt, v.order_id ORDER BY v.file_modified DESC) AS INTEGER) AS delivery_rank
FROM v JOIN r USING (market, order_dt, order_id)""".lstrip()
)


def late_corrections(loaded: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Delivery files arriving more than ``late_after_days`` after their last day, or dated before it."""
    per_file = loaded.filter(F.col("order_dt").isNotNull()).groupBy("file_path").agg(
        F.first("market").alias("market"),
        F.max("file_modified").alias("file_modified"),
        F.min("order_dt").alias("first_day"),
        F.max("order_dt").alias("last_day"),
    )
    lag = F.datediff(F.to_date("file_modified"), F.col("last_day")).cast("int")
    kind = F.when(lag < 0, F.lit("backdated")).when(lag > late_after_days, F.lit("late")).otherwise(F.lit("on_time"))
    return (
        per_file.withColumn("lag_days", lag)
        .withColumn("kind", kind)
        .filter(F.col("kind") != "on_time")
        .select("file_path", "market", "file_modified", "first_day", "last_day", "lag_days", "kind")
    )


LATE_CORRECTIONS_SQL = _with_loaded(
    """SELECT * FROM (
  SELECT file_path, any_value(market) AS market, max(file_modified) AS file_modified, min(order_dt) AS first_day, max(order_dt) AS last_day,
    CAST(CAST(max(file_modified) AS DATE) - max(order_dt) AS INTEGER) AS lag_days,
    CASE WHEN CAST(max(file_modified) AS DATE) - max(order_dt) < 0 THEN 'backdated' WHEN CAST(max(file_modified) AS DATE) - max(order_dt) > 7 THEN 'late' ELSE 'on_time' END AS kind
  FROM loaded WHERE order_dt IS NOT NULL GROUP BY file_path) WHERE kind <> 'on_time'"""
)


def correction_effect(loaded: DataFrame, rates: DataFrame) -> DataFrame:
    """Per country and month: sales by each day's first delivery against sales by its newest one.

    Rows are summed per day and delivery time first; the window over one day sees only these sums.
    """
    markets = list(MARKETS.values())
    priced = with_rates(candidates(loaded, markets), rates, markets)
    deliveries = priced.groupBy(F.col("market").alias("country"), "order_dt", "file_modified").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(to_usd(F.col("final_order_amount"), F.col("exchange_rate"))).alias("usd")
    )
    day = Window.partitionBy("country", "order_dt")
    is_first = F.col("file_modified") == F.min("file_modified").over(day)
    is_current = F.col("file_modified") == F.max("file_modified").over(day)
    months = (
        deliveries.withColumns({"is_first": is_first, "is_current": is_current})
        .groupBy("country", month_start(F.col("order_dt")).alias("month_start"))
        .agg(
            F.count(F.when(F.col("is_current") & ~F.col("is_first"), True)).alias("corrected_days"),
            F.sum(F.when(F.col("is_first"), F.col("orders")).otherwise(0)).alias("first_orders"),
            F.sum(F.when(F.col("is_current"), F.col("orders")).otherwise(0)).alias("current_orders"),
            F.sum(F.when(F.col("is_first"), F.col("usd"))).cast(USD_SUM).alias("first_usd"),
            F.sum(F.when(F.col("is_current"), F.col("usd"))).cast(USD_SUM).alias("current_usd"),
        )
    )
    return months.withColumn("usd_change", F.col("current_usd") - F.col("first_usd"))


def _first_deliveries_sql() -> str:
    """Sales as curated from each day's first delivery instead of its newest."""
    return CURATED_SALES_SQL.replace("max(file_modified) AS newest", "min(file_modified) AS newest")


CORRECTION_EFFECT_BY_MONTH_SQL = f"""WITH
days AS (SELECT market AS country, order_dt, count(DISTINCT file_modified) AS times FROM ({LOADED_FEED_SQL})
  WHERE payment_status = 'Paid' AND shipping_status = 'Delivered' AND order_dt IS NOT NULL GROUP BY ALL),
corrected AS (SELECT country, date_trunc('month', order_dt)::DATE AS month_start, CAST(count(*) FILTER (WHERE times > 1) AS BIGINT) AS corrected_days FROM days GROUP BY ALL),
f AS (SELECT country, date_trunc('month', order_dt)::DATE AS month_start, CAST(count(*) AS BIGINT) AS first_orders,
  CAST(sum(usd_total_order_amt) AS DECIMAL(33,8)) AS first_usd FROM ({_first_deliveries_sql()}) GROUP BY ALL),
c AS (SELECT country, date_trunc('month', order_dt)::DATE AS month_start, CAST(count(*) AS BIGINT) AS current_orders,
  CAST(sum(usd_total_order_amt) AS DECIMAL(33,8)) AS current_usd FROM ({CURATED_SALES_SQL}) GROUP BY ALL)
SELECT country, month_start, corrected_days, first_orders, current_orders, first_usd, current_usd, current_usd - first_usd AS usd_change
FROM corrected JOIN f USING (country, month_start) JOIN c USING (country, month_start)"""


def undated_sales_audit(loaded: DataFrame) -> DataFrame:
    """Loaded rows without an order date per market and file; they can never be curated."""
    undated = loaded.filter(F.col("order_dt").isNull())
    return undated.groupBy("market", "file_path").agg(
        F.count(F.lit(1)).alias("undated_rows"),
        F.count(F.when(fulfilled(undated), True)).alias("undated_paid_delivered"),
    )


UNDATED_SALES_AUDIT_SQL = _with_loaded(
    """SELECT market, file_path, CAST(count(*) AS BIGINT) AS undated_rows,
  CAST(count(*) FILTER (WHERE payment_status = 'Paid' AND shipping_status = 'Delivered') AS BIGINT) AS undated_paid_delivered
FROM loaded WHERE order_dt IS NULL GROUP BY ALL"""
)


def payment_status_funnel(loaded: DataFrame) -> DataFrame:
    """Monthly rows of the newest deliveries per market by exact payment status (a pivot over fixed values)."""
    newest = latest_delivery(loaded.filter(F.col("order_dt").isNotNull()), ["market", "order_dt"], "file_modified")
    status = F.col("payment_status")
    return newest.groupBy(
        "market", F.year("order_dt").alias("order_year"), F.month("order_dt").alias("order_month")
    ).agg(
        F.count(F.when(status == "Paid", True)).alias("paid"),
        F.count(F.when(status == "Pending", True)).alias("pending"),
        F.count(F.when(status == "Failed", True)).alias("failed"),
        F.count(F.when(status == "Refunded", True)).alias("refunded"),
        F.count(F.when(~F.coalesce(status.isin("Paid", "Pending", "Failed", "Refunded"), F.lit(False)), True)).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


PAYMENT_STATUS_FUNNEL_SQL = _with_loaded(
    """, d AS (SELECT * FROM loaded WHERE order_dt IS NOT NULL),
n AS (SELECT * FROM d WHERE file_modified = (SELECT max(file_modified) FROM d d2 WHERE d2.market = d.market AND d2.order_dt = d.order_dt))
SELECT market, CAST(year(order_dt) AS INTEGER) AS order_year, CAST(month(order_dt) AS INTEGER) AS order_month,
  CAST(count(*) FILTER (WHERE payment_status = 'Paid') AS BIGINT) AS paid,
  CAST(count(*) FILTER (WHERE payment_status = 'Pending') AS BIGINT) AS pending,
  CAST(count(*) FILTER (WHERE payment_status = 'Failed') AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE payment_status = 'Refunded') AS BIGINT) AS refunded,
  CAST(count(*) FILTER (WHERE payment_status IS NULL OR payment_status NOT IN ('Paid', 'Pending', 'Failed', 'Refunded')) AS BIGINT) AS other,
  CAST(count(*) AS BIGINT) AS total
FROM n GROUP BY ALL""".lstrip()
)


def return_rate_by_brand(loaded: DataFrame) -> DataFrame:
    """Of paid orders in the newest deliveries, the share returned rather than delivered, per market and brand."""
    newest = latest_delivery(loaded.filter(F.col("order_dt").isNotNull()), ["market", "order_dt"], "file_modified")
    paid = newest.filter(F.col("payment_status") == "Paid")
    per = paid.groupBy("market", brand_of(F.col("mobile_key")).alias("brand")).agg(
        F.count(F.when(F.col("shipping_status") == "Delivered", True)).alias("delivered"),
        F.count(F.when(F.col("shipping_status") == "Returned", True)).alias("returned"),
    )
    both = F.col("delivered") + F.col("returned")
    return per.withColumn(
        "return_rate", F.when(both == 0, F.lit(None).cast("double")).otherwise(F.col("returned") / both)
    )


RETURN_RATE_BY_BRAND_SQL = _with_loaded(
    """, d AS (SELECT * FROM loaded WHERE order_dt IS NOT NULL),
n AS (SELECT * FROM d WHERE file_modified = (SELECT max(file_modified) FROM d d2 WHERE d2.market = d.market AND d2.order_dt = d.order_dt))
SELECT market, brand, delivered, returned, CASE WHEN delivered + returned = 0 THEN NULL ELSE CAST(returned AS DOUBLE) / (delivered + returned) END AS return_rate FROM (
  SELECT market, CASE WHEN mobile_key IS NULL THEN NULL ELSE string_split(mobile_key, '/')[1] END AS brand,
    CAST(count(*) FILTER (WHERE shipping_status = 'Delivered') AS BIGINT) AS delivered,
    CAST(count(*) FILTER (WHERE shipping_status = 'Returned') AS BIGINT) AS returned
  FROM n WHERE payment_status = 'Paid' GROUP BY ALL)""".lstrip()
)


# --- rejects ----------------------------------------------------------------------------------------

def reject_summary(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("market", "column_name").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.count_distinct("file_path", "file_row").alias("records"),
        F.count_distinct("file_path").alias("files"),
        F.min(F.col("raw_value")).alias("sample_value"),
    )


REJECT_SUMMARY_SQL = f"""SELECT market, column_name, CAST(count(*) AS BIGINT) AS rejects, CAST(count(DISTINCT (file_path, file_row)) AS BIGINT) AS records,
  CAST(count(DISTINCT file_path) AS BIGINT) AS files, min(raw_value COLLATE "binary") AS sample_value
FROM ({LOAD_REJECTS_SQL}) GROUP BY market, column_name"""


LOAD_RECONCILE_SQL = f"""WITH p AS ({PARSED_FEED_SQL}), raw AS (SELECT file_path, count(*) AS n FROM order_feed GROUP BY file_path)
SELECT p.file_path, any_value(p.market) AS market, max(p.file_modified) AS file_modified, CAST(count(*) AS BIGINT) AS staged_rows,
  CAST(count(*) FILTER (WHERE rejects = 0) AS BIGINT) AS loaded_rows, CAST(count(*) FILTER (WHERE rejects > 0) AS BIGINT) AS rejected_rows,
  CAST(any_value(raw.n) - count(*) AS BIGINT) AS repeated_rows
FROM p JOIN raw USING (file_path) GROUP BY p.file_path"""


# --- rates against sales -------------------------------------------------------------------------------

def sales_rate_full_join(loaded: DataFrame, rates: DataFrame, market: str = "IN", rate_column: str = "usd2inr") -> DataFrame:
    """One market's paid and delivered rows fully outer-joined to the rate table on the exact date.

    Written as a left join of the sales to the broadcast rate table (one row per
    day) plus the rate days that match no sale.  A full outer join would shuffle
    every sale by date and could not split a very busy day; this form never moves
    the sales rows.
    """
    sales = loaded.filter((F.col("market") == market) & fulfilled(loaded)).select("file_path", "file_row", "order_dt")
    r = rates.select("rate_date", F.col(rate_column).alias("rate"))
    matched = sales.join(F.broadcast(r), sales["order_dt"] == r["rate_date"], "left")
    sale_days = sales.select(F.col("order_dt").alias("rate_date")).filter(F.col("rate_date").isNotNull()).distinct()
    unmatched_rates = r.join(sale_days, "rate_date", "left_anti").select(
        F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("bigint").alias("file_row"),
        F.lit(None).cast("date").alias("order_dt"),
        "rate_date",
        "rate",
    )
    return matched.select("file_path", "file_row", "order_dt", "rate_date", "rate").unionByName(unmatched_rates)


SALES_RATE_FULL_JOIN_SQL_TEMPLATE = """WITH loaded AS ({loaded}), rates AS ({rates}),
s AS (SELECT file_path, file_row, order_dt FROM loaded WHERE market = 'IN' AND payment_status = 'Paid' AND shipping_status = 'Delivered')
SELECT s.file_path, s.file_row, s.order_dt, r.rate_date, r.usd2inr AS rate FROM s FULL OUTER JOIN rates r ON s.order_dt = r.rate_date"""


def unused_rate_dates(loaded: DataFrame, rates: DataFrame) -> DataFrame:
    """Rate days with no loaded order in any market and with any status."""
    days = loaded.select(F.col("order_dt").alias("rate_date")).filter(F.col("rate_date").isNotNull()).distinct()
    return rates.join(days, "rate_date", "left_anti").select("rate_date", "usd2usd", "usd2eu", "usd2inr")


UNUSED_RATE_DATES_SQL_TEMPLATE = """WITH loaded AS ({loaded}), rates AS ({rates})
SELECT rate_date, usd2usd, usd2eu, usd2inr FROM rates WHERE rate_date NOT IN (SELECT order_dt FROM loaded WHERE order_dt IS NOT NULL)"""


def rate_gaps(loaded: DataFrame, rates: DataFrame, markets) -> DataFrame:
    """Days of the sales period on which a market's rate is missing or blank, and whether it had sales.

    The period is generated from scalar bounds; market-by-day rows come from a
    generator over the small market list, not from pairing sales rows.
    """
    dated = loaded.filter(F.col("order_dt").isNotNull())
    lo = dated.agg(F.min("order_dt")).scalar()
    hi = dated.agg(F.max("order_dt")).scalar()
    spark = loaded.sparkSession
    mk = spark.createDataFrame([(m.code, m.rate_column) for m in markets], "market string, rate_column string")
    period = mk.select("market", "rate_column", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("day"))
    rate_cols = sorted({m.rate_column for m in markets})
    r = rates.select(F.col("rate_date").alias("day"), F.lit(True).alias("_has_day"), *rate_cols)
    joined = period.join(F.broadcast(r), "day", "left")
    cell = None
    for c in rate_cols:
        cell = F.when(F.col("rate_column") == c, F.col(c)) if cell is None else cell.when(F.col("rate_column") == c, F.col(c))
    sold = dated.select("market", F.col("order_dt").alias("day")).distinct().withColumn("has_sales", F.lit(True))
    gaps = joined.withColumn(
        "gap_kind",
        F.when(F.col("_has_day").isNull(), F.lit("missing_day")).when(cell.isNull(), F.lit("blank_rate")),
    ).filter(F.col("gap_kind").isNotNull())
    return gaps.join(sold, ["market", "day"], "left").select(
        "market", "day", "gap_kind", F.coalesce("has_sales", F.lit(False)).alias("has_sales")
    )


RATE_GAPS_SQL_TEMPLATE = """WITH loaded AS ({loaded}), rates AS ({rates}),
p AS (SELECT unnest(generate_series(min(order_dt), max(order_dt), INTERVAL 1 DAY))::DATE AS day FROM loaded WHERE order_dt IS NOT NULL),
m AS (SELECT * FROM (VALUES ('IN'), ('US'), ('FR')) t(market)),
g AS (SELECT m.market, p.day, CASE WHEN r.rate_date IS NULL THEN 'missing_day'
        WHEN (CASE m.market WHEN 'IN' THEN r.usd2inr WHEN 'US' THEN r.usd2usd ELSE r.usd2eu END) IS NULL THEN 'blank_rate' END AS gap_kind
      FROM m CROSS JOIN p LEFT JOIN rates r ON r.rate_date = p.day)
SELECT market, day, gap_kind, EXISTS (SELECT 1 FROM loaded l WHERE l.market = g.market AND l.order_dt = g.day) AS has_sales
FROM g WHERE gap_kind IS NOT NULL"""


def _rates_sql() -> str:
    from orderstar.sources.rates import FX_RATES_SQL

    return FX_RATES_SQL


SALES_RATE_FULL_JOIN_SQL = SALES_RATE_FULL_JOIN_SQL_TEMPLATE.format(loaded=LOADED_FEED_SQL, rates=_rates_sql())
UNUSED_RATE_DATES_SQL = UNUSED_RATE_DATES_SQL_TEMPLATE.format(loaded=LOADED_FEED_SQL, rates=_rates_sql())
RATE_GAPS_SQL = RATE_GAPS_SQL_TEMPLATE.format(loaded=LOADED_FEED_SQL, rates=_rates_sql())
