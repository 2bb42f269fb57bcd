"""Sales reports over curated rows.

Every report is a function of a curated-sales DataFrame (the 22-column curated
layout; ``sales_order_key`` is not needed).  They group first and window later, so
windows and ranks only ever see aggregated rows (one per country and day, month,
brand, product or customer); grouped aggregates are combined map-side, so a busy
day, a best-selling phone or a frequent customer never lands whole in one task.
Local amounts are never added across countries.

``*_SQL`` constants are DuckDB statements of the same results over the staged
tables; they serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import month_start
from orderstar.functions.text import brand_of
from orderstar.operators.topk import top_k_per_group
from orderstar.plans.curate import CURATED_SALES_SQL
from orderstar.schemas import USD_SUM



def _zero_usd() -> Column:
    return F.lit(0).cast(USD_SUM)


def _usd_sum(c: str = "usd_total_order_amt") -> Column:
    return F.sum(c)


def _orders() -> Column:
    return F.count(F.lit(1))


def _with_curated(select_sql: str) -> str:
    return f"WITH curated AS ({CURATED_SALES_SQL})\n{select_sql}"


# --- revenue by country and quarter (the flagship report) ---------------------------------------

def revenue_by_country_quarter(curated: DataFrame) -> DataFrame:
    """Curated sales and their US-dollar total per country, year and quarter (rows without a rate still count)."""
    return curated.groupBy(
        "country",
        F.year("order_dt").alias("order_year"),
        F.quarter("order_dt").alias("order_quarter"),
    ).agg(_orders().alias("orders"), _usd_sum().alias("usd_total"))


USD_REVENUE_BY_COUNTRY_QUARTER_SQL = _with_curated(
    """SELECT country, CAST(year(order_dt) AS INTEGER) AS order_year, CAST(quarter(order_dt) AS INTEGER) AS order_quarter,
  CAST(count(*) AS BIGINT) AS orders, CAST(sum(usd_total_order_amt) AS DECIMAL(33,8)) AS usd_total
FROM curated GROUP BY ALL"""
)


# --- brand and month summary ---------------------------------------------------------------------

def summary_by_brand_month(curated: DataFrame) -> DataFrame:
    return curated.groupBy(
        "country",
        brand_of(F.col("mobile_key")).alias("brand"),
        F.year("order_dt").alias("order_year"),
        F.month("order_dt").alias("order_month"),
    ).agg(
        _orders().alias("orders"),
        F.sum("order_quantity").alias("units"),
        F.sum("local_total_order_amt").alias("local_total"),
        F.sum("local_tax_amt").alias("local_tax"),
        F.sum("usd_total_order_amt").alias("usd_total"),
        F.sum("usd_tax_amt").alias("usd_tax"),
    )


SALES_SUMMARY_BY_BRAND_MONTH_SQL = _with_curated(
    """SELECT country, split_part_or_null AS brand, order_year, order_month, orders, units, local_total, local_tax, usd_total, usd_tax FROM (
SELECT country, CASE WHEN mobile_key IS NULL THEN NULL ELSE string_split(mobile_key, '/')[1] END AS split_part_or_null,
  CAST(year(order_dt) AS INTEGER) AS order_year, CAST(month(order_dt) AS INTEGER) AS order_month,
  CAST(count(*) AS BIGINT) AS orders, CAST(sum(order_quantity) AS BIGINT) AS units,
  CAST(sum(local_total_order_amt) AS DECIMAL(20,2)) AS local_total, CAST(sum(local_tax_amt) AS DECIMAL(20,2)) AS local_tax,
  CAST(sum(usd_total_order_amt) AS DECIMAL(33,8)) AS usd_total, CAST(sum(usd_tax_amt) AS DECIMAL(33,8)) AS usd_tax
FROM curated GROUP BY ALL)"""
)


# --- top products and customers -------------------------------------------------------------------

def top_products(curated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product keys with the highest US-dollar revenue per country (all-NULL revenue ranks last)."""
    per_key = (
        curated.filter(F.col("mobile_key").isNotNull())
        .groupBy("country", "mobile_key")
        .agg(_orders().alias("orders"), _usd_sum().alias("usd_total"))
    )
    ranked = top_k_per_group(
        per_key, ["country"], [F.col("usd_total").desc_nulls_last(), F.col("mobile_key").asc()], k
    )
    return ranked.select("country", F.col("rank").cast("int"), "mobile_key", "orders", "usd_total")


TOP_PRODUCTS_BY_USD_SQL = _with_curated(
    """SELECT country, rank, mobile_key, orders, usd_total FROM (
  SELECT country, mobile_key, CAST(count(*) AS BIGINT) AS orders, CAST(sum(usd_total_order_amt) AS DECIMAL(33,8)) AS usd_total,
    CAST(row_number() OVER (PARTITION BY country ORDER BY sum(usd_total_order_amt) DESC NULLS LAST, mobile_key COLLATE "binary" ASC) AS INTEGER) AS rank
  FROM curated WHERE mobile_key IS NOT NULL GROUP BY country, mobile_key)
WHERE rank <= 10"""
)


def top_customers(curated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers (name, contact, address) with the highest US-dollar spend per country."""
    per_customer = curated.groupBy("country", "customer_name", "contact_no", "shipping_address").agg(
        _orders().alias("orders"), _usd_sum().alias("usd_total")
    )
    ranked = top_k_per_group(
        per_customer,
        ["country"],
        [
            F.col("usd_total").desc_nulls_last(),
            F.col("customer_name").asc_nulls_first(),
            F.col("contact_no").asc_nulls_first(),
            F.col("shipping_address").asc_nulls_first(),
        ],
        k,
    )
    return ranked.select(
        "country", F.col("rank").cast("int"), "customer_name", "contact_no", "shipping_address", "orders", "usd_total"
    )


TOP_CUSTOMERS_BY_USD_SQL = _with_curated(
    """SELECT country, rank, customer_name, contact_no, shipping_address, orders, usd_total FROM (
  SELECT country, customer_name, contact_no, shipping_address, CAST(count(*) AS BIGINT) AS orders,
    CAST(sum(usd_total_order_amt) AS DECIMAL(33,8)) AS usd_total,
    CAST(row_number() OVER (PARTITION BY country ORDER BY sum(usd_total_order_amt) DESC NULLS LAST,
      customer_name COLLATE "binary" ASC NULLS FIRST, contact_no COLLATE "binary" ASC NULLS FIRST,
      shipping_address COLLATE "binary" ASC NULLS FIRST) AS INTEGER) AS rank
  FROM curated GROUP BY country, customer_name, contact_no, shipping_address)
WHERE rank <= 10"""
)


# --- shares by payment and promotion ----------------------------------------------------------------

def _share_of_country(per_group: DataFrame) -> DataFrame:
    """Adds ``order_share``: the group's orders over its country's orders (country totals are tiny)."""
    totals = per_group.groupBy("country").agg(F.sum("orders").alias("_country_orders"))
    return per_group.join(F.broadcast(totals), "country").withColumn(
        "order_share", (F.col("orders") / F.col("_country_orders")).cast("double")
    ).drop("_country_orders")


def payment_mix(curated: DataFrame) -> DataFrame:
    per = curated.groupBy("country", "payment_method", "payment_provider").agg(
        _orders().alias("orders"), _usd_sum().alias("usd_total")
    )
    return _share_of_country(per).select(
        "country", "payment_method", "payment_provider", "orders", "usd_total", "order_share"
    )


PAYMENT_MIX_BY_MARKET_SQL = _with_curated(
    """SELECT country, payment_method, payment_provider, CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(usd_total_order_amt) AS DECIMAL(33,8)) AS usd_total,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY country) AS order_share
FROM curated GROUP BY country, payment_method, payment_provider"""
)


def promotion_usage(curated: DataFrame) -> DataFrame:
    """Per promotion code and country; a missing code counts as the code ``NA`` (no promotion)."""
    per = curated.groupBy("country", F.coalesce(F.col("promotion_code"), F.lit("NA")).alias("promotion_code")).agg(
        _orders().alias("orders"),
        F.sum("local_total_order_amt").alias("local_total"),
        _usd_sum().alias("usd_total"),
    )
    return _share_of_country(per).select("country", "promotion_code", "orders", "local_total", "usd_total", "order_share")


PROMOTION_USAGE_SQL = _with_curated(
    """SELECT country, coalesce(promotion_code, 'NA') AS promotion_code, CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(local_total_order_amt) AS DECIMAL(20,2)) AS local_total, CAST(sum(usd_total_order_amt) AS DECIMAL(33,8)) AS usd_total,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY country) AS order_share
FROM curated GROUP BY country, coalesce(promotion_code, 'NA')"""
)


# --- calendar reports ----------------------------------------------------------------------------

def weekday_weekend(curated: DataFrame) -> DataFrame:
    dow = F.weekday("order_dt")
    return curated.groupBy(
        "country",
        F.date_format("order_dt", "EEEE").alias("day_name"),
        dow.alias("day_of_week"),
        F.when(dow >= 5, F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("day_kind"),
    ).agg(_orders().alias("orders"), _usd_sum().alias("usd_total"), F.count_distinct("order_dt").alias("active_days"))


WEEKDAY_WEEKEND_SALES_SQL = _with_curated(
    """SELECT country, dayname(order_dt) AS day_name, CAST(isodow(order_dt) - 1 AS INTEGER) AS day_of_week,
  CASE WHEN isodow(order_dt) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_kind,
  CAST(count(*) AS BIGINT) AS orders, CAST(sum(usd_total_order_amt) AS DECIMAL(33,8)) AS usd_total,
  CAST(count(DISTINCT order_dt) AS BIGINT) AS active_days
FROM curated GROUP BY ALL"""
)


def daily_totals(curated: DataFrame) -> DataFrame:
    """Orders and US-dollar total (0 when all amounts are NULL) per country and day with sales."""
    return curated.groupBy("country", "order_dt").agg(
        _orders().alias("orders"), F.coalesce(_usd_sum(), _zero_usd()).alias("usd_total")
    )


def daily_sales_with_gaps(curated: DataFrame) -> DataFrame:
    """Daily sales per country over the whole calendar; days without sales get zero rows.

    Each country's row expands into the calendar with a generator whose bounds are
    scalar subqueries, so no sales rows are paired up; only the day totals (one row
    per country and day with sales) are joined in.
    """
    days = daily_totals(curated)
    lo = curated.agg(F.min("order_dt")).scalar()
    hi = curated.agg(F.max("order_dt")).scalar()
    frame = curated.select("country").distinct().select(
        "country", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("order_dt")
    )
    return frame.join(days, ["country", "order_dt"], "left").select(
        "country",
        "order_dt",
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce("usd_total", _zero_usd()).alias("usd_total"),
    )


DAILY_SALES_WITH_GAPS_SQL = _with_curated(
    """, cal AS (SELECT unnest(generate_series(min(order_dt), max(order_dt), INTERVAL 1 DAY))::DATE AS order_dt FROM curated),
ctry AS (SELECT DISTINCT country FROM curated),
d AS (SELECT country, order_dt, count(*) AS orders, coalesce(sum(usd_total_order_amt), 0) AS usd_total FROM curated GROUP BY ALL)
SELECT c.country, k.order_dt, CAST(coalesce(d.orders, 0) AS BIGINT) AS orders, CAST(coalesce(d.usd_total, 0) AS DECIMAL(33,8)) AS usd_total
FROM ctry c CROSS JOIN cal k LEFT JOIN d ON d.country = c.country AND d.order_dt = k.order_dt""".lstrip()
)


def daily_running_total(curated: DataFrame) -> DataFrame:
    """Year-to-date US-dollar revenue and orders per country through each sales day."""
    days = daily_totals(curated)
    ytd = Window.partitionBy("country", F.year("order_dt")).orderBy("order_dt").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return days.select(
        "country",
        "order_dt",
        F.col("usd_total").alias("day_usd"),
        F.sum("usd_total").over(ytd).cast(USD_SUM).alias("ytd_usd"),
        F.sum("orders").over(ytd).cast("bigint").alias("ytd_orders"),
    )


DAILY_RUNNING_USD_TOTAL_SQL = _with_curated(
    """SELECT country, order_dt, CAST(day_usd AS DECIMAL(33,8)) AS day_usd,
  CAST(sum(day_usd) OVER (PARTITION BY country, year(order_dt) ORDER BY order_dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(33,8)) AS ytd_usd,
  CAST(sum(orders) OVER (PARTITION BY country, year(order_dt) ORDER BY order_dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_orders
FROM (SELECT country, order_dt, coalesce(sum(usd_total_order_amt), 0) AS day_usd, count(*) AS orders FROM curated GROUP BY ALL)"""
)


def month_over_month(curated: DataFrame) -> DataFrame:
    """Monthly US-dollar revenue per country from its first to its last month, gaps filled with 0."""
    monthly = curated.groupBy("country", month_start(F.col("order_dt")).alias("month_start")).agg(
        F.coalesce(_usd_sum(), _zero_usd()).alias("usd_total")
    )
    span = monthly.groupBy("country").agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    months = span.select("country", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    filled = months.join(monthly, ["country", "month_start"], "left").withColumn(
        "usd_total", F.coalesce("usd_total", _zero_usd())
    )
    prev = F.lag("usd_total").over(Window.partitionBy("country").orderBy("month_start"))
    out = filled.withColumn("prev_usd_total", prev)
    growth = F.when(
        F.col("prev_usd_total").isNull() | (F.col("prev_usd_total") == 0), F.lit(None).cast("double")
    ).otherwise(F.col("usd_total").cast("double") / F.col("prev_usd_total").cast("double") - 1.0)
    return out.select("country", "month_start", "usd_total", "prev_usd_total", growth.alias("growth"))


MONTH_OVER_MONTH_GROWTH_SQL = _with_curated(
    """, m AS (SELECT country, date_trunc('month', order_dt)::DATE AS month_start, coalesce(sum(usd_total_order_amt), 0) AS usd_total FROM curated GROUP BY ALL),
s AS (SELECT country, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM m GROUP BY country),
f AS (SELECT s.country, s.month_start, coalesce(m.usd_total, 0) AS usd_total FROM s LEFT JOIN m USING (country, month_start))
SELECT country, month_start, CAST(usd_total AS DECIMAL(33,8)) AS usd_total,
  CAST(lag(usd_total) OVER (PARTITION BY country ORDER BY month_start) AS DECIMAL(33,8)) AS prev_usd_total,
  CASE WHEN lag(usd_total) OVER (PARTITION BY country ORDER BY month_start) IS NULL OR lag(usd_total) OVER (PARTITION BY country ORDER BY month_start) = 0 THEN NULL
       ELSE CAST(usd_total AS DOUBLE) / CAST(lag(usd_total) OVER (PARTITION BY country ORDER BY month_start) AS DOUBLE) - 1 END AS growth
FROM f""".lstrip()
)


def brand_rank(curated: DataFrame) -> DataFrame:
    per = curated.groupBy(
        "country",
        F.year("order_dt").alias("order_year"),
        F.quarter("order_dt").alias("order_quarter"),
        brand_of(F.col("mobile_key")).alias("brand"),
    ).agg(_orders().alias("orders"), F.coalesce(_usd_sum(), _zero_usd()).alias("usd_total"))
    w = Window.partitionBy("country", "order_year", "order_quarter").orderBy(F.col("usd_total").desc())
    return per.withColumn("brand_rank", F.dense_rank().over(w).cast("int"))


BRAND_RANK_BY_QUARTER_SQL = _with_curated(
    """SELECT *, CAST(dense_rank() OVER (PARTITION BY country, order_year, order_quarter ORDER BY usd_total DESC) AS INTEGER) AS brand_rank FROM (
  SELECT country, CAST(year(order_dt) AS INTEGER) AS order_year, CAST(quarter(order_dt) AS INTEGER) AS order_quarter,
    CASE WHEN mobile_key IS NULL THEN NULL ELSE string_split(mobile_key, '/')[1] END AS brand,
    CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(usd_total_order_amt), 0) AS DECIMAL(33,8)) AS usd_total
  FROM curated GROUP BY ALL)"""
)


def average_order_value(curated: DataFrame) -> DataFrame:
    """Mean local and US-dollar order value per country and month.

    Spark's decimal average keeps four more decimals than its input and rounds half
    up, which is exactly decimal(14,6) for local and decimal(27,12) for US-dollar amounts.
    """
    return curated.groupBy(
        "country", F.year("order_dt").alias("order_year"), F.month("order_dt").alias("order_month")
    ).agg(
        _orders().alias("orders"),
        F.avg("local_total_order_amt").alias("avg_local"),
        F.avg("usd_total_order_amt").alias("avg_usd"),
    )


def tax_share(curated: DataFrame) -> DataFrame:
    both = curated.filter(F.col("local_total_order_amt").isNotNull() & F.col("local_tax_amt").isNotNull())
    per = both.groupBy("country").agg(
        F.sum("local_total_order_amt").alias("local_total"),
        F.sum("local_tax_amt").alias("local_tax"),
        F.sum("usd_tax_amt").alias("usd_tax"),
    )
    share = F.when(F.col("local_total") == 0, F.lit(None).cast("double")).otherwise(
        F.col("local_tax").cast("double") / F.col("local_total").cast("double")
    )
    return per.select("country", "local_total", "local_tax", share.alias("tax_share"), "usd_tax")


TAX_SHARE_BY_MARKET_SQL = _with_curated(
    """SELECT country, CAST(sum(local_total_order_amt) AS DECIMAL(20,2)) AS local_total, CAST(sum(local_tax_amt) AS DECIMAL(20,2)) AS local_tax,
  CASE WHEN sum(local_total_order_amt) = 0 THEN NULL ELSE CAST(sum(local_tax_amt) AS DOUBLE) / CAST(sum(local_total_order_amt) AS DOUBLE) END AS tax_share,
  CAST(sum(usd_tax_amt) AS DECIMAL(33,8)) AS usd_tax
FROM curated WHERE local_total_order_amt IS NOT NULL AND local_tax_amt IS NOT NULL GROUP BY country"""
)


# --- customers -----------------------------------------------------------------------------------

CUSTOMER = ["customer_name", "contact_no", "shipping_address"]


def repeat_customers(curated: DataFrame) -> DataFrame:
    per = curated.groupBy("country", *CUSTOMER).agg(_orders().alias("orders"), _usd_sum().alias("usd"))
    out = per.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("orders") >= 2, True)).alias("repeat_customers"),
        F.sum(F.when(F.col("orders") >= 2, F.col("usd"))).cast(USD_SUM).alias("repeat_usd"),
    )
    return out.select(
        "country",
        "customers",
        "repeat_customers",
        (F.col("repeat_customers") / F.col("customers")).cast("double").alias("repeat_share"),
        "repeat_usd",
    )


REPEAT_CUSTOMERS_SQL = _with_curated(
    """SELECT country, CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE orders >= 2) AS BIGINT) AS repeat_customers,
  CAST(count(*) FILTER (WHERE orders >= 2) AS DOUBLE) / count(*) AS repeat_share,
  CAST(sum(usd) FILTER (WHERE orders >= 2) AS DECIMAL(33,8)) AS repeat_usd
FROM (SELECT country, customer_name, contact_no, shipping_address, count(*) AS orders, sum(usd_total_order_amt) AS usd
      FROM curated GROUP BY ALL) GROUP BY country"""
)


def new_customers_by_month(curated: DataFrame) -> DataFrame:
    """New and returning customers per country and month, by each customer's first month.

    Works on one row per customer and month, so a customer who orders very often
    is still a single small row per month.
    """
    active = curated.select("country", *CUSTOMER, month_start(F.col("order_dt")).alias("month_start")).distinct()
    first = active.groupBy("country", *CUSTOMER).agg(F.min("month_start").alias("first_month"))
    first = first.select(*[F.col(c).alias(f"_f_{c}") for c in ["country", *CUSTOMER]], "first_month")
    cond = [active[c].eqNullSafe(first[f"_f_{c}"]) for c in ["country", *CUSTOMER]]
    joined = active.join(first, cond).select("country", "month_start", "first_month")
    return joined.groupBy("country", "month_start").agg(
        F.count(F.when(F.col("first_month") == F.col("month_start"), True)).alias("new_customers"),
        F.count(F.when(F.col("first_month") < F.col("month_start"), True)).alias("returning_customers"),
        F.count(F.lit(1)).alias("active"),
    )


NEW_CUSTOMERS_BY_MONTH_SQL = _with_curated(
    """, a AS (SELECT DISTINCT country, customer_name, contact_no, shipping_address, date_trunc('month', order_dt)::DATE AS month_start FROM curated),
f AS (SELECT country, customer_name, contact_no, shipping_address, min(month_start) AS first_month FROM a GROUP BY ALL)
SELECT a.country, a.month_start, CAST(count(*) FILTER (WHERE f.first_month = a.month_start) AS BIGINT) AS new_customers,
  CAST(count(*) FILTER (WHERE f.first_month < a.month_start) AS BIGINT) AS returning_customers, CAST(count(*) AS BIGINT) AS active
FROM a JOIN f ON a.country IS NOT DISTINCT FROM f.country AND a.customer_name IS NOT DISTINCT FROM f.customer_name
  AND a.contact_no IS NOT DISTINCT FROM f.contact_no AND a.shipping_address IS NOT DISTINCT FROM f.shipping_address
GROUP BY a.country, a.month_start""".lstrip()
)


def cohort_retention(curated: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many buy in each later month, and for how much.

    Rows are first summed per customer and month, so the window over one customer sees a row a month at most.
    """
    customer = ["country", *CUSTOMER]
    monthly = curated.groupBy(*customer, month_start(F.col("order_dt")).alias("month")).agg(_usd_sum().alias("usd"))
    cohort = F.min("month").over(Window.partitionBy(*customer))
    active = (
        monthly.withColumn("cohort_month", cohort)
        .groupBy("country", "cohort_month", "month")
        .agg(_orders().alias("active_customers"), F.sum("usd").cast(USD_SUM).alias("usd_total"))
    )
    # All customers of a cohort buy in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(
        Window.partitionBy("country", "cohort_month")
    )
    return active.withColumn("cohort_customers", size).select(
        "country",
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).cast("double").alias("retention"),
        "usd_total",
    )


CUSTOMER_COHORT_RETENTION_SQL = _with_curated(
    """, named AS (SELECT country, who AS customer, date_trunc('month', order_dt)::DATE AS month, usd_total_order_amt AS usd
  FROM (SELECT *, {'n': customer_name, 'c': contact_no, 'a': shipping_address} AS who FROM curated)),
cohorts AS (SELECT country, customer, min(month) AS cohort_month FROM named GROUP BY ALL),
sizes AS (SELECT country, cohort_month, count(*) AS n FROM cohorts GROUP BY ALL)
SELECT country, cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
  CAST(any_value(n) AS BIGINT) AS cohort_customers, CAST(count(DISTINCT customer) AS BIGINT) AS active_customers,
  CAST(count(DISTINCT customer) AS DOUBLE) / any_value(n) AS retention, CAST(sum(usd) AS DECIMAL(33,8)) AS usd_total
FROM named JOIN cohorts USING (country, customer) JOIN sizes USING (country, cohort_month)
GROUP BY country, cohort_month, month""".lstrip()
)


def customer_namesakes(curated: DataFrame) -> DataFrame:
    named = curated.filter(F.col("customer_name").isNotNull())
    return (
        named.groupBy("country", "customer_name")
        .agg(
            F.count_distinct(F.struct("contact_no", "shipping_address")).alias("combinations"),
            _orders().alias("orders"),
        )
        .filter(F.col("combinations") >= 2)
    )


CUSTOMER_NAMESAKES_SQL = _with_curated(
    """SELECT country, customer_name, CAST(count(DISTINCT {'c': contact_no, 'a': shipping_address}) AS BIGINT) AS combinations,
  CAST(count(*) AS BIGINT) AS orders
FROM curated WHERE customer_name IS NOT NULL GROUP BY country, customer_name
HAVING count(DISTINCT {'c': contact_no, 'a': shipping_address}) >= 2"""
)


# --- products ------------------------------------------------------------------------------------

def counts_with_total(df: DataFrame, key: str, name: str = "orders") -> DataFrame:
    """Rows per ``key`` (NULL its own value) with the grand total, a scalar sum of these counts, on every row."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return counts.withColumn("_total", counts.agg(F.sum(name)).scalar())


def product_order_share(curated: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` product keys with the most curated orders overall, with their share and running share.

    One aggregation gives the per-key counts and the grand total; only the ``k``
    rows left after the top-k sort are numbered.
    """
    per_key = counts_with_total(curated, "mobile_key")
    order = [F.col("orders").desc(), F.col("mobile_key").asc_nulls_last()]
    top = per_key.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    share = (F.col("orders") / F.col("_total")).cast("double")
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.select("rank", "mobile_key", "orders", share.alias("share")).withColumn(
        "cumulative_share", F.sum("share").over(running)
    )


PRODUCT_ORDER_SHARE_SQL = _with_curated(
    """SELECT rank, mobile_key, orders, share, sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, mobile_key COLLATE "binary" ASC NULLS LAST) AS INTEGER) AS rank, mobile_key,
    CAST(count(*) AS BIGINT) AS orders, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
  FROM curated GROUP BY mobile_key) WHERE rank <= 20"""
)


# --- dates and rates -----------------------------------------------------------------------------

def order_date_bounds(curated: DataFrame) -> DataFrame:
    """First and last order day per country, plus an ``ALL`` row (NULL dates and 0 rows when empty)."""
    per = curated.groupBy("country").agg(
        F.min("order_dt").alias("first_day"), F.max("order_dt").alias("last_day"), _orders().alias("rows")
    )
    overall = curated.agg(
        F.min("order_dt").alias("first_day"), F.max("order_dt").alias("last_day"), _orders().alias("rows")
    ).select(F.lit("ALL").alias("country"), "first_day", "last_day", "rows")
    both = per.unionByName(overall)
    return both.select(
        "country",
        "first_day",
        "last_day",
        (F.datediff("last_day", "first_day") + 1).cast("int").alias("days"),
        F.col("rows").cast("bigint"),
    )


ORDER_DATE_BOUNDS_SQL = _with_curated(
    """SELECT country, first_day, last_day, CAST(last_day - first_day + 1 AS INTEGER) AS days, rows FROM (
  SELECT country, min(order_dt) AS first_day, max(order_dt) AS last_day, CAST(count(*) AS BIGINT) AS rows FROM curated GROUP BY country
  UNION ALL
  SELECT 'ALL', min(order_dt), max(order_dt), CAST(count(*) AS BIGINT) FROM curated)"""
)


def fx_effect_by_month(curated: DataFrame) -> DataFrame:
    rated = curated.filter(F.col("exchange_rate").isNotNull() & F.col("local_total_order_amt").isNotNull())
    per = rated.groupBy(
        "country", F.year("order_dt").alias("order_year"), F.month("order_dt").alias("order_month")
    ).agg(
        F.sum("local_total_order_amt").alias("local_total"),
        F.sum("usd_total_order_amt").alias("usd_total"),
        F.min("exchange_rate").alias("min_rate"),
        F.max("exchange_rate").alias("max_rate"),
    )
    eff = F.when((F.col("usd_total") == 0) | F.col("usd_total").isNull(), F.lit(None).cast("double")).otherwise(
        F.col("local_total").cast("double") / F.col("usd_total").cast("double")
    )
    return per.select(
        "country", "order_year", "order_month", "local_total", "usd_total", eff.alias("effective_rate"), "min_rate", "max_rate"
    )


FX_EFFECT_BY_MONTH_SQL = _with_curated(
    """SELECT country, CAST(year(order_dt) AS INTEGER) AS order_year, CAST(month(order_dt) AS INTEGER) AS order_month,
  CAST(sum(local_total_order_amt) AS DECIMAL(20,2)) AS local_total, CAST(sum(usd_total_order_amt) AS DECIMAL(33,8)) AS usd_total,
  CASE WHEN sum(usd_total_order_amt) = 0 THEN NULL ELSE CAST(sum(local_total_order_amt) AS DOUBLE) / CAST(sum(usd_total_order_amt) AS DOUBLE) END AS effective_rate,
  min(exchange_rate) AS min_rate, max(exchange_rate) AS max_rate
FROM curated WHERE exchange_rate IS NOT NULL AND local_total_order_amt IS NOT NULL GROUP BY ALL"""
)


def sales_without_rate(curated: DataFrame, rates: DataFrame) -> DataFrame:
    """Curated rows lacking a rate per country and day, and whether the day or only the cell is missing."""
    missing = curated.filter(F.col("exchange_rate").isNull()).groupBy("country", "order_dt").agg(
        _orders().alias("rows"), F.sum("local_total_order_amt").alias("local_total")
    )
    days = F.broadcast(rates.select(F.col("rate_date").alias("order_dt")).distinct().withColumn("_has_day", F.lit(True)))
    return missing.join(days, "order_dt", "left").select(
        "country",
        "order_dt",
        "rows",
        "local_total",
        F.when(F.col("_has_day"), F.lit("blank_rate")).otherwise(F.lit("no_rate_day")).alias("reason"),
    )


def sales_without_rate_sql(rates_sql: str) -> str:
    return _with_curated(
        f""", r AS ({rates_sql})
SELECT country, order_dt, CAST(count(*) AS BIGINT) AS rows, CAST(sum(local_total_order_amt) AS DECIMAL(20,2)) AS local_total,
  CASE WHEN order_dt IN (SELECT rate_date FROM r) THEN 'blank_rate' ELSE 'no_rate_day' END AS reason
FROM curated WHERE exchange_rate IS NULL GROUP BY country, order_dt""".lstrip()
    )


# --- approximate reports -------------------------------------------------------------------------

def approx_distinct_customers_by_month(curated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per country and month (1% standard error by default)."""
    customer = F.struct(*CUSTOMER)
    return curated.groupBy("country", month_start(F.col("order_dt")).alias("month_start")).agg(
        F.approx_count_distinct(customer, rsd).cast("double").alias("customers_estimate"),
        _orders().alias("orders"),
    )


def approx_order_value_quantiles(curated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of US-dollar order value per country (rank error 1/accuracy)."""
    valued = curated.filter(F.col("usd_total_order_amt").isNotNull())
    q = F.percentile_approx(F.col("usd_total_order_amt").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return valued.groupBy("country").agg(_orders().alias("values"), q.alias("_q")).select(
        "country", "values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def frequent_products(curated: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product keys holding at least ``min_share`` of curated orders, with their order counts.

    Counts and the total come from one rollup over the curated rows, with
    map-side partial counts per key (the number of product keys is small).
    """
    per_key = counts_with_total(curated, "mobile_key", "n").filter(F.col("mobile_key").isNotNull())
    return per_key.filter(F.col("n") >= F.lit(min_share) * F.col("_total")).select(
        "mobile_key", F.col("n").cast("double").alias("estimated_rows")
    )


APPROX_TOP_PRODUCTS_SQL = _with_curated(
    """SELECT mobile_key, CAST(count(*) AS DOUBLE) AS estimated_rows FROM curated WHERE mobile_key IS NOT NULL GROUP BY mobile_key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM curated)"""
)


def _exact_avg_sql(column: str, in_scale: int, out_precision: int, out_scale: int) -> str:
    """Mean of a decimal column rounded half away from zero, in integer arithmetic (no floating point)."""
    s = f"CAST(sum({column}) * {10 ** in_scale} AS HUGEINT)"
    n = f"count({column})"
    shift = 10 ** (out_scale - in_scale)
    q = f"((2 * abs({s}) * {shift} + {n}) // (2 * {n}))"
    signed = f"(CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * {q}"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST({signed} AS DECIMAL(38,0)) * CAST('{1 / 10 ** out_scale:.{out_scale}f}' AS DECIMAL({out_scale + 1},{out_scale})) "
        f"AS DECIMAL({out_precision},{out_scale})) END"
    )


AVERAGE_ORDER_VALUE_BY_MONTH_SQL = _with_curated(
    f"""SELECT country, CAST(year(order_dt) AS INTEGER) AS order_year, CAST(month(order_dt) AS INTEGER) AS order_month,
  CAST(count(*) AS BIGINT) AS orders,
  {_exact_avg_sql("local_total_order_amt", 2, 14, 6)} AS avg_local,
  {_exact_avg_sql("usd_total_order_amt", 8, 27, 12)} AS avg_usd
FROM curated GROUP BY ALL"""
)


def _sales_without_rate_sql() -> str:
    from orderstar.sources.rates import FX_RATES_SQL

    return sales_without_rate_sql(FX_RATES_SQL)


SALES_WITHOUT_RATE_SQL = _sales_without_rate_sql()
