"""US-dollar revenue with the last known exchange rate on days that have none.

Curation leaves a sale without a rate if its day has none, so dollar totals of such months are too low. Here these
sales take their market's latest earlier rate, and the report shows what that changes. Later rates never count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import month_start
from orderstar.functions.numbers import to_usd
from orderstar.markets import MARKETS, Market
from orderstar.operators.joins import broadcast_if_small
from orderstar.plans.curate import CURATED_SALES_SQL, usd_sql
from orderstar.schemas import APPLIED_RATE, USD_SUM
from orderstar.sources.rates import FX_RATES_SQL


def complete_usd_by_month(curated: DataFrame, rates: DataFrame, markets: Iterable[Market] | None = None) -> DataFrame:
    """Per country and month, the dollar total as stored and with earlier rates carried to days without one."""
    quotes = [F.struct(F.lit(m.code).alias("country"), F.col(m.rate_column).cast(APPLIED_RATE).alias("rate")) for m in markets or MARKETS.values()]
    known = rates.select("rate_date", F.inline(F.array(*quotes))).where("rate IS NOT NULL")
    following = F.lead("rate_date").over(Window.partitionBy("country").orderBy("rate_date"))
    known = known.withColumn("next_date", following)
    # Days between two rates, each with the rate before it, so that sales find theirs by equality.
    between = F.sequence(F.date_add("rate_date", 1), F.date_sub("next_date", 1))
    gaps = known.where("date_diff(next_date, rate_date) > 1").select("country", F.explode(between).alias("order_dt"), F.struct("rate_date", "rate").alias("gap"))
    # After a market's last rate there is no end to the gap: one row per market.
    last = known.where("next_date IS NULL").select("country", F.struct("rate_date", "rate").alias("last"))

    rows = curated.select("country", "order_dt", "local_total_order_amt", "exchange_rate", "usd_total_order_amt")
    rows = rows.join(broadcast_if_small(gaps), ["country", "order_dt"], "left").join(F.broadcast(last), "country", "left")
    earlier = F.coalesce("gap", F.when(F.col("order_dt") > F.col("last.rate_date"), F.col("last")))
    rows = rows.withColumn("carried", F.when(F.isnull("exchange_rate"), earlier))
    usd = F.coalesce("usd_total_order_amt", to_usd(F.col("local_total_order_amt"), F.col("carried.rate")))
    return rows.groupBy("country", month_start(F.col("order_dt")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("carried").alias("carried_orders"),
        F.max(F.date_diff("order_dt", F.col("carried.rate_date"))).alias("longest_carry"),
        F.sum("usd_total_order_amt").cast(USD_SUM).alias("usd_stored"),
        F.sum(usd).cast(USD_SUM).alias("usd_complete"),
    )


COMPLETE_USD_BY_MONTH_SQL = f"""
WITH curated AS ({CURATED_SALES_SQL}),
rates AS ({FX_RATES_SQL}),
known AS (
  SELECT 'IN' AS country, rate_date, usd2inr AS rate FROM rates WHERE usd2inr IS NOT NULL
  UNION ALL SELECT 'US', rate_date, usd2usd FROM rates WHERE usd2usd IS NOT NULL
  UNION ALL SELECT 'FR', rate_date, usd2eu FROM rates WHERE usd2eu IS NOT NULL),
priced AS (
  SELECT c.*, k.rate_date, {usd_sql("c.local_total_order_amt", "k.rate")} AS usd
  FROM curated c ASOF LEFT JOIN known k ON c.country = k.country AND c.order_dt >= k.rate_date)
SELECT country, CAST(date_trunc('month', order_dt) AS DATE) AS month_start, count(*) AS orders,
  count(rate_date) FILTER (exchange_rate IS NULL) AS carried_orders,
  CAST(max(order_dt - rate_date) FILTER (exchange_rate IS NULL) AS INTEGER) AS longest_carry,
  CAST(sum(usd_total_order_amt) AS DECIMAL(33,8)) AS usd_stored, CAST(sum(usd) AS DECIMAL(33,8)) AS usd_complete
FROM priced GROUP BY ALL
"""
