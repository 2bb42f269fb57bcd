"""Daily orders of the coming weeks, from each country's trend and weekday pattern.

The trend is the least-squares line of a country's daily orders, days without orders included. What a weekday usually
lies above or below it is added to the forecast. Both follow from a few sums per country, which one pass over the sales
adds up before any shuffle; the calendar itself is never generated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import day_counter
from orderstar.plans.curate import CURATED_SALES_SQL

HORIZON_DAYS = 28


def forecast_daily_orders(curated: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Expected orders of each country on each of the ``horizon`` days after the last order day of all countries."""
    per_country = curated.groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.unix_date("order_dt")).alias("dates"),
        F.min("order_dt").alias("first"),
        F.max("order_dt").alias("last"),
        F.array(*[F.count_if(F.weekday("order_dt") == d) for d in range(7)]).alias("by_weekday"),
    )
    every_country = Window.partitionBy()  # one row per country
    sums = per_country.withColumns({"first": F.min("first").over(every_country), "last": F.max("last").over(every_country)})
    days = day_counter(F.col("last"), F.col("first")).cast("double")
    # sum of the orders' day numbers, which start at 1
    numbers = F.col("dates") - F.col("orders") * (F.unix_date("first") - 1)
    sums = sums.withColumns({"days": days, "numbers": numbers}).withColumn("middle", (F.col("days") + 1) / 2)
    slope = 12 * (F.col("numbers") - F.col("orders") * F.col("middle")) / (F.col("days") * (F.col("days") * F.col("days") - 1))
    sums = sums.withColumn("slope", F.when(F.col("days") > 1, slope).otherwise(0.0))

    def trend(day: Column) -> Column:
        return F.col("orders") / F.col("days") + F.col("slope") * (day - F.col("middle"))

    coming = sums.withColumn("order_dt", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))))
    coming = coming.withColumn("day_no", day_counter(F.col("order_dt"), F.col("first")))
    # The period's days of the same weekday: the first of them, how many there are, and their mean.
    first_same = (F.col("day_no") - 1) % 7 + 1
    same = F.floor((F.col("days") - first_same) / 7) + 1
    coming = coming.withColumns({"same": same, "same_middle": first_same + 7 * (same - 1) / 2})
    usual = F.get("by_weekday", F.weekday("order_dt")) / F.nullif("same", F.lit(0)) - trend(F.col("same_middle"))
    expected = trend(F.col("day_no")) + F.coalesce(usual, F.lit(0.0))
    return coming.select("country", "order_dt", "day_no", F.greatest(expected, F.lit(0.0)).alias("orders_forecast"))


FORECAST_DAILY_ORDERS_SQL = f"""
WITH curated AS ({CURATED_SALES_SQL}),
period AS (SELECT min(order_dt) AS first, max(order_dt) AS last FROM curated),
calendar AS (
  SELECT CAST(unnest(generate_series(first, last + 28, INTERVAL 1 DAY)) AS DATE) AS order_dt, first, last FROM period WHERE first IS NOT NULL),
daily AS (
  SELECT c.country, k.order_dt, CAST(k.order_dt - k.first + 1 AS INTEGER) AS day_no, k.order_dt > k.last AS coming, count(s.order_dt) AS orders
  FROM (SELECT DISTINCT country FROM curated) c CROSS JOIN calendar k
  LEFT JOIN curated s ON s.country = c.country AND s.order_dt = k.order_dt GROUP BY ALL),
line AS (
  SELECT country, CASE WHEN count(*) > 1 THEN regr_slope(orders, day_no) ELSE 0 END AS slope, avg(orders) AS level, avg(day_no) AS middle
  FROM daily WHERE NOT coming GROUP BY country),
compared AS (SELECT d.*, level + slope * (day_no - middle) AS trend FROM daily d JOIN line USING (country)),
weekdays AS (SELECT country, isodow(order_dt) AS weekday, avg(orders - trend) AS effect FROM compared WHERE NOT coming GROUP BY ALL)
SELECT c.country, order_dt, day_no, greatest(trend + coalesce(effect, 0), 0) AS orders_forecast
FROM compared c LEFT JOIN weekdays w ON w.country = c.country AND w.weekday = isodow(order_dt) WHERE coming
"""
