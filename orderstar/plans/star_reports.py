"""Reports that read the stored star: the fact joined to its dimensions by key, never the feed or the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.plans.curate import CURATED_SALES_SQL
from orderstar.plans.dimensions import DATE, PRODUCT, PROMO_CODE, REGION, stored
from orderstar.plans.fact import FOREIGN_KEYS
from orderstar.schemas import USD_SUM
from orderstar.sources.warehouse import Warehouse

LEVELS = ["order_year", "order_quarter", "country", "brand"]


def sales_rollup(wh: Warehouse) -> DataFrame:
    """Sales with subtotals: 0 all, 1 per year, 2 per quarter, 3 per country, 4 per phone brand.

    Sales are summed per group of the lowest level and customer before the subtotals multiply the rows.
    """
    sales = wh.read_fact().drop("country", "order_month")
    attributes = {DATE: ["order_year", "order_quarter", "order_weekday"], REGION: ["country"], PRODUCT: ["brand"], PROMO_CODE: ["promotion_code"]}
    for dim, columns in attributes.items():
        sales = sales.join(stored(wh, dim).select(F.col(dim.key).alias(FOREIGN_KEYS[dim.name]), *columns), FOREIGN_KEYS[dim.name])
    per_customer = sales.groupBy(*LEVELS, "customer_id_fk").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_quantity").alias("units"),
        F.count(F.when(F.col("promotion_code") != "NA", True)).alias("promo_orders"),
        F.count(F.when(F.col("order_weekday") == "Weekend", True)).alias("weekend_orders"),
        F.sum("usd_total_order_amt").alias("usd_total"),
    )
    # A customer's rows lie together before the subtotals multiply them, so only totals are shuffled afterwards.
    level = F.explode(F.sequence(F.lit(0), F.lit(len(LEVELS)))).alias("level")
    levels = per_customer.repartition("customer_id_fk").select("*", level)
    for depth, column in enumerate(LEVELS):
        levels = levels.withColumn(column, F.when(F.col("level") > depth, F.col(column)))
    sums = ["orders", "units", "promo_orders", "weekend_orders", "usd_total"]
    customers = levels.groupBy("level", *LEVELS, "customer_id_fk").agg(*[F.sum(c).alias(c) for c in sums])
    totals = customers.groupBy("level", *LEVELS).agg(F.count("customer_id_fk").alias("customers"), *[F.sum(c).alias(c) for c in sums])
    usd_total = F.col("usd_total").cast(USD_SUM).alias("usd_total")
    return totals.select("level", *LEVELS, "orders", "units", "customers", "promo_orders", "weekend_orders", usd_total)


STAR_SALES_ROLLUP_SQL = f"""WITH sales AS (
  SELECT *, CAST(year(order_dt) AS INTEGER) AS order_year, CAST(quarter(order_dt) AS INTEGER) AS order_quarter,
    CASE WHEN mobile_key IS NOT NULL THEN string_split(mobile_key, '/')[1] END AS brand,
    {{'n': customer_name, 'c': contact_no, 'a': shipping_address, 'm': country}} AS customer
  FROM ({CURATED_SALES_SQL}))
SELECT CAST(4 - bit_count(GROUPING(order_year, order_quarter, country, brand)) AS INTEGER) AS level,
  order_year, order_quarter, country, brand, CAST(count(*) AS BIGINT) AS orders, CAST(sum(order_quantity) AS BIGINT) AS units,
  CAST(count(DISTINCT customer) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE coalesce(promotion_code, 'NA') <> 'NA') AS BIGINT) AS promo_orders,
  CAST(count(*) FILTER (WHERE isodow(order_dt) >= 6) AS BIGINT) AS weekend_orders,
  CAST(sum(usd_total_order_amt) AS DECIMAL(33,8)) AS usd_total
FROM sales GROUP BY ROLLUP (order_year, order_quarter, country, brand)"""
