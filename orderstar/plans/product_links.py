"""Phones that the same customers buy, for recommendations and bundles.

Purchases are first reduced to one row per customer and product, however often they were repeated, and products with too
few buyers to be linked at all drop out. Customers who bought very many products are split into shares, so that no task
has to pair up all of one customer's products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.joins import broadcast_if_small
from orderstar.operators.topk import top_k_per_group
from orderstar.plans.curate import CURATED_SALES_SQL
from orderstar.plans.reports import CUSTOMER
from orderstar.sources.tables import stored

MIN_COMMON_BUYERS = 5
LINKS_PER_PRODUCT = 10
#: Products of one customer that one share pairs with all of the customer's others.
SHARE = 500


def bought_together(
    curated: DataFrame, min_common: int = MIN_COMMON_BUYERS, links: int = LINKS_PER_PRODUCT, share: int = SHARE
) -> DataFrame:
    """The products most strongly linked to each product by common buyers.

    The strength of a link is the square of the common buyers over the product of both numbers of buyers. Links are
    ranked by exact fractions, which holds for up to a billion buyers of a product.
    """
    customer = F.struct("country", *CUSTOMER).alias("customer")  # equal structs may hold NULLs
    bought = stored(curated.where("mobile_key IS NOT NULL").select(customer, "mobile_key").distinct(), "purchases")
    buyers = bought.groupBy("mobile_key").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= min_common)
    buyers = stored(buyers, "buyers")
    bought = bought.join(broadcast_if_small(buyers.select("mobile_key")), "mobile_key")

    large = bought.groupBy("customer").agg(F.count(F.lit(1)).alias("products")).where(F.col("products") > share)
    large = broadcast_if_small(large.select("customer", F.ceil(F.col("products") / share).cast("int").alias("shares")))
    bought = bought.join(large, "customer", "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
    one = bought.select("customer", F.pmod(F.xxhash64("mobile_key"), "shares").cast("int").alias("share"), F.col("mobile_key").alias("a"))
    other = bought.select("customer", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("mobile_key").alias("b"))
    common = one.join(other, ["customer", "share"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_buyers"))

    ways = [F.struct(F.col(x).alias("mobile_key"), F.col(y).alias("linked_key")) for x, y in ("ab", "ba")]
    linked = common.where(F.col("common_buyers") >= min_common).select("common_buyers", F.inline(F.array(*ways)))
    linked = linked.join(buyers, "mobile_key").join(buyers.select(F.col("mobile_key").alias("linked_key"), F.col("buyers").alias("linked_buyers")), "linked_key")
    squared = F.col("common_buyers") * F.col("common_buyers")
    # For one product only this part of the strength differs; 20 decimal places tell any two such fractions apart.
    part = squared.cast("decimal(27,9)") / F.col("linked_buyers").cast("decimal(10,0)")
    ranked = top_k_per_group(
        linked.withColumn("part", part), ["mobile_key"], [F.desc("part"), F.desc("common_buyers"), F.asc("linked_key")], links, "link_rank"
    )
    strength = squared.cast("double") / (F.col("buyers").cast("double") * F.col("linked_buyers"))
    return ranked.select("mobile_key", "linked_key", "link_rank", "buyers", "common_buyers", strength.alias("strength"))


BOUGHT_TOGETHER_SQL = f"""
WITH curated AS ({CURATED_SALES_SQL}),
customers AS (SELECT country, customer_name, contact_no, shipping_address, row_number() OVER () AS customer FROM curated GROUP BY ALL),
bought AS (
  SELECT DISTINCT k.customer, c.mobile_key FROM curated c JOIN customers k
    ON c.country = k.country AND c.customer_name IS NOT DISTINCT FROM k.customer_name
    AND c.contact_no IS NOT DISTINCT FROM k.contact_no AND c.shipping_address IS NOT DISTINCT FROM k.shipping_address
  WHERE c.mobile_key IS NOT NULL),
buyers AS (SELECT mobile_key, count(*) AS buyers FROM bought GROUP BY mobile_key),
common AS (
  SELECT a.mobile_key, b.mobile_key AS linked_key, count(*) AS common_buyers
  FROM bought a JOIN bought b ON a.customer = b.customer AND a.mobile_key <> b.mobile_key GROUP BY ALL HAVING count(*) >= 5),
ranked AS (
  SELECT c.*, x.buyers, y.buyers AS linked_buyers,
    CAST(row_number() OVER (PARTITION BY c.mobile_key ORDER BY CAST(common_buyers * common_buyers AS DOUBLE) / y.buyers DESC,
      common_buyers DESC, linked_key) AS INTEGER) AS link_rank
  FROM common c JOIN buyers x ON c.mobile_key = x.mobile_key JOIN buyers y ON linked_key = y.mobile_key)
SELECT mobile_key, linked_key, link_rank, buyers, common_buyers,
  CAST(common_buyers * common_buyers AS DOUBLE) / (CAST(buyers AS DOUBLE) * linked_buyers) AS strength
FROM ranked WHERE link_rank <= 10
"""
