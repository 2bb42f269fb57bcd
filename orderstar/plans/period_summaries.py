"""Distinct customers and order values of any period, answered from small monthly summaries.

Distinct customers of a quarter are not the sum of its months, and a median is no average of medians. So each country
and month keeps two sketches that can be merged: one of its customers and one of its order values. They have a bounded
size however many sales there are, and a correction of one month replaces only that month's summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.plans.reports import CUSTOMER
from orderstar.sources.warehouse import Warehouse, order_month

#: 2**14 registers: a standard error below 1% of the number of customers.
CUSTOMER_SKETCH = 14
#: Ranks of order values are off by less than 0.5% in nearly all sketches of this size.
VALUE_SKETCH = 800

SUMMARY = "orders long, customers binary, order_values binary, country string, order_month string"


def summaries_path(wh: Warehouse) -> str:
    return f"{wh.root}/consumption/monthly_summary"


def summarise(curated: DataFrame) -> DataFrame:
    """One summary per country and order month of the curated rows."""
    # NULL is a value of its own here: a customer without a number is not one without an address
    customer = F.xxhash64(*[x for c in CUSTOMER for x in (F.isnull(c), F.col(c))])
    return curated.groupBy("country", order_month(F.col("order_dt")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_agg(customer, CUSTOMER_SKETCH).alias("customers"),
        F.kll_sketch_agg_double(F.col("usd_total_order_amt").cast("double"), VALUE_SKETCH).alias("order_values"),
    )


def store_summaries(wh: Warehouse, months: list[str] | None = None) -> None:
    """Store the summaries of all months, or replace those of some (``yyyy-MM``)."""
    curated = wh.read_curated()
    if months is not None:
        curated = curated.where(F.col("order_month").isin(months))
    summaries = summarise(curated.drop("order_month"))
    wh.replace_partitions(summaries.select("orders", "customers", "order_values", "country", "order_month"), summaries_path(wh), ["country", "order_month"])


def stored_summaries(wh: Warehouse) -> DataFrame:
    return wh.spark.read.schema(SUMMARY).parquet(summaries_path(wh))


def sales_by_period(summaries: DataFrame) -> DataFrame:
    """Orders, distinct customers and order-value quantiles of each country by quarter, by year and overall."""
    month = F.to_date(F.concat("order_month", F.lit("-01")))
    periods = F.array(
        *[F.struct(F.lit(p).alias("period"), F.trunc(month, p).alias("period_start")) for p in ("quarter", "year")],
        F.struct(F.lit("all").alias("period"), F.lit(None).cast("date").alias("period_start")),
    )
    merged = (
        summaries.select("country", "orders", "customers", "order_values", F.inline(periods))
        .groupBy("country", "period", "period_start")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers_estimate"),
            F.kll_merge_agg_double("order_values", VALUE_SKETCH).alias("order_values"),
        )
    )
    has_values = F.kll_sketch_get_n_double("order_values") > 0
    quantiles = [
        F.when(has_values, F.kll_sketch_get_quantile_double("order_values", F.lit(q))).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))
    ]
    return merged.select("country", "period", "period_start", "orders", "customers_estimate", *quantiles)
