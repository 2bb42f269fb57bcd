"""Approximate reports against exact answers computed from the same curated rows."""

import bisect
import os

from pyspark.sql import functions as F

from orderstar.plans import reports
from orderstar.plans.inputs import curated_sales


def test_estimates_stay_within_their_stated_error(spark, data_root):
    curated = curated_sales(spark, os.path.join(data_root, "sf0.01"), columns=("customer_name", "contact_no", "shipping_address")).cache()
    exact = {
        (r.country, r.month_start): r.n
        for r in curated.groupBy("country", F.trunc("order_dt", "month").alias("month_start"))
        .agg(F.count_distinct(F.struct("customer_name", "contact_no", "shipping_address")).alias("n"))
        .collect()
    }
    for r in reports.approx_distinct_customers_by_month(curated).collect():
        n = exact[(r.country, r.month_start)]
        assert abs(r.customers_estimate - n) <= 0.05 * n

    values = {}
    for r in curated.filter(F.col("usd_total_order_amt").isNotNull()).select("country", "usd_total_order_amt").collect():
        values.setdefault(r.country, []).append(float(r.usd_total_order_amt))
    for r in reports.approx_order_value_quantiles(curated).collect():
        xs = sorted(values[r.country])
        assert r.values == len(xs)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = bisect.bisect_left(xs, v) / len(xs)
            hi = bisect.bisect_right(xs, v) / len(xs)
            assert lo - 0.01 <= q <= hi + 0.01
    curated.unpersist()
