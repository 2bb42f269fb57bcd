"""Figures of any period from stored monthly summaries, against exact ones."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderstar import jobs
from orderstar.plans.period_summaries import sales_by_period, store_summaries, stored_summaries, summarise
from orderstar.schemas import CURATED_SCHEMA


@pytest.fixture(scope="module")
def warehouse(spark, data_root):
    wh = jobs._curated_warehouse(spark, f"{data_root}/sf0.01", "summaries")
    store_summaries(wh)
    return wh


def test_periods_are_within_their_limits(warehouse):
    curated = warehouse.read_curated().select("country", "order_dt", "customer_name", "contact_no", "shipping_address", F.col("usd_total_order_amt").cast("double").alias("usd")).toPandas()
    day = pd.to_datetime(curated.order_dt)
    starts = {"quarter": day.dt.to_period("Q").dt.start_time.dt.date, "year": day.dt.to_period("Y").dt.start_time.dt.date, "all": None}
    found = {(r.country, r.period, r.period_start): r for r in sales_by_period(stored_summaries(warehouse)).collect()}
    expected = 0
    for period, start in starts.items():
        keys = ["country"] if start is None else ["country", start.rename("start")]
        for key, rows in curated.groupby(keys):
            r = found[key[0], period, key[1] if start is not None else None]
            expected += 1
            assert r.orders == len(rows)
            people = len(rows[["customer_name", "contact_no", "shipping_address"]].drop_duplicates())
            assert abs(r.customers_estimate - people) <= 0.05 * people
            values = rows.usd.dropna()
            assert r.p50 <= r.p90 <= r.p99
            for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
                assert (values == v).any() and (values < v).mean() <= q + 0.01 and (values <= v).mean() >= q - 0.01
    assert len(found) == expected


def test_a_month_is_replaced_alone(spark, warehouse):
    before = {(r.country, r.order_month): bytes(r.customers) for r in stored_summaries(warehouse).collect()}
    store_summaries(warehouse, ["2024-11"])
    assert {(r.country, r.order_month): bytes(r.customers) for r in stored_summaries(warehouse).collect()} == before


def test_months_without_rates_have_no_quantiles(spark):
    empty = spark.createDataFrame([], CURATED_SCHEMA)
    assert sales_by_period(summarise(empty)).count() == 0
    row = empty.sparkSession.range(3).select(*[F.lit("2024-05-01" if f.name == "order_dt" else None).cast(f.dataType).alias(f.name) for f in CURATED_SCHEMA])
    found = sales_by_period(summarise(row.withColumn("country", F.lit("IN")))).collect()
    assert [(r.orders, r.customers_estimate, r.p50, r.p99) for r in found] == [(3, 1.0, None, None)] * 3
