"""Corrections that broke off, key checks on a damaged star, and links and forecasts on a few made-up sales."""

import datetime as dt
from collections import Counter
from itertools import combinations

from helpers import T1, golden_rates, record, staged
from orderstar.plans.curate import curate_into, stored_curated
from orderstar.plans.forecast import forecast_daily_orders
from orderstar.plans.partial_deliveries import LEAST_SHARE, effect_of_held_deliveries
from orderstar.plans.product_links import bought_together
from orderstar.session import fresh_folder
from orderstar.sources.load import load_feed, load_rates_into
from orderstar.sources.warehouse import Warehouse


def test_a_correction_that_broke_off_replaces_nothing(spark):
    def delivery(name, hours, rows, **fields):
        at = T1 + dt.timedelta(hours=hours)
        return [record("IN", f"sales/source=IN/format=csv/{name}.csv", i + 1, at, order_id=f"{name}{i}", **fields) for i in range(rows)]

    # of 4, 1, 2 and 1 rows: half of the largest is enough, and a held delivery doesn't lower the bar
    feed = delivery("a", 0, 4) + delivery("b", 1, 1) + delivery("c", 2, 2) + delivery("d", 3, 1)
    feed += delivery("e", 0, 1, order_dt="2020-01-04") + delivery("f", 1, 1, order_dt="2020-01-04") + delivery("g", 2, 1, order_dt=None)
    wh = Warehouse(spark, fresh_folder(spark, "test-held"))
    load_feed(wh, staged(spark, feed))
    load_rates_into(wh, golden_rates(spark))
    curate_into(wh, least_share=LEAST_SHARE)
    assert sorted(r.order_id for r in stored_curated(wh).collect()) == ["c0", "c1", "f0"]
    found = sorted((r.file_modified.hour - T1.hour, r.delivery_rows, r.largest_rows, r.orders, r.orders_unguarded) for r in effect_of_held_deliveries(wh).collect())
    assert found == [(1, 1, 4, 2, 1), (3, 1, 4, 2, 1)]


def test_links_are_the_same_however_customers_are_split(spark):
    baskets = [(f"c{i}", None if i % 2 else "1", None, [f"p{j}" for j in range(9) if (i * 7 + j * j) % 4]) for i in range(12)]
    rows = [("IN", name, phone, address, p) for name, phone, address, basket in baskets for p in [*basket, None, basket[0]]]
    sales = spark.createDataFrame(rows, "country string, customer_name string, contact_no string, shipping_address string, mobile_key string")
    common = Counter(pair for *_, basket in baskets for pair in combinations(basket, 2))
    expected = {(a, b): n for pair, n in common.items() if n >= 3 for a, b in (pair, pair[::-1])}
    for share in (2, 500):
        found = bought_together(sales, min_common=3, links=99, share=share).collect()
        assert {(r.mobile_key, r.linked_key): r.common_buyers for r in found} == expected and len(found) == len(expected)


def test_forecast_of_short_periods(spark):
    def forecast(*days):
        rows = [("IN", dt.date(2024, 1, d)) for d in days]
        return [r.orders_forecast for r in forecast_daily_orders(spark.createDataFrame(rows, "country string, order_dt date")).orderBy("day_no").collect()]

    assert forecast() == []
    assert forecast(5, 5, 5) == [3.0] * 28
    assert all(abs(x - 1) < 1e-9 for x in forecast(*range(1, 15)))
    assert min(forecast(1, 1, 1, 1, 2)) == 0.0
