"""Small builders shared by the tests: staged records and rate lines made up for the tests."""

from __future__ import annotations

import datetime as dt

from orderstar.schemas import BUSINESS_FIELDS, STAGED_SCHEMA

T1 = dt.datetime(2020, 1, 7, 10, 0, 0)
T2 = dt.datetime(2020, 1, 8, 9, 30, 0)


def record(market, path, row, modified, **fields):
    """One staged record; unspecified business fields get plain valid values."""
    base = {
        "order_id": "o",
        "customer_name": "C",
        "mobile_key": "Brand/Model/Black/128 GB",
        "order_quantity": "1",
        "unit_price": "100.00",
        "order_value": "100.00",
        "promotion_code": None,
        "final_order_amount": "100.00",
        "tax_amount": "0.00",
        "order_dt": "2020-01-03",
        "payment_status": "Paid",
        "shipping_status": "Delivered",
        "payment_method": "UPI",
        "payment_provider": "PayNexa",
        "phone": "555-1",
        "shipping_address": "Z",
    }
    base.update(fields)
    return (market, path, row, modified, *[base[f] for f in BUSINESS_FIELDS])


def staged(spark, rows):
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def golden_feed(spark):
    """Five India files: a correction (b over a), a rejected amount, a newer file without qualifying rows, a day without a rate."""
    a = "sales/source=IN/format=csv/a.csv"
    b = "sales/source=IN/format=csv/b.csv"
    c = "sales/source=IN/format=csv/c.csv"
    d = "sales/source=IN/format=csv/d.csv"
    e = "sales/source=IN/format=csv/e.csv"
    rows = [
        record("IN", a, 1, T1, order_id="o1", customer_name="C1", shipping_address="X", final_order_amount="8000.50"),
        record("IN", a, 2, T1, order_id="o2", customer_name="C2", final_order_amount="1600"),
        record("IN", b, 1, T2, order_id="o1", customer_name="C1", shipping_address="X", final_order_amount="8000.50"),
        record("IN", b, 2, T2, order_id="o3", customer_name="C1", shipping_address="Y", final_order_amount="4000"),
        record("IN", c, 1, T1, order_id="o4", customer_name="C2", order_dt="2020-01-04", final_order_amount="800"),
        record("IN", c, 2, T1, order_id="o5", customer_name="C2", order_dt="2020-01-04", payment_status="Pending", final_order_amount="900"),
        record("IN", c, 3, T1, order_id="o6", customer_name="C2", order_dt="2020-01-04", final_order_amount="abc"),
        record("IN", d, 1, T2, order_id="o4", customer_name="C2", order_dt="2020-01-04", shipping_status="Returned", final_order_amount="800"),
        record("IN", e, 1, T1, order_id="o7", customer_name="C2", order_dt="2020-01-06", final_order_amount="160"),
    ]
    return staged(spark, rows)


def golden_rates(spark, extra=()):
    rows = [
        (day, "1", "0.9", "1.3", "0.75", "80", "110")
        for day in ("2020-01-03", "2020-01-04", "2020-01-09")
    ] + list(extra)
    return spark.createDataFrame(rows, "rate_date string, usd2usd string, usd2eu string, usd2can string, usd2uk string, usd2inr string, usd2jp string")
