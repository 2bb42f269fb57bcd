"""Versions of market-days against curation over the files that had arrived at a time."""

import datetime as dt

import pytest
from helpers import T1, T2, golden_feed, golden_rates, record, staged
from pyspark.sql import functions as F

from orderstar import jobs
from orderstar.plans.curate import curate
from orderstar.plans.sales_history import sales_as_of, stored_history, update_history
from orderstar.sources.load import load_feed, refresh_rates


def rows_of(df, *without):
    return sorted(map(str, df.drop(*without).collect()))


def test_any_time_equals_curation_over_the_files_up_to_then(spark, tiny_tables):
    history = jobs.curated_sales_history(spark, tiny_tables).cache()
    loaded, rates = jobs.loaded_feed(spark, tiny_tables), jobs.fx_rates(spark, tiny_tables)
    assert history.where("valid_to IS NOT NULL").count() > 0
    for time in ("2021-06-30", "2025-03-15", "2100-01-01"):
        by_then = curate(loaded.where(F.col("file_modified") <= F.lit(time).cast("timestamp_ntz")), rates)
        assert rows_of(sales_as_of(history, time), "sales_order_key") == rows_of(by_then)
    current = history.where("valid_to IS NULL").drop("file_path", "file_row", "valid_from", "valid_to")
    assert rows_of(current, "sales_order_key") == rows_of(curate(loaded, rates))


def test_late_files_take_their_place_and_only_their_days_are_rewritten(spark):
    wh = jobs._warehouse(spark, "history-test")
    refresh_rates(wh, golden_rates(spark))
    load_feed(wh, golden_feed(spark))
    assert update_history(wh) > 0 and update_history(wh) == 0

    def spans():
        return {(r.file_path[-5:], r.order_id): (r.valid_from, r.valid_to) for r in stored_history(wh).collect()}

    before = spans()
    # the newer file d has no paid and delivered row, so that of c stays current
    assert before == {
        ("a.csv", "o1"): (T1, T2), ("a.csv", "o2"): (T1, T2), ("b.csv", "o1"): (T2, None), ("b.csv", "o3"): (T2, None),
        ("c.csv", "o4"): (T1, None), ("e.csv", "o7"): (T1, None),
    }
    between = T1 + dt.timedelta(hours=1)
    late = record("IN", "sales/source=IN/format=csv/f.csv", 1, between, order_id="o1")
    load_feed(wh, staged(spark, [late, late]))
    assert update_history(wh) == 1
    assert spans() == before | {("a.csv", "o1"): (T1, between), ("a.csv", "o2"): (T1, between), ("f.csv", "o1"): (between, T2)}


@pytest.mark.parametrize("day,carried", [("2020-01-02", None), ("2020-01-08", 4), ("2020-02-01", 23)])
def test_only_earlier_rates_are_carried(spark, day, carried):
    from orderstar.plans.carried_rates import complete_usd_by_month
    from orderstar.sources.feed import loaded_rows, parse_feed
    from orderstar.sources.rates import rates_or_none

    rates = rates_or_none(golden_rates(spark))
    loaded = loaded_rows(parse_feed(staged(spark, [record("IN", "a", 1, T1, order_dt=day, final_order_amount="160")])))
    (r,) = complete_usd_by_month(curate(loaded, rates), rates).collect()
    assert (r.orders, r.carried_orders, r.longest_carry, r.usd_stored) == (1, int(carried is not None), carried, None)
    assert r.usd_complete == (None if carried is None else 2)
