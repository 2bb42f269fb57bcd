"""Plan checks: no Python UDFs, no cartesian products, filters reach the Parquet scan."""

import pytest

from orderstar import jobs
from orderstar.plans.dimensions import CUSTOMER

REPORTS = [
    jobs.usd_revenue_by_country_quarter,
    jobs.top_customers_by_usd,
    jobs.daily_sales_with_gaps,
    jobs.month_over_month_growth,
    jobs.product_order_share,
    jobs.rate_gaps,
    jobs.payment_status_funnel,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_stay_in_the_jvm_and_never_pair_rows(spark, tiny_tables, job):
    plan = _plan(job(spark, tiny_tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_status_filter_is_pushed_to_the_scan(spark, tiny_tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(jobs.usd_revenue_by_country_quarter(spark, tiny_tables))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(payment_status,Paid)" in plan and "EqualTo(shipping_status,Delivered)" in plan


def test_sales_rate_match_never_shuffles_sales_by_date(spark, tiny_tables):
    plan = _plan(jobs.sales_rate_full_join(spark, tiny_tables))
    assert "FullOuter" not in plan


NARROW = [jobs.payment_status_funnel, jobs.latest_delivery_rows, jobs.load_reconcile, jobs.rate_gaps]


@pytest.mark.parametrize("job", NARROW, ids=[j.__name__ for j in NARROW])
def test_names_and_addresses_stay_out_of_reports_that_do_not_show_them(spark, tiny_tables, job):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = _plan(job(spark, tiny_tables))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert "payment_status" in plan and "customer_name" not in plan and "shipping_address" not in plan
