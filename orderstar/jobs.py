"""Runnable jobs: one function per report, audit or build, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as Parquet (``order_feed``,
``fx_rates``, ``landed_files``, ``load_log``, ``known_products``, ``customer``).
Jobs that store tables write a fresh warehouse below the session's shared work
folder (see :mod:`orderstar.session`) and return what they stored, read back.
Report jobs build a lazy plan over the inputs and write nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.markets import MARKETS
from orderstar.plans import audit, period_summaries, reports
from orderstar.plans.carried_rates import complete_usd_by_month
from orderstar.plans.customers import persons
from orderstar.plans.curate import curate, curate_into, latest_run_audit, stored_curated, union_markets
from orderstar.plans.forecast import forecast_daily_orders as forecast
from orderstar.plans.inputs import curated_sales, fx_rates, loaded_feed, narrowed, staged_feed
from orderstar.operators.topk import limit_rows
from orderstar.plans import dimensions
from orderstar.plans.dimensions import CUSTOMER as CUSTOMER_DIM
from orderstar.plans.dimensions import DATE, PAYMENT as PAYMENT_DIM, PRODUCT as PRODUCT_DIM, PROMO_CODE, REGION
from orderstar.plans.product_links import bought_together
from orderstar.plans.replay import replay_customer_keys
from orderstar.plans.sales_history import stored_history, update_history
from orderstar.plans.star import build_star, curate_unfinished, reconcile_fact, refresh, stored_fact
from orderstar.plans.star import check_star_keys as check_keys_of
from orderstar.plans.star_reports import sales_rollup
from orderstar.schemas import SOURCE_COLUMNS
from orderstar.session import fresh_folder
from orderstar.sources import landing
from orderstar.sources.feed import file_reconcile, parse_feed, reject_rows, rejects_by_first_column
from orderstar.sources.load import load_feed, load_rates_into, refresh_rates
from orderstar.sources.tables import read_table
from orderstar.sources.warehouse import Warehouse


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, fresh_folder(spark, name))


def _loaded_warehouse(spark: SparkSession, tables_dir: str, name: str) -> Warehouse:
    """A fresh warehouse with the whole staged feed loaded and the rate file validated and stored."""
    wh = _warehouse(spark, name)
    load_feed(wh, staged_feed(spark, tables_dir))
    refresh_rates(wh, read_table(spark, tables_dir, "fx_rates"))
    return wh


# --- loads -----------------------------------------------------------------------------------------

def load_sales_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged feed into typed, keyed source rows; rejects and per-file history go to the audit tables."""
    wh = _warehouse(spark, "load_sales_feed")
    load_feed(wh, staged_feed(spark, tables_dir))
    return wh.read_source().select(*SOURCE_COLUMNS)


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field value that fails its typed parse, with file, row, column and raw text."""
    return reject_rows(parse_feed(staged_feed(spark, tables_dir)))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.reject_summary(load_rejects(spark, tables_dir))


def load_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: staged records = loaded + rejected, and verbatim repeats."""
    staged = staged_feed(spark, tables_dir)
    return file_reconcile(staged, parse_feed(narrowed(staged, columns=())))


def load_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the rate file and replace the stored rate table (fails, writing nothing, on a bad line)."""
    wh = _warehouse(spark, "load_fx_rates")
    return load_rates_into(wh, read_table(spark, tables_dir, "fx_rates"))


# --- curation --------------------------------------------------------------------------------------

def curate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, then curate all markets into country/month partitions of the curated table."""
    wh = _loaded_warehouse(spark, tables_dir, "curate_sales")
    curate_into(wh)
    return stored_curated(wh)


def _curate_market(spark: SparkSession, tables_dir: str, code: str) -> DataFrame:
    wh = _loaded_warehouse(spark, tables_dir, f"curate_{code.lower()}_sales")
    curate_into(wh, [MARKETS[code]])
    return stored_curated(wh)


def curate_in_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _curate_market(spark, tables_dir, "IN")


def curate_us_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _curate_market(spark, tables_dir, "US")


def curate_fr_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _curate_market(spark, tables_dir, "FR")


def union_curated_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three markets curated separately from the stored source rows, then unioned without repeats."""
    wh = _loaded_warehouse(spark, tables_dir, "union_curated_markets")
    source, rates = wh.read_source(), wh.read_rates()
    return union_markets(*[curate(source, rates, [m]) for m in MARKETS.values()])


# --- sales reports ----------------------------------------------------------------------------------
# Each report names the optional curated text columns it reads, so only those are carried.
PRODUCT = ("mobile_key",)
CUSTOMER = ("customer_name", "contact_no", "shipping_address")
PAYMENT = ("payment_method", "payment_provider")
PROMOTION = ("promotion_code",)


def usd_revenue_by_country_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_country_quarter(curated_sales(spark, tables_dir, columns=()))


def sales_summary_by_brand_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.summary_by_brand_month(curated_sales(spark, tables_dir, columns=PRODUCT))


def top_products_by_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products(curated_sales(spark, tables_dir, columns=PRODUCT))


def top_customers_by_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers(curated_sales(spark, tables_dir, columns=CUSTOMER))


def payment_mix_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_mix(curated_sales(spark, tables_dir, columns=PAYMENT))


def promotion_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.promotion_usage(curated_sales(spark, tables_dir, columns=PROMOTION))


def weekday_weekend_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_weekend(curated_sales(spark, tables_dir, columns=()))


def daily_sales_with_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_sales_with_gaps(curated_sales(spark, tables_dir, columns=()))


def daily_running_usd_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_running_total(curated_sales(spark, tables_dir, columns=()))


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.month_over_month(curated_sales(spark, tables_dir, columns=()))


def brand_rank_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.brand_rank(curated_sales(spark, tables_dir, columns=PRODUCT))


def average_order_value_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_order_value(curated_sales(spark, tables_dir, columns=()))


def tax_share_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tax_share(curated_sales(spark, tables_dir, columns=()))


def repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeat_customers(curated_sales(spark, tables_dir, columns=CUSTOMER))


def new_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_customers_by_month(curated_sales(spark, tables_dir, columns=CUSTOMER))


def customer_namesakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_namesakes(curated_sales(spark, tables_dir, columns=CUSTOMER))


def product_order_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_order_share(curated_sales(spark, tables_dir, columns=PRODUCT))


def order_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_date_bounds(curated_sales(spark, tables_dir, columns=()))


def fx_effect_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fx_effect_by_month(curated_sales(spark, tables_dir, columns=()))


def carry_missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly dollar totals as stored, and with the last known rate on days without one."""
    return complete_usd_by_month(curated_sales(spark, tables_dir, columns=()), fx_rates(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten phones most strongly linked to each phone by common buyers."""
    return bought_together(curated_sales(spark, tables_dir, columns=[*CUSTOMER, "mobile_key"]))


def forecast_daily_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected daily orders of each country for the four weeks after the last order day."""
    return forecast(curated_sales(spark, tables_dir, columns=()))


def sales_without_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_without_rate(curated_sales(spark, tables_dir, columns=()), fx_rates(spark, tables_dir))


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_customers_by_month(curated_sales(spark, tables_dir, columns=CUSTOMER))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_order_value_quantiles(curated_sales(spark, tables_dir, columns=()))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.frequent_products(curated_sales(spark, tables_dir, columns=PRODUCT))


# --- feed audits ------------------------------------------------------------------------------------

def feed_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.feed_row_counts(staged_feed(spark, tables_dir))


def field_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.field_null_profile(staged_feed(spark, tables_dir))


def status_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.status_value_profile(staged_feed(spark, tables_dir))


def duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_order_ids(staged_feed(spark, tables_dir))


def split_mobile_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.split_mobile_keys(staged_feed(spark, tables_dir))


def mobile_key_format_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.mobile_key_format_issues(staged_feed(spark, tables_dir))


def latest_delivery_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.latest_delivery_rows(loaded_feed(spark, tables_dir, columns=["order_id"]))


def superseded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.superseded_files(loaded_feed(spark, tables_dir, columns=()))


def status_changes_between_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.status_changes_between_deliveries(loaded_feed(spark, tables_dir))


def late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.late_corrections(loaded_feed(spark, tables_dir, columns=()))


def undated_sales_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.undated_sales_audit(loaded_feed(spark, tables_dir, columns=()))


def payment_status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.payment_status_funnel(loaded_feed(spark, tables_dir, columns=()))


def return_rate_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.return_rate_by_brand(loaded_feed(spark, tables_dir, columns=PRODUCT))


def sales_rate_full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = MARKETS["IN"]
    return audit.sales_rate_full_join(loaded_feed(spark, tables_dir), fx_rates(spark, tables_dir), m.code, m.rate_column)


def unused_rate_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.unused_rate_dates(loaded_feed(spark, tables_dir, columns=()), fx_rates(spark, tables_dir))


def rate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.rate_gaps(loaded_feed(spark, tables_dir, columns=()), fx_rates(spark, tables_dir), list(MARKETS.values()))


# --- landing area and load log ----------------------------------------------------------------------

def list_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.list_landed_files(read_table(spark, tables_dir, "landed_files"))


def stray_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.stray_landed_files(read_table(spark, tables_dir, "landed_files"))


def find_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    listed = landing.list_landed_files(read_table(spark, tables_dir, "landed_files"))
    return landing.find_new_files(listed, read_table(spark, tables_dir, "load_log"))


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.recent_loads(read_table(spark, tables_dir, "load_log"), hours=24)


def load_errors_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.recent_errors(read_table(spark, tables_dir, "load_log"), k=10)


def purged_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.purged_loaded_files(read_table(spark, tables_dir, "load_log"), read_table(spark, tables_dir, "landed_files"))


def failed_loads_without_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.failed_loads_without_retry(
        read_table(spark, tables_dir, "load_log"), read_table(spark, tables_dir, "landed_files")
    )


def rejected_orders_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per market, file and month by their first failing column."""
    return rejects_by_first_column(parse_feed(staged_feed(spark, tables_dir)))


def correction_effect_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How correction deliveries changed each month's orders and revenue."""
    return audit.correction_effect(loaded_feed(spark, tables_dir), fx_rates(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["country", "order_dt", "usd_total_order_amt", *reports.CUSTOMER]
    return reports.cohort_retention(curated_sales(spark, tables_dir, columns=columns))


def customer_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoke check of the shared customer table: the ten smallest customer keys with four columns."""
    customers = read_table(spark, tables_dir, "customer")
    return limit_rows(customers, ["c_custkey", "c_name", "c_nationkey", "c_mktsegment"], 10, [F.col("c_custkey").asc()])


CUSTOMER_PREVIEW_SQL = "SELECT c_custkey, c_name, c_nationkey, c_mktsegment FROM customer ORDER BY c_custkey LIMIT 10"


# --- star schema -----------------------------------------------------------------------------------

def _curated_warehouse(spark: SparkSession, tables_dir: str, name: str) -> Warehouse:
    wh = _loaded_warehouse(spark, tables_dir, name)
    curate_into(wh)
    return wh


def _dimension_build(spark: SparkSession, tables_dir: str, dim, seed_known_products: bool = False) -> DataFrame:
    wh = _curated_warehouse(spark, tables_dir, dim.name)
    if seed_known_products:
        dimensions.seed(wh, dim, read_table(spark, tables_dir, "known_products"))
    dimensions.build_dimension(wh, dim, wh.read_curated())
    return dimensions.stored(wh, dim)


def region_dim_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension_build(spark, tables_dir, REGION)


def product_dim_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extend the stored product dimension (seeded from ``known_products``) with new product keys."""
    return _dimension_build(spark, tables_dir, PRODUCT_DIM, seed_known_products=True)


def promo_code_dim_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension_build(spark, tables_dir, PROMO_CODE)


def customer_dim_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension_build(spark, tables_dir, CUSTOMER_DIM)


def resolve_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the customer dimension, then find which of its members are one person."""
    wh = _curated_warehouse(spark, tables_dir, "resolve_customers")
    dimensions.build_dimension(wh, CUSTOMER_DIM, wh.read_curated())
    return persons(dimensions.stored(wh, CUSTOMER_DIM), wh.read_curated())


def payment_dim_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension_build(spark, tables_dir, PAYMENT_DIM)


def date_dim_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension_build(spark, tables_dir, DATE)


def _star_warehouse(spark: SparkSession, tables_dir: str, name: str) -> Warehouse:
    wh = _curated_warehouse(spark, tables_dir, name)
    build_star(wh, read_table(spark, tables_dir, "known_products"))
    return wh


def sales_fact_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_fact(_star_warehouse(spark, tables_dir, "sales_fact_build"))


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate, write the six dimensions, then the fact; returns the stored fact."""
    return stored_fact(_star_warehouse(spark, tables_dir, "build_star_schema"))


def check_star_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_keys_of(_star_warehouse(spark, tables_dir, "check_star_keys"))


def rerun_corrected_day(spark: SparkSession, tables_dir: str, cutoff: str = "2025-09-01") -> DataFrame:
    """Build from files older than ``cutoff``, then apply the later files, rebuilding only touched months."""
    wh = _warehouse(spark, "rerun_corrected_day")
    staged = staged_feed(spark, tables_dir)
    rates = read_table(spark, tables_dir, "fx_rates")
    known = read_table(spark, tables_dir, "known_products")
    refresh(wh, staged.filter(F.col("file_modified") < F.lit(cutoff).cast("timestamp_ntz")), rates, known)
    refresh(wh, staged, None, None)
    return stored_curated(wh)


def resume_stopped_refresh(spark: SparkSession, tables_dir: str, cutoff: str = "2025-09-01") -> DataFrame:
    """The fact after two refreshes that stopped halfway and a third that makes up for both.

    The first stops when its files (older than ``cutoff``) are loaded, the second when its sales are curated.
    """
    wh = _warehouse(spark, "resume_stopped_refresh")
    staged = staged_feed(spark, tables_dir)
    dimensions.seed(wh, PRODUCT_DIM, read_table(spark, tables_dir, "known_products"))
    refresh_rates(wh, read_table(spark, tables_dir, "fx_rates"))
    load_feed(wh, staged.filter(F.col("file_modified") < F.lit(cutoff).cast("timestamp_ntz")))
    load_feed(wh, staged)
    curate_unfinished(wh)
    refresh(wh, staged)
    return stored_fact(wh)


def sales_for_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of each country's months, then answer quarters, years and the whole time from the summaries."""
    wh = _curated_warehouse(spark, tables_dir, "sales_for_any_period")
    period_summaries.store_summaries(wh)
    return period_summaries.sales_by_period(period_summaries.stored_summaries(wh))


def curated_sales_history(spark: SparkSession, tables_dir: str, cutoff: str = "2025-09-01") -> DataFrame:
    """Every version of each market-day's sales: built from files older than ``cutoff``, then brought up to date."""
    wh = _warehouse(spark, "curated_sales_history")
    staged = staged_feed(spark, tables_dir)
    refresh_rates(wh, read_table(spark, tables_dir, "fx_rates"))
    load_feed(wh, staged.filter(F.col("file_modified") < F.lit(cutoff).cast("timestamp_ntz")))
    update_history(wh)
    load_feed(wh, staged)
    update_history(wh)
    return stored_history(wh)


def dimension_growth(spark: SparkSession, tables_dir: str, cutoffs: tuple[str, ...] = ("2024-01-01", "2025-01-01")) -> DataFrame:
    """Members added per dimension by a refresh up to each cutoff, one with the rest, and one without new files."""
    wh = _warehouse(spark, "dimension_growth")
    staged = staged_feed(spark, tables_dir)
    rates = read_table(spark, tables_dir, "fx_rates")
    known = read_table(spark, tables_dir, "known_products")
    for cutoff in cutoffs:
        refresh(wh, staged.filter(F.col("file_modified") < F.lit(cutoff).cast("timestamp_ntz")), rates, known)
    refresh(wh, staged, rates, known)
    refresh(wh, staged, rates, known)
    return dimensions.growth(wh)


def star_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star, then report its sales with subtotals by year, quarter, country and brand."""
    return sales_rollup(_star_warehouse(spark, tables_dir, "star_sales_rollup"))


def star_refresh_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List landed files, load those no earlier load took, curate and refresh the star; returns the fact.

    Files recorded as loaded in ``load_log`` are skipped, and only staged records of
    listed feed files are considered.
    """
    wh = _warehouse(spark, "star_refresh")
    log = read_table(spark, tables_dir, "load_log")
    listed = landing.find_new_files(landing.list_landed_files(read_table(spark, tables_dir, "landed_files")), log)
    new_files = listed.filter(F.col("status") == "new").select("file_path")
    staged = staged_feed(spark, tables_dir).join(new_files, "file_path", "left_semi")
    refresh(wh, staged, read_table(spark, tables_dir, "fx_rates"), read_table(spark, tables_dir, "known_products"), log)
    return stored_fact(wh)


def replay_loads_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_customer_keys(loaded_feed(spark, tables_dir))


# --- checks on the built warehouse -----------------------------------------------------------------

def fact_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star, then compare fact and curated rows and totals per country and order month."""
    return reconcile_fact(_star_warehouse(spark, tables_dir, "fact_reconcile"))


def curate_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate, then report per country and month the curated rows, those without a rate, and undated rows."""
    wh = _curated_warehouse(spark, tables_dir, "curate_run_audit")
    return latest_run_audit(wh)


def load_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed, then summarise the stored load history per load and market."""
    wh = _warehouse(spark, "load_history_summary")
    load_feed(wh, staged_feed(spark, tables_dir))
    hist = wh.read_history()
    return hist.groupBy("load_id", "market").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("staged_rows").cast("bigint").alias("staged_rows"),
        F.sum("loaded_rows").cast("bigint").alias("loaded_rows"),
        F.sum("rejected_rows").cast("bigint").alias("rejected_rows"),
        F.sum("repeated_rows").cast("bigint").alias("repeated_rows"),
        F.count(F.when(F.col("status") == "LOADED", True)).alias("files_loaded"),
        F.count(F.when(F.col("status") == "PARTIALLY_LOADED", True)).alias("files_partly_loaded"),
        F.count(F.when(F.col("status") == "LOAD_FAILED", True)).alias("files_failed"),
    )
