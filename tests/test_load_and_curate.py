from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderstar.plans.audit import superseded_files
from orderstar.plans.curate import curate, curate_into, stored_curated
from orderstar.session import fresh_folder
from orderstar.sources.feed import file_reconcile, loaded_rows, parse_feed, parse_records, reject_rows
from orderstar.sources.load import file_positions, load_feed, load_rates_into, without_copies
from orderstar.sources.rates import RateFileError, load_rates
from orderstar.sources.warehouse import Warehouse

from helpers import T1, T2, golden_feed, golden_rates, record, staged


def test_golden_feed_loads_rejects_and_reconciles(spark):
    feed = golden_feed(spark)
    parsed = parse_feed(feed)
    assert parsed.count() == 9
    assert loaded_rows(parsed).count() == 8
    rejects = [tuple(r) for r in reject_rows(parsed).collect()]
    assert rejects == [("sales/source=IN/format=csv/c.csv", 3, "IN", "final_order_amount", "abc")]
    for r in file_reconcile(feed, parsed).collect():
        assert r.staged_rows == r.loaded_rows + r.rejected_rows


def test_verbatim_repeats_count_once_and_blank_markers_depend_on_market(spark):
    p = "sales/source=IN/format=csv/x.csv"
    q = "sales/source=US/format=parquet/y.parquet"
    rows = [
        record("IN", p, 1, T1, order_quantity="", promotion_code="null"),
        record("IN", p, 1, T1, order_quantity="", promotion_code="null"),
        record("IN", p, 2, T1, tax_amount="NULL"),
        record("US", q, 1, T1, order_quantity=""),
        record("US", q, 2, T1, promotion_code="NA", order_quantity=" 3 "),
    ]
    parsed = parse_feed(staged(spark, rows))
    loaded = {(r.file_path, r.file_row): r for r in loaded_rows(parsed).collect()}
    assert set(loaded) == {(p, 1), (q, 2)}
    assert loaded[(p, 1)].order_quantity is None and loaded[(p, 1)].promotion_code is None
    assert loaded[(q, 2)].promotion_code == "NA" and loaded[(q, 2)].order_quantity == 3
    bad = sorted((r.file_path, r.column_name, r.raw_value) for r in reject_rows(parsed).collect())
    assert bad == [(p, "tax_amount", "NULL"), (q, "order_quantity", "")]


def test_golden_curation(spark):
    loaded = loaded_rows(parse_feed(golden_feed(spark)))
    cur = curate(loaded, load_rates(golden_rates(spark)))
    rows = {r.order_id: r for r in cur.collect()}
    assert set(rows) == {"o1", "o3", "o4", "o7"}
    assert rows["o1"].usd_total_order_amt == Decimal("100.00625000")
    assert rows["o3"].usd_total_order_amt == Decimal("50.00000000")
    assert rows["o4"].usd_total_order_amt == Decimal("10.00000000")
    assert rows["o7"].exchange_rate is None and rows["o7"].usd_total_order_amt is None
    assert {r.region for r in rows.values()} == {"APAC"} and {r.local_currency for r in rows.values()} == {"INR"}
    total = cur.agg(F.sum("usd_total_order_amt")).first()[0]
    assert total == Decimal("160.00625000")


def test_same_time_deliveries_all_survive(spark):
    a = "sales/source=FR/format=json/a.json"
    b = "sales/source=FR/format=json/b.json"
    rows = [
        record("FR", a, 1, T1, order_id="x"),
        record("FR", a, 2, T1, order_id="x"),
        record("FR", b, 1, T1, order_id="y"),
    ]
    cur = curate(loaded_rows(parse_feed(staged(spark, rows))), load_rates(golden_rates(spark)))
    assert sorted(r.order_id for r in cur.collect()) == ["x", "x", "y"]
    assert {r.usd_total_order_amt for r in cur.collect()} == {Decimal("111.11111111")}


def test_rate_file_with_conflicting_or_invalid_lines_is_refused(spark):
    conflict = golden_rates(spark, extra=[("2020-01-03", "1", "0.9", "1.3", "0.75", "81", "110")])
    with pytest.raises(RateFileError):
        load_rates(conflict)
    invalid = golden_rates(spark, extra=[("2020-01-05", "1", "0", "1.3", "0.75", "80", "110")])
    with pytest.raises(RateFileError):
        load_rates(invalid)
    repeated = golden_rates(spark, extra=[("2020-01-03", "1.0000000", "0.9", "1.3", "0.75", "80", "110")])
    assert load_rates(repeated).count() == 3


def test_warehouse_load_is_once_per_file_and_rerun_changes_nothing(spark):
    wh = Warehouse(spark, fresh_folder(spark, "test-load"))
    feed = golden_feed(spark)
    first = load_feed(wh, feed)
    assert first.loaded_any and first.load_id == 1
    again = load_feed(wh, feed)
    assert not again.loaded_any
    src = wh.read_source()
    assert src.count() == 8
    keys = [r.sales_order_key for r in src.collect()]
    assert len(set(keys)) == 8 and min(keys) >= 1
    load_rates_into(wh, golden_rates(spark))
    curate_into(wh)
    before = sorted(map(tuple, stored_curated(wh).collect()))
    curate_into(wh)
    assert sorted(map(tuple, stored_curated(wh).collect())) == before
    assert len(before) == 4


def test_two_loads_equal_one_combined_load_apart_from_keys(spark):
    feed = golden_feed(spark)
    first_files = ["sales/source=IN/format=csv/a.csv", "sales/source=IN/format=csv/c.csv"]
    split = Warehouse(spark, fresh_folder(spark, "test-split"))
    load_feed(split, feed.filter(F.col("file_path").isin(first_files)))
    load_feed(split, feed)
    whole = Warehouse(spark, fresh_folder(spark, "test-whole"))
    load_feed(whole, feed)

    def rows(wh):
        return sorted(tuple(r) for r in wh.read_source().drop("sales_order_key", "load_id").collect())

    assert rows(split) == rows(whole)
    keys = [r.sales_order_key for r in split.read_source().collect()]
    assert len(keys) == len(set(keys)) == 8
    assert sorted(r.load_id for r in split.read_history().select("load_id").distinct().collect()) == [1, 2]


def test_a_same_time_file_without_qualifying_rows_is_not_used(spark):
    rows = [record("IN", "a", 1, T1), record("IN", "b", 1, T1, payment_status="Pending"), record("IN", "c", 1, T2, payment_status="Pending")]
    found = superseded_files(loaded_rows(parse_feed(staged(spark, rows)))).collect()
    assert {r.file_path: (r.is_latest, r.is_used) for r in found} == {"a": (False, True), "b": (False, False), "c": (True, False)}


def test_a_wholly_rejected_file_is_recorded_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    feed = staged(spark, [record("IN", "a", 1, T1), record("IN", "b", 1, T1, tax_amount="x")])
    for _ in range(3):
        load_feed(wh, feed)
    assert wh.read_history().count() == 2 and wh.read_rejects().count() == 1
    load_feed(wh, staged(spark, [record("IN", "b", 1, T2, tax_amount="1")]))  # the file was sent again
    assert wh.read_source().count() == 2


def test_only_files_staged_twice_are_searched_for_copies(spark, tmp_path):
    feed = staged(spark, [record("IN", f, i, T1, order_id=f"{f}{i}") for f in "abc" for i in (1, 2, 40_000)])
    twice = feed.union(feed.where("file_path = 'b'"))
    once = without_copies(parse_records(feed), file_positions(feed))
    assert "Exchange" not in once._jdf.queryExecution().executedPlan().toString()  # unrepeated records are not shuffled
    wh = Warehouse(spark, str(tmp_path))
    load_feed(wh, twice)
    assert {r.file_path: (r.staged_rows, r.repeated_rows) for r in wh.read_history().collect()} == {"a": (3, 0), "b": (3, 3), "c": (3, 0)}
    load_feed(wh, twice.union(staged(spark, [record("IN", "A", 1, T2)])))
    rows = wh.read_source().collect()
    assert len(rows) == len({r.sales_order_key for r in rows}) == 10
    assert min(r.sales_order_key for r in rows if r.load_id == 2) > max(r.sales_order_key for r in rows if r.load_id == 1)


def test_loaded_records_are_written_where_they_were_read(spark, tmp_path):
    feed = staged(spark, [record(m, f, i, T1) for m, f in (("IN", "a"), ("IN", "b"), ("US", "c")) for i in (1, 2)])
    wh = Warehouse(spark, str(tmp_path))
    load_feed(wh, feed.repartitionByRange(3, "file_path"))
    written = wh.read_source().select("market", "file_path", F.input_file_name().alias("stored_in"))
    assert written.count() == 6
    assert written.select("stored_in").distinct().count() == written.select("market", "file_path", "stored_in").distinct().count() == 3
