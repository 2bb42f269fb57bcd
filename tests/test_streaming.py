import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from orderstar.schemas import STAGED_SCHEMA
from orderstar.session import fresh_folder
from orderstar.sources.warehouse import Warehouse
from orderstar.streaming.feed_stream import curated_upsert_stream, load_stream, read_daily_totals

from helpers import golden_feed, golden_rates


def _write(root, name, rows, mtime):
    names = STAGED_SCHEMA.names
    cols = {n: [r[i] for r in rows] for i, n in enumerate(names)}
    schema = pa.schema([(n, pa.timestamp("us") if n == "file_modified" else pa.int64() if n == "file_row" else pa.string()) for n in names])
    path = os.path.join(root, name)
    pq.write_table(pa.table(cols, schema=schema), path)
    ts = mtime.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (ts, ts))


def _by_file(spark):
    rows = golden_feed(spark).collect()
    out = {}
    for r in rows:
        out.setdefault(r.file_path, []).append(tuple(r))
    return out


def test_stream_loads_each_file_once_across_restarts_including_old_files(spark):
    root = tempfile.mkdtemp(prefix="staged-")
    files = _by_file(spark)
    paths = sorted(files)
    for p in paths[:3]:
        _write(root, os.path.basename(p) + ".parquet", files[p], files[p][0][3])
    wh = Warehouse(spark, fresh_folder(spark, "test-stream"))
    load_stream(spark, root, wh, max_files_per_trigger=1)
    assert wh.read_source().count() == 6
    # A restart with nothing new loads nothing; then a file with a very old time still arrives.
    load_stream(spark, root, wh, max_files_per_trigger=1)
    assert wh.read_source().count() == 6
    for p in paths[3:]:
        _write(root, os.path.basename(p) + ".parquet", files[p], dt.datetime(2019, 1, 1))
    load_stream(spark, root, wh, max_files_per_trigger=2)
    src = wh.read_source()
    assert src.count() == 8
    assert src.select("sales_order_key").distinct().count() == 8


def test_streamed_daily_totals_equal_the_batch_result(spark):
    root = tempfile.mkdtemp(prefix="staged-")
    files = _by_file(spark)
    for p, rows in files.items():
        _write(root, os.path.basename(p) + ".parquet", rows, rows[0][3])
    wh = Warehouse(spark, fresh_folder(spark, "test-stream-totals"))
    curated_upsert_stream(spark, root, wh, golden_rates(spark), with_daily_totals=True, max_files_per_trigger=1)
    got = sorted((r.country, r.order_dt.isoformat(), r.orders, str(r.usd_total)) for r in read_daily_totals(wh).collect())
    assert got == [
        ("IN", "2020-01-03", 2, "150.00625000"),
        ("IN", "2020-01-04", 1, "10.00000000"),
        ("IN", "2020-01-06", 1, "None"),
    ]


def test_a_late_file_with_an_older_time_does_not_replace_newer_figures(spark):
    root = tempfile.mkdtemp(prefix="staged-")
    files = _by_file(spark)
    for p in ("sales/source=IN/format=csv/a.csv", "sales/source=IN/format=csv/b.csv"):
        _write(root, os.path.basename(p) + ".parquet", files[p], files[p][0][3])
    wh = Warehouse(spark, fresh_folder(spark, "test-stream-late"))
    curated_upsert_stream(spark, root, wh, golden_rates(spark), with_daily_totals=True)
    before = {(r.country, r.order_dt.isoformat()): (r.orders, str(r.usd_total)) for r in read_daily_totals(wh).collect()}
    older = dt.datetime(2019, 6, 1)
    late = [("IN", "sales/source=IN/format=csv/g.csv", 1, older) + files["sales/source=IN/format=csv/b.csv"][0][4:]]
    _write(root, "g.csv.parquet", late, older)
    curated_upsert_stream(spark, root, wh, golden_rates(spark), with_daily_totals=True)
    after = {(r.country, r.order_dt.isoformat()): (r.orders, str(r.usd_total)) for r in read_daily_totals(wh).collect()}
    assert before == after == {("IN", "2020-01-03"): (2, "150.00625000")}


def test_many_small_files_are_one_micro_batch(spark):
    root = tempfile.mkdtemp(prefix="staged-")
    first = next(iter(_by_file(spark).values()))[0]
    for i in range(1001):
        path = f"sales/source=IN/format=csv/{i}.csv"
        _write(root, f"{i}.parquet", [(first[0], path, *first[2:])], first[3])
    wh = Warehouse(spark, fresh_folder(spark, "test-stream-small-files"))
    load_stream(spark, root, wh)
    assert {(r.load_id, r["count"]) for r in wh.read_source().groupBy("load_id").count().collect()} == {(1, 1001)}
