from pyspark.sql import functions as F

from orderstar.operators.joins import anti_join_keys, broadcast_if_small
from orderstar.operators.latest import latest_delivery
from orderstar.operators.projection import conform_columns, filter_equals, project_exprs, tag_constants
from orderstar.operators.topk import top_k_per_group
from orderstar.sources.tables import register_views


def test_projection_helpers(spark):
    df = spark.createDataFrame([("Paid", 1), (None, 2), ("paid", 3)], "s string, n int")
    assert [r.n for r in filter_equals(df, "s", "Paid").collect()] == [1]
    out = df.transform(lambda d: tag_constants(d, {"country": "IN"})).transform(lambda d: project_exprs(d, {"m": "n * 2"}))
    assert [(r.country, r.m) for r in out.orderBy("n").collect()] == [("IN", 2), ("IN", 4), ("IN", 6)]
    assert conform_columns(df, {"value": "n", "status": "s"}).columns == ["value", "status"]


def test_null_safe_anti_join(spark):
    df = spark.createDataFrame([("a", None), ("b", "x"), (None, None)], "k string, v string")
    stored = spark.createDataFrame([("a", None), (None, None)], "k string, v string")
    assert [tuple(r) for r in anti_join_keys(df, stored, ["k", "v"]).collect()] == [("b", "x")]
    assert anti_join_keys(df, stored, ["k", "v"], null_safe=False).count() == 3


def test_newest_delivery_keeps_ties_and_drops_older_files(spark):
    rows = [("IN", "d1", 1, "a"), ("IN", "d1", 2, "b"), ("IN", "d1", 2, "c"), ("US", "d1", 1, "d"), ("IN", "d2", 1, "e")]
    df = spark.createDataFrame(rows, "market string, order_dt string, file_modified int, id string")
    assert sorted(r.id for r in latest_delivery(df).collect()) == ["b", "c", "d", "e"]


def test_broadcast_only_below_the_checked_size(spark):
    small = spark.range(10)
    big = spark.range(100)
    plan_small = spark.range(1000).join(broadcast_if_small(small, 50), "id")._jdf.queryExecution().optimizedPlan().toString()
    plan_big = spark.range(1000).join(broadcast_if_small(big, 50), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan_small.lower() and "strategy=broadcast" not in plan_big.lower()


def test_top_k_per_group_uses_a_total_order(spark):
    df = spark.createDataFrame([("a", 3), ("a", 3), ("a", 1), ("b", 5)], "g string, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc()], 2).collect()
    assert sorted((r.g, r.rank) for r in got) == [("a", 1), ("a", 2), ("b", 1)]


def test_tables_register_as_views(spark, tiny_tables):
    register_views(spark, tiny_tables, ["fx_rates"])
    assert spark.sql("SELECT count(*) AS n FROM fx_rates").first().n > 0
