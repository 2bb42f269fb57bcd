from pyspark.sql import functions as F

from orderstar.operators.keys import assign_keys


def test_keys_are_dense_unique_and_independent_of_partitioning(spark):
    base = spark.range(5000).select(F.concat(F.lit("f"), (F.col("id") % 37).cast("string")).alias("p"), F.col("id").alias("r"))
    one = assign_keys(base.repartition(3), ["p", "r"], "k", start_after=100, buckets=16)
    two = assign_keys(base.repartition(11, "r"), ["p", "r"], "k", start_after=100, buckets=16)
    a = {(r.p, r.r): r.k for r in one.collect()}
    b = {(r.p, r.r): r.k for r in two.collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 5101))


def test_keys_handle_null_natural_keys(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "n string")
    keys = sorted(r.k for r in assign_keys(df, ["n"], "k").collect())
    assert keys == [1, 2, 3]
