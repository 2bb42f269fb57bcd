from decimal import Decimal

from pyspark.sql import functions as F

from orderstar.functions.dates import parse_iso_date, weekday_parts
from orderstar.functions.numbers import parse_decimal, parse_whole, to_usd
from orderstar.functions.text import split_key


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_money_rounds_half_away_from_zero_and_rejects_non_numbers(spark):
    values = ["2.5", "-2.5", "10.495", " 3 ", "+5", "1,299.00", "$499.00", "1e0", "−5", "abc", "", "99999999.995", "12.3.4"]
    got = _one(spark, values, lambda c: parse_decimal(c, 10, 2))
    assert got == [
        Decimal("2.50"), Decimal("-2.50"), Decimal("10.50"), Decimal("3.00"), Decimal("5.00"),
        None, None, None, None, None, None, None, None,
    ]


def test_quantity_rounds_to_whole_numbers(spark):
    got = _one(spark, ["2.5", "-2.5", "2.0", "two", "0", "-1", "99999999999999999999"], parse_whole)
    assert got == [3, -3, 2, None, 0, -1, None]


def test_iso_date_is_strict(spark):
    got = _one(spark, ["2024-02-29", "2024-02-30", "0000-00-00", "2024-1-5", "29/11/2024", "2024-11-29 10:15:00", "null"], parse_iso_date)
    assert [str(g) if g else None for g in got] == ["2024-02-29", None, None, None, None, None, None]


def test_usd_division_is_exact_to_eight_places(spark):
    df = spark.createDataFrame([(Decimal("8000.50"), Decimal("80")), (Decimal("90.00"), Decimal("0.9")), (Decimal("1.00"), None)],
                               "a decimal(10,2), r decimal(10,7)")
    got = [r[0] for r in df.select(to_usd(F.col("a"), F.col("r"))).collect()]
    assert got == [Decimal("100.00625000"), Decimal("100.00000000"), None]


def test_split_key_keeps_empty_parts_and_ignores_extra_parts(spark):
    df = spark.createDataFrame([("A/B/C/D/E",), ("A/B",), ("A//C/D",), (None,)], "k string")
    parts = split_key(F.col("k"))
    rows = df.select(*[parts[n] for n in ("brand", "model", "color", "memory")]).collect()
    assert [tuple(r) for r in rows] == [("A", "B", "C", "D"), ("A", "B", None, None), ("A", "", "C", "D"), (None, None, None, None)]


def test_weekday_attributes_start_monday_at_zero(spark):
    df = spark.createDataFrame([("2020-01-03",), ("2020-01-04",), ("2020-01-06",)], "d string").select(F.to_date("d").alias("d"))
    parts = weekday_parts(F.col("d"))
    rows = df.select(parts["order_dayofweek"], parts["order_dayname"], parts["order_weekday"]).collect()
    assert [tuple(r) for r in rows] == [(4, "Friday", "Weekday"), (5, "Saturday", "Weekend"), (0, "Monday", "Weekday")]
