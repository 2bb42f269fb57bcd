"""Insert-only dimensions of the star schema.

Every dimension has a surrogate key and a natural key.  A run takes the members
found in curated rows, keeps those whose natural key is not stored yet (compared
with NULL equal to NULL), numbers them above the largest stored key and appends
them.  Stored members never change, so their keys are stable across runs, and a
run with nothing new writes nothing.

Members are distinct natural keys, so building them is a grouped aggregate over
curated rows (map-side combined) and keying them is a bucketed numbering that
never gathers a dimension into one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.functions.dates import calendar_parts, weekday_parts
from orderstar.functions.text import split_key
from orderstar.operators.joins import anti_join_keys
from orderstar.operators.keys import assign_keys, max_key
from orderstar.sources.warehouse import Warehouse

S = T.StringType()
L = T.LongType()
I = T.IntegerType()


@dataclass(frozen=True)
class Dimension:
    name: str
    key: str
    natural_key: tuple[str, ...]
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.names


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


REGION = Dimension(
    "region_dim", "region_id_pk", ("country", "region"),
    _schema(("region_id_pk", L), ("country", S), ("region", S), ("is_active", S)),
)
PRODUCT = Dimension(
    "product_dim", "product_id_pk", ("mobile_key",),
    _schema(("product_id_pk", L), ("mobile_key", S), ("brand", S), ("model", S), ("color", S), ("memory", S), ("is_active", S)),
)
PROMO_CODE = Dimension(
    "promo_code_dim", "promo_code_id_pk", ("promotion_code", "country", "region"),
    _schema(("promo_code_id_pk", L), ("promotion_code", S), ("country", S), ("region", S), ("is_active", S)),
)
CUSTOMER = Dimension(
    "customer_dim", "customer_id_pk", ("customer_name", "contact_no", "shipping_address", "country", "region"),
    _schema(("customer_id_pk", L), ("customer_name", S), ("contact_no", S), ("shipping_address", S), ("country", S), ("region", S), ("is_active", S)),
)
PAYMENT = Dimension(
    "payment_dim", "payment_id_pk", ("payment_method", "payment_provider", "country", "region"),
    _schema(("payment_id_pk", L), ("payment_method", S), ("payment_provider", S), ("country", S), ("region", S), ("is_active", S)),
)
DATE = Dimension(
    "date_dim", "date_id_pk", ("order_dt",),
    _schema(
        ("date_id_pk", L), ("order_dt", T.DateType()), ("order_year", I), ("order_month", I), ("order_quarter", I),
        ("order_day", I), ("order_dayofweek", I), ("order_dayname", S), ("order_dayofmonth", I), ("order_weekday", S),
    ),
)

DIMENSIONS = (REGION, PRODUCT, PROMO_CODE, CUSTOMER, PAYMENT, DATE)


def no_promotion(c: Column) -> Column:
    """A sale without a promotion code is filed under the code ``NA``."""
    return F.coalesce(c, F.lit("NA"))


# --- members found in curated rows -------------------------------------------------------------------

def region_members(curated: DataFrame) -> DataFrame:
    return curated.select("country", "region").distinct()


def product_members(curated: DataFrame) -> DataFrame:
    """Distinct product keys; the parts are split after de-duplication since they depend only on the key."""
    return curated.select("mobile_key").distinct()


def product_attributes(members: DataFrame) -> DataFrame:
    parts = split_key(F.col("mobile_key"))
    return members.select("*", *[c.alias(n) for n, c in parts.items()])


def promo_code_members(curated: DataFrame) -> DataFrame:
    return curated.select(no_promotion(F.col("promotion_code")).alias("promotion_code"), "country", "region").distinct()


def customer_members(curated: DataFrame) -> DataFrame:
    return curated.select(*CUSTOMER.natural_key).distinct()


def payment_members(curated: DataFrame) -> DataFrame:
    return curated.select(*PAYMENT.natural_key).distinct()


def date_members(curated: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Every day from the first to the last order day, widened to cover the stored calendar.

    One generated row per calendar day: the bounds are two scalars, not a pairing of rows.
    """
    days = curated.select("order_dt")
    if stored is not None:
        days = days.unionByName(stored.select("order_dt"))
    lo = days.agg(F.min("order_dt")).scalar()
    hi = days.agg(F.max("order_dt")).scalar()
    spark = curated.sparkSession
    return spark.range(1).select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("order_dt"))


def date_attributes(members: DataFrame) -> DataFrame:
    d = F.col("order_dt")
    parts = {**calendar_parts(d), **weekday_parts(d), "order_dayofmonth": F.dayofmonth(d)}
    return members.select("*", *[c.alias(n) for n, c in parts.items()])


# --- storage -----------------------------------------------------------------------------------------

def stored(wh: Warehouse, dim: Dimension) -> DataFrame:
    return wh.read(wh.dimension(dim.name), dim.schema)


def seed(wh: Warehouse, dim: Dimension, rows: DataFrame) -> None:
    """Store ``rows`` as the dimension's initial content when the dimension does not exist yet."""
    if stored(wh, dim).isEmpty():
        wh.replace(rows.select(*[F.col(f.name).cast(f.dataType) for f in dim.schema.fields]), wh.dimension(dim.name))


def record_run(wh: Warehouse) -> None:
    """Note how many members each dimension has; the first record, numbered 0, is what the first run found."""
    last = wh.read_dimension_runs().agg(F.max("run_no")).first()[0]
    sizes = [stored(wh, d).agg(F.lit(d.name.removesuffix("_dim")).alias("dimension"), F.count(F.lit(1)).alias("members_total")) for d in DIMENSIONS]
    run = F.lit(0 if last is None else last + 1).alias("run_no")
    wh.append(reduce(DataFrame.unionByName, sizes).select(run, "dimension", "members_total").coalesce(1), wh.dimension_runs)


def growth(wh: Warehouse) -> DataFrame:
    """Members that each run added to each dimension, and how many there were after it."""
    before = F.lag("members_total").over(Window.partitionBy("dimension").orderBy("run_no"))
    runs = wh.read_dimension_runs().withColumn("members_added", F.col("members_total") - before)
    return runs.where("run_no > 0").select("run_no", "dimension", "members_added", "members_total")


def insert_new_members(wh: Warehouse, dim: Dimension, members: DataFrame, attributes=None) -> int:
    """Append members whose natural key is not stored yet; returns how many were added (0 writes nothing)."""
    current = stored(wh, dim)
    new = anti_join_keys(members, current, dim.natural_key)
    keyed = assign_keys(new, dim.natural_key, dim.key, start_after=max_key(current, dim.key))
    if attributes is not None:
        keyed = attributes(keyed)
    if "is_active" in dim.columns:
        keyed = keyed.withColumn("is_active", F.lit("Y"))
    out = keyed.select(*[F.col(f.name).cast(f.dataType) for f in dim.schema.fields]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        added = out.count()
        if added:
            wh.append(out.coalesce(added // 1_000_000 + 1), wh.dimension(dim.name))
        return added
    finally:
        out.unpersist()


def build_dimension(wh: Warehouse, dim: Dimension, curated: DataFrame) -> int:
    """Insert the new members of one dimension found in ``curated``."""
    if dim is REGION:
        return insert_new_members(wh, dim, region_members(curated))
    if dim is PRODUCT:
        return insert_new_members(wh, dim, product_members(curated), product_attributes)
    if dim is PROMO_CODE:
        return insert_new_members(wh, dim, promo_code_members(curated))
    if dim is CUSTOMER:
        return insert_new_members(wh, dim, customer_members(curated))
    if dim is PAYMENT:
        return insert_new_members(wh, dim, payment_members(curated))
    if dim is DATE:
        return insert_new_members(wh, dim, date_members(curated, stored(wh, DATE)), date_attributes)
    raise ValueError(f"unknown dimension {dim.name}")
