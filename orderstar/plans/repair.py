"""Cleaning a warehouse that append-only runs have filled.

Runs that only append leave repeated and superseded sales in the curated table and the fact, and new copies of dimension
members whose natural key has a NULL. The repair goes from the source table, which has every record once, and leaves
each table usable at any point: fact rows first move to the members that will stay, and only then are the others dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.plans.curate import curate_into
from orderstar.plans.dimensions import DIMENSIONS, Dimension, stored
from orderstar.plans.fact import sales_fact
from orderstar.sources.warehouse import Warehouse


def table_sizes(wh: Warehouse) -> dict[str, int]:
    tables = {"curated": wh.read_curated(), "sales_fact": wh.read_fact()}
    return {name: t.count() for name, t in tables.items()} | {d.name.removesuffix("_dim"): stored(wh, d).count() for d in DIMENSIONS}


def repair(wh: Warehouse) -> DataFrame:
    """Repair all tables; returns each one's number of rows before and after. A repaired warehouse stays as it is."""
    before = table_sizes(wh)
    curate_into(wh)
    # The fact looks up the smallest key of a natural key, which is that of the member that stays.
    fact = sales_fact(wh.read_curated(), {d.name: stored(wh, d) for d in DIMENSIONS}, with_partitions=True)
    wh.replace_partitions(fact, wh.fact, ["country", "order_month"])
    for dim in DIMENSIONS:
        _merge_members(wh, dim)
    after = table_sizes(wh)
    return wh.spark.createDataFrame([(t, n, after[t]) for t, n in before.items()], "table_name string, rows_before long, rows_after long")


def _one_per_natural_key(members: DataFrame, dim: Dimension) -> DataFrame:
    first = F.min_by(F.struct(*dim.columns), dim.key).alias("member")
    return members.groupBy(*dim.natural_key).agg(first).select("member.*")


def _merge_members(wh: Warehouse, dim: Dimension) -> None:
    """Keep the member with the smallest key of each natural key.

    The result is first written beside the dimension, where the next repair finds it if this one stops while replacing
    the dimension itself.
    """
    copy = f"{wh.root}/repair/{dim.name}"
    members = stored(wh, dim)
    kept = _one_per_natural_key(members.union(wh.read(copy, dim.schema)), dim)
    if kept.count() != members.count():
        wh.append(kept, copy)
        wh.replace(_one_per_natural_key(wh.read(copy, dim.schema), dim), wh.dimension(dim.name))
