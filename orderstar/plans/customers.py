"""Persons behind the customer dimension.

The dimension has one member for each spelling of a name, contact number and address, so a customer who moves or gets a
new number becomes a new member. Two members of a country are linked if their names are equal apart from case and spaces
and they also share the contact number or the address. A person is a set of members that links connect, over others too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.operators.components import connected_components
from orderstar.plans.dimensions import CUSTOMER


def plain_name(name: Column) -> Column:
    """A name in lower case, without outer spaces and with single spaces inside."""
    return F.regexp_replace(F.trim(F.lower(name)), " +", " ")


def member_links(members: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between members of one person.

    All members that agree in country, name and one more detail are linked to the smallest of them, so a detail that
    very many members share gives one link for each of them, not one for each pair. NULL agrees with nothing.
    """
    links = None
    for detail in ("contact_no", "shipping_address"):
        keys = ["country", "name", "detail"]
        own = members.select(F.col(CUSTOMER.key).alias("a"), "country", plain_name(F.col("customer_name")).alias("name"), F.col(detail).alias("detail"))
        first = own.groupBy(*keys).agg(F.min("a").alias("b"))
        found = own.join(first, keys).where("a != b").select("a", "b")
        links = found if links is None else links.union(found)
    return links


def persons(members: DataFrame, curated: DataFrame) -> DataFrame:
    """Each member of the customer dimension with its person's id, number of members and number of curated orders.

    The id is the smallest key of the person's members.
    """
    roots = connected_components(member_links(members))
    person = members.join(roots, members[CUSTOMER.key] == roots["node"], "left").withColumn("person_id", F.coalesce("root", CUSTOMER.key))
    orders = curated.groupBy(*[F.col(k).alias(f"_{k}") for k in CUSTOMER.natural_key]).agg(F.count(F.lit(1)).alias("orders"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in CUSTOMER.natural_key]
    totals = (
        person.join(orders, same, "left")
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("person_members"), F.coalesce(F.sum("orders"), F.lit(0)).alias("person_orders"))
    )
    return person.join(totals, "person_id").select(*CUSTOMER.natural_key, "person_id", "person_members", "person_orders")
