"""Persons behind customer members. Names, numbers and addresses are made up for the tests."""

import random

from orderstar import jobs
from orderstar.plans.customers import persons
from orderstar.plans.dimensions import CUSTOMER


def _dimension(spark, members):
    rows = [(i, *m, "R", "Y") for i, m in enumerate(members, start=1)]
    return spark.createDataFrame(rows, "customer_id_pk long, customer_name string, contact_no string, shipping_address string, country string, region string, is_active string")


def _groups(spark, members):
    members = _dimension(spark, members)
    found = persons(members, members.where("customer_id_pk != 1").union(members))
    groups = {}
    for r in found.collect():
        groups.setdefault(r.person_id, []).append((r.customer_name, r.contact_no, r.shipping_address, r.country))
        assert r.person_members >= 1 and r.person_orders >= r.person_members
    return sorted((sorted(g, key=str) for g in groups.values()), key=str)


def test_links_chain_over_other_members(spark):
    chain = [("Asha  Rao", "1", "A", "IN"), (" asha rao", "1", "B", "IN"), ("ASHA RAO ", "2", "B", "IN"), ("Asha Rao", "2", None, "IN")]
    alone = [
        ("Asha Rao", None, None, "IN"),
        ("Asha Rao", None, "C", "IN"),
        ("Asha Rao", "1", "A", "US"),
        ("Asha Roa", "1", "A", "IN"),
        (None, "1", "A", "IN"),
        (None, "1", "B", "IN"),
    ]
    assert _groups(spark, chain + alone) == sorted([sorted(chain, key=str), *([m] for m in alone)], key=str)


def test_persons_equal_a_plain_search_in_any_order(spark):
    rng = random.Random(8)
    members = sorted({(rng.choice(["Li", "Bo", "Al"]), str(rng.randrange(12)), str(rng.randrange(12)), rng.choice(["IN", "US"])) for _ in range(60)})
    group = list(range(len(members)))
    for i, a in enumerate(members):
        for j, b in enumerate(members):
            if a[0] == b[0] and a[3] == b[3] and (a[1] == b[1] or a[2] == b[2]):
                group = [group[i] if g == group[j] else g for g in group]
    expected = sorted((sorted((m for m, g in zip(members, group) if g == k), key=str) for k in set(group)), key=str)
    assert _groups(spark, members) == expected
    rng.shuffle(members)
    assert _groups(spark, [(m[0].upper(), *m[1:]) for m in members]) == sorted(([(m[0].upper(), *m[1:]) for m in g] for g in expected), key=str)


def test_every_member_of_the_dimension_is_returned_once(spark, tiny_tables):
    found = jobs.resolve_customers(spark, tiny_tables).cache()
    assert found.count() == jobs.customer_dim_build(spark, tiny_tables).count() == found.select(*CUSTOMER.natural_key).distinct().count()
    people = found.select("person_id", "person_members", "person_orders").distinct()
    assert people.count() == found.select("person_id").distinct().count()
    assert people.groupBy().sum("person_orders").first()[0] == jobs.curate_sales(spark, tiny_tables).count()
