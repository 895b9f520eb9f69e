"""Owner groups against a brute-force union-find, and the dashboard feed
export against the feeds it was written from (an exact round trip)."""

import pytest

from casebook.plans import feeds, housing
from casebook.sources.tables import read_table
from compare import assert_same_rows, rows_of


def _brute_force_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_token = {}
    for parcel, name, address in rows:
        if parcel is None:
            continue
        parent.setdefault(parcel, parcel)
        for token in (("name", name), ("address", address)):
            if token[1] is None:
                continue
            if token in first_by_token:
                union(parcel, first_by_token[token])
            else:
                first_by_token[token] = parcel
    roots = {p: find(p) for p in parent}
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    return [(p, r, sizes[r]) for p, r in roots.items()]


@pytest.mark.parametrize("dataset", ["odd", "sf001"])
def test_owner_groups_match_union_find(spark, request, dataset):
    df = read_table(spark, request.getfixturevalue(dataset), "housing")
    rows = [tuple(r) for r in df.select("parcel_id", "owner_name", "owner_address").collect()]
    assert_same_rows(rows_of(housing.owner_groups(df)), _brute_force_groups(rows))


def test_owner_groups_chain_links(spark):
    # Made-up parcels: A-B share a name, B-C an address, D stands alone, and a
    # NULL parcel carrying A's name links nothing.
    rows = [("A", "Ann", "1 Elm"), ("B", "Ann", "2 Oak"), ("C", "Cy", "2 Oak"), ("D", None, None),
            (None, "Ann", "9 Pine"), ("C", "Cy", None)]
    df = spark.createDataFrame(rows, "parcel_id string, owner_name string, owner_address string")
    got = sorted(tuple(r) for r in housing.owner_groups(df).collect())
    assert got == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)]


def test_feed_export_reads_back_exactly(spark, odd, scratch):
    deaths = read_table(spark, odd, "covid_deaths")
    vaccinations = read_table(spark, odd, "vaccinations")
    written = feeds.all_feeds(deaths, vaccinations)
    run = feeds.export_feeds(spark, deaths, vaccinations, f"{scratch}/feeds")
    for name, frame in written.items():
        stored = feeds.read_feed(spark, run, name, frame.schema)
        assert stored.columns == frame.columns
        assert_same_rows(rows_of(stored), rows_of(frame))


@pytest.mark.parametrize("dataset", ["odd", "sf001"])
def test_owner_group_sales_add_up(spark, request, dataset):
    sales = read_table(spark, request.getfixturevalue(dataset), "housing")
    rows = [r for r in sales.select("parcel_id", "owner_name", "owner_address").collect() if r["parcel_id"] is not None]
    group_of = {parcel: (group, size) for parcel, group, size in _brute_force_groups(map(tuple, rows))}
    expected = {group: [None, size, 0, 0] for group, size in group_of.values()}
    for r in rows:
        found = expected[group_of[r["parcel_id"]][0]]
        found[0] = min((x for x in (found[0], r["owner_name"]) if x is not None), default=None)
    for r in housing.kept_sales(housing.fill_address(sales)).where("parcel_id is not null").collect():
        found = expected[group_of[r["parcel_id"]][0]]
        found[2] += 1
        found[3] += r["sale_price"] or 0
    got = {r[0]: [*r[1:4], r[4] or 0] for r in housing.owner_group_sales(sales).collect()}
    assert got == expected
