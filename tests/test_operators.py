"""Operators against brute-force versions, on skewed inputs with odd rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from casebook.operators.components import label_components
from casebook.operators.merge import DuplicateKeyError, assign_by_key, merge_by_key, replace_keys
from casebook.operators.numbering import number_in_groups, previous_in_groups, running_total_before
from casebook.operators.ranking import rows_at_extreme, rows_in_top_dense_ranks


def _skewed_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # a third of all rows share one key; NULL keys form a group too
        key = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rng.randint(0, 40)}")
        rows.append((i, key, rng.randint(0, 5), rng.choice([None, 1, 2, 3])))
    rng.shuffle(rows)
    return rows


def test_number_in_groups_matches_row_number(spark):
    df = spark.createDataFrame(_skewed_rows(), "id long, k string, v int, w int")
    got = number_in_groups(df, ["k", "w"], ["v", "id"], partitions=7)
    expected = df.withColumn("row_num", F.row_number().over(Window.partitionBy("k", "w").orderBy("v", "id")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_previous_in_groups_matches_lag(spark):
    df = spark.createDataFrame(_skewed_rows(), "id long, k string, v int, w int")
    got = previous_in_groups(df, ["k"], ["v", "id"], ["id", "w"], partitions=5)
    w = Window.partitionBy("k").orderBy("v", "id")
    expected = df.select("*", F.lag("id").over(w).alias("prev_id"), F.lag("w").over(w).alias("prev_w"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_rows_at_extreme_keeps_ties_and_repeats(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), ("b", None), ("b", 2), (None, 5), (None, 5), (None, 1)],
                               "k string, v int")
    got = sorted(map(tuple, rows_at_extreme(df, ["k"], "v").collect()), key=str)
    assert got == sorted([("a", 3), ("a", 3), ("b", 2), (None, 5), (None, 5)], key=str)
    low = sorted(map(tuple, rows_at_extreme(df, [], "v", largest=False).collect()), key=str)
    assert low == [("a", 1), (None, 1)]


def test_top_dense_ranks(spark):
    df = spark.createDataFrame([("a", 9), ("a", 9), ("a", 7), ("a", 5), ("a", 1), ("b", 4)], "k string, v int")
    got = sorted(map(tuple, rows_in_top_dense_ranks(df, ["k"], "v", 3).collect()))
    assert got == [("a", 5, 3), ("a", 7, 2), ("a", 9, 1), ("a", 9, 1), ("b", 4, 1)]


def _components_brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_token = {}
    for node, token in edges:
        find(node)
        if token in by_token:
            a, b = find(node), find(by_token[token])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_token[token] = node
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(f"p{rng.randint(0, 300):03d}", f"t{rng.randint(0, 250)}") for _ in range(400)]
    # a long chain and a hub shared by many nodes
    edges += [(f"c{i:03d}", f"chain{i}") for i in range(60)] + [(f"c{i + 1:03d}", f"chain{i}") for i in range(59)]
    edges += [(f"h{i:03d}", "hub") for i in range(80)]
    nodes = spark.createDataFrame(sorted({(n,) for n, _ in edges} | {("lonely",)}), "node string")
    links = spark.createDataFrame(edges, "node string, token string")
    got = {r["node"]: r["component"] for r in label_components(nodes, links).collect()}
    expected = _components_brute(edges)
    expected["lonely"] = "lonely"
    assert got == expected


def test_merge_by_key(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, None, "z")], "id long, addr string, other string")
    batch = spark.createDataFrame([(1, None), (3, "c"), (4, "d")], "id long, addr string")
    got = sorted(map(tuple, merge_by_key(target, batch, "id", ["addr"]).collect()))
    assert got == [(1, None, "x", "updated"), (2, "b", "y", "unchanged"), (3, "c", "z", "updated"),
                   (4, "d", None, "inserted")]
    again = merge_by_key(merge_by_key(target, batch, "id", ["addr"], change_col=None), batch, "id", ["addr"],
                         change_col=None)
    assert sorted(map(tuple, again.collect())) == [(1, None, "x"), (2, "b", "y"), (3, "c", "z"), (4, "d", None)]


def test_merge_rejects_repeated_keys(spark):
    import pytest

    target = spark.createDataFrame([(1, "a")], "id long, addr string")
    batch = spark.createDataFrame([(1, "b"), (1, "c")], "id long, addr string")
    with pytest.raises(DuplicateKeyError):
        merge_by_key(target, batch, "id", ["addr"])


def test_replace_keys_null_safe(spark):
    current = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], "k string, v int")
    changed = spark.createDataFrame([(None, 10), ("c", 4)], "k string, v int")
    got = sorted(map(tuple, replace_keys(current, changed, ["k"]).collect()), key=str)
    assert got == sorted([(None, 10), ("a", 2), ("b", 3), ("c", 4)], key=str)


def test_assign_by_key(spark):
    target = spark.createDataFrame([(1, "p", "a", 5), (2, "p", "b", 6), (3, "q", "c", 7), (4, None, "d", 8)],
                                   "id int, parcel string, owner string, value int")
    roll = spark.createDataFrame([("p", None, 9), ("z", "new", 1)], "parcel string, owner string, value int")
    once = assign_by_key(target, roll, "parcel", ["owner", "value"])
    expected = [(1, "p", None, 9), (2, "p", None, 9), (3, "q", "c", 7), (4, None, "d", 8)]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, assign_by_key(once, roll, "parcel", ["owner", "value"]).collect())) == expected
    with pytest.raises(DuplicateKeyError):
        assign_by_key(target, roll.unionByName(roll), "parcel", ["owner"])


def test_running_total_before(spark):
    values = random.Random(8).sample(range(1000), 300)
    df = spark.createDataFrame([(v, v % 7) for v in values] + [(None, 2)], "v int, n int")
    total = sum(v % 7 for v in values) + 2
    got = {r["v"]: (r["before"], r["total"]) for r in running_total_before(df, "v", "n", partitions=5).collect()}
    assert got == {None: (0, total), **{v: (2 + sum(x % 7 for x in values if x < v), total) for v in values}}
