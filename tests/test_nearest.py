"""Nearest events and running totals against brute force, with one key holding most rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from casebook.operators.nearest import join_nearest
from casebook.operators.numbering import running_total
from casebook.sources.tables import read_table
from compare import assert_same_rows, rows_of


def some_rows(seed, count, names):
    chance = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    return [(chance.choice(keys), chance.choice([None, *range(40)]), chance.choice(names)) for _ in range(count)]


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_nearest_events_match_brute_force(spark, forward, inclusive):
    rows, events = some_rows(1, 300, "xyz"), some_rows(2, 60, "pq")
    expected = []
    for key, at, name in rows:
        near = [e for e in events if None not in (key, at, e[1]) and e[0] == key
                and ((e[1] > at if forward else e[1] < at) or inclusive and e[1] == at)]
        best = (min if forward else max)((e[1] for e in near), default=None)
        expected += [(key, at, name, e[1], e[2]) for e in near if e[1] == best] or [(key, at, name, None, None)]
    left = spark.createDataFrame(rows, "key string, at int, name string")
    right = spark.createDataFrame(events, "key string, seen int, what string")
    for partitions in (1, 7):
        found = join_nearest(left, right, ["key"], "at", "seen", forward, inclusive, partitions)
        assert_same_rows(rows_of(found), expected)
    assert join_nearest(left, right.limit(0), ["key"], "at", "seen").count() == len(rows)
    with pytest.raises(ValueError):
        join_nearest(left, right.withColumn("name", F.lit(1)), ["key"], "at", "seen")


def test_running_totals_match_a_window(spark):
    rows = spark.createDataFrame(some_rows(3, 500, [None, 1, 2, -5]), "key string, at int, amount int")
    window = Window.partitionBy("key").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    expected = rows_of(rows.withColumn("total", F.sum("amount").over(window)))
    for partitions in (1, 9):
        assert_same_rows(rows_of(running_total(rows, ["key"], "at", "amount", "total", partitions)), expected)
