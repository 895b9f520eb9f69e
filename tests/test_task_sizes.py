"""Tasks take a bounded number of rows, however the table is stored or shared between customers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casebook.operators import tasks
from casebook.operators.components import label_components
from casebook.plans import loyalty


@pytest.fixture()
def tables(spark, monkeypatch):
    """4,000 purchases over 100 days, half of them by one customer, and tasks of 200 rows."""
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 200)
    day = dt.date(2022, 1, 1)
    purchases = spark.createDataFrame(
        [("C0" if i % 2 else f"C{i}", day + dt.timedelta(i % 100), i % 3, dt.datetime(2022, 1, 1) + dt.timedelta(minutes=i))
         for i in range(4000)], "customer_id string, order_date date, product_id long, recorded_at timestamp").coalesce(1)
    menu = spark.createDataFrame([(0, "sushi", 10), (1, "ramen", 12), (2, "curry", 15)], "product_id long, product_name string, price long")
    return purchases, menu, spark.createDataFrame([("C0", day)], "customer_id string, join_date date")


def largest_task(rows):
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_purchase_counts_are_dealt_to_tasks(tables):
    counts = loyalty.purchase_counts(tables[0])
    assert largest_task(counts) < 800
    assert counts.agg(F.sum("n")).first()[0] == 4000


def test_customer_days_are_dealt_to_tasks(tables):
    days = loyalty.customer_day_facts(*tables[:2])
    assert largest_task(days) < 800
    assert days.agg(F.sum("spent")).first()[0] == 1334 * 10 + 1333 * 12 + 1333 * 15


def test_scores_read_the_purchases_once(spark, tables, tmp_path):
    tables[0].write.parquet(f"{tmp_path}/purchases")
    scores = loyalty.customer_scores(spark.read.parquet(f"{tmp_path}/purchases"), tables[1])
    assert not scores.inputFiles()
    assert scores.count() == 2000


def test_nodes_that_share_nothing_take_no_part_in_the_rounds(spark, monkeypatch):
    nodes = spark.range(1000).select(F.col("id").alias("node"))
    links = nodes.select("node", F.greatest("node", F.lit(3)).alias("token"))
    stored, keep = [], type(nodes).checkpoint

    def checkpoint(rows, *options):
        stored.append(rows.count())
        return keep(rows, *options)

    monkeypatch.setattr(type(nodes), "checkpoint", checkpoint)
    labels = {r["node"]: r["component"] for r in label_components(nodes, links).collect()}
    assert labels == {i: i if i > 3 else 0 for i in range(1000)}
    assert max(stored) == 4


def test_rounds_shrink_on_long_chains(spark, monkeypatch):
    # Made-up chain: each node shares one token with the next, in an order unrelated to their ids.
    nodes = spark.range(2000).select((F.col("id") * 777 % 2003).alias("node"), "id")
    links = nodes.select("node", F.explode(F.array("id", F.col("id") + 1)).alias("token"))
    stored, keep = [], type(nodes).checkpoint

    def checkpoint(rows, *options):
        stored.append(rows.count())
        assert sum(stored) < 12 * 4000
        return keep(rows, *options)

    monkeypatch.setattr(type(nodes), "checkpoint", checkpoint)
    assert label_components(nodes, links).select("component").distinct().collect() == [(0,)]
