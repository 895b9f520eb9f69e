"""Folder tables as streams, text that must survive exports, and merges that build on each other."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from casebook.operators.components import label_components
from casebook.plans import feeds, housing, loyalty
from casebook.sources.storage import job_folder
from casebook.sources.tables import COVID_DEATHS, HOUSING, MEMBERS, MENU, PURCHASES, read_table
from casebook.streaming import jobs


def test_stream_reads_a_table_of_part_files(spark, sf001, scratch):
    purchases = read_table(spark, sf001, "purchases")
    purchases.repartition(3).write.parquet(f"{scratch}/landing/purchases.parquet")
    read_table(spark, sf001, "menu").write.parquet(f"{scratch}/landing/menu.parquet")
    assert jobs.run_purchases_ingest(spark, f"{scratch}/landing").count() == purchases.count()


def test_feeds_keep_outer_spaces_and_quotes(spark, scratch):
    name = ' Pad "x", y '  # made up for this test
    deaths = spark.createDataFrame([("Asia", name, dt.date(2021, 1, 1), 10, 1, 1, 1, 1)], COVID_DEATHS)
    feed = feeds.infection_map(deaths)
    feed.write.options(**feeds.CSV_OPTIONS).csv(f"{scratch}/run/feed_infection_map")
    back = feeds.read_feed(spark, f"{scratch}/run", "feed_infection_map", feed.schema)
    assert back.select("location").collect() == [(name,)]


def test_equal_headers_fail_the_load(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as file:
        file.write("UniqueID ,Note,Note\n1,a,b\n")
    with pytest.raises(housing.HeaderCollisionError):
        housing.load_delimited(spark, path, HOUSING)


def test_second_batch_merges_into_the_stored_table(spark, sf001, scratch):
    sales = read_table(spark, sf001, "housing").limit(5)
    first, second = [r[0] for r in sales.select("unique_id").orderBy("unique_id").take(2)]

    def merge(unique_id, address):
        batch = spark.createDataFrame([(unique_id, address)], "unique_id long, property_address string")
        return {r[0]: r[1:] for r in housing.address_upsert(spark, sales, batch, f"{scratch}/store").collect()}

    assert merge(first, "one")[first] == ("one", "updated")
    again = merge(second, None)
    assert again[first] == ("one", "unchanged") and again[second] == (None, "updated")


def test_job_folder_does_not_depend_on_the_working_folder(spark, sf001, monkeypatch, scratch):
    before = job_folder(spark, "job", "file:///tables/x")
    monkeypatch.chdir(scratch)
    assert job_folder(spark, "job", "file:///tables/x") == before


def test_long_chains_of_links_settle(spark):
    nodes = spark.range(300).select(F.col("id").alias("node"))
    links = nodes.select("node", F.explode(F.array("node", F.col("node") + 1)).alias("token"))
    assert label_components(nodes, links).select("component").distinct().collect() == [(0,)]


def test_member_queries_count_repeated_purchases(spark):
    day, joined = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    bought = [("A", day, 1, dt.datetime(2021, 1, 1))] * 3 + [("A", joined, 2, dt.datetime(2021, 1, 2))] * 2
    purchases = spark.createDataFrame(bought, PURCHASES)
    menu = spark.createDataFrame([(1, "sushi", 10), (2, "curry", None)], MENU)
    members = spark.createDataFrame([("A", joined)], MEMBERS)
    assert loyalty.spend_before_join(purchases, menu, members).collect() == [("A", 3, 30)]
    assert loyalty.last_before_join(purchases, menu, members).collect() == [("A", day, "sushi")] * 3
    assert loyalty.first_visit_from_join(purchases, menu, members).collect() == [("A", joined, "curry")] * 2
