"""Bucketed tables: what a change rewrites, what stays readable, and what is removed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casebook.operators.merge import DuplicateKeyError
from casebook.plans import housing, panel
from casebook.sources.storage import list_children
from casebook.sources.tables import COVID_DEATHS, VACCINATIONS, read_table
from casebook.sources.versions import BucketedTable


@pytest.fixture()
def rows(spark):
    return spark.range(1000).select("id", (F.col("id") * 2).alias("price"), F.lit(None).cast("string").alias("note"))


@pytest.fixture()
def table(spark, scratch, rows):
    table = BucketedTable(spark, f"{scratch}/sales", rows.schema, ["id"], buckets=16)
    assert table.read().count() == 0
    assert table.append(rows, load="first")
    return table


def contents(frame):
    return sorted(map(tuple, frame.collect()))


def test_an_update_writes_only_buckets_with_a_match(spark, table, rows):
    before = table.folders()
    source = spark.createDataFrame([(7, None), (5000, 1)], "id long, price long")
    assert table.update_from(source, "id", ["price"])
    assert len(before - table.folders()) == len(table.folders() - before) == 1
    assert contents(table.read()) == [(i, None if i == 7 else 2 * i, None) for i in range(1000)]
    assert contents(table.read(1)) == contents(rows)
    with pytest.raises(DuplicateKeyError):
        table.update_from(source.unionByName(source), "id", ["price"])
    assert table.versions() == [1, 2]


def test_a_delete_is_a_version_that_reuses_untouched_folders(table):
    before = table.folders()
    assert table.delete_where(F.when(F.col("id") != 3, F.col("id") == 4))  # NULL for 3, which stays
    assert len(before & table.folders()) == 15
    assert table.read().count() == 999 and table.read().where("id = 3").count() == 1
    assert table.delete_where(F.col("id") >= 0) and table.read().count() == 0
    assert table.read(1).count() == 1000


def test_repeated_loads_change_nothing(spark, scratch, table, rows):
    more = rows.select((F.col("id") + 1000).alias("id"), "price", "note")
    assert table.append(more, load="second") and not table.append(more, load="second")
    assert not table.append(rows, load="first")
    reopened = BucketedTable(spark, f"{scratch}/sales", rows.schema, ["id"], buckets=3)
    assert reopened.buckets == 16 and not reopened.append(more, load="second")
    assert reopened.read().count() == 2000 and reopened.versions() == [1, 2]


def test_old_versions_expire_but_not_those_of_earlier_runs(spark, scratch, table, rows):
    reader = table.read(1)
    later = BucketedTable(spark, f"{scratch}/sales", rows.schema, ["id"])
    for unique_id in range(5):
        later.delete_where(F.col("id") == unique_id)
    newest = later.read()
    assert later.expire(keep=2) == [1]
    assert later.versions() == [1, 5, 6]
    assert newest.count() == 995 and later.read(5).count() == 996 and reader.count() == 1000
    stored = {f"data/{run}/{bucket}" for run in list_children(spark, f"{scratch}/sales/data")
              for bucket in list_children(spark, f"{scratch}/sales/data/{run}") if bucket.startswith("bucket_")}
    assert stored == later.folders(1) | later.folders(5) | later.folders(6)


def test_a_published_view_shows_the_export_loaded_last(spark, scratch):
    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 2)]
    spark.createDataFrame([("Asia", "Uqbar", day, 10, 1, 1, 1, 1) for day in days], COVID_DEATHS).write.parquet(
        f"{scratch}/covid_deaths.parquet")
    exports = []
    for name, rows in (("older", [("Uqbar", "1/1/21", 5, 5)]), ("newer", [("Uqbar", "1/1/21", 5, 6), ("Uqbar", "1/2/21", 5, 1)])):
        exports.append(f"{scratch}/{name}/vaccinations.parquet")
        spark.createDataFrame(rows, VACCINATIONS).write.parquet(exports[-1])
    found = panel.view_after_loads(spark, scratch, [exports[0], exports[0], exports[1]], f"{scratch}/store")
    assert contents(found) == [(1, "Uqbar", 1, days[0], 5), (2, "Uqbar", 1, days[0], 5), (3, "Uqbar", 2, days[1], 7)]


def test_an_interrupted_batch_goes_on_where_it_stopped(spark, sf001, scratch):
    sales = read_table(spark, sf001, "housing").orderBy("unique_id").limit(20)
    first, second, third = [row[0] for row in sales.select("unique_id").orderBy("unique_id").take(3)]
    table = housing.sales_table(spark, sales, f"{scratch}/store")
    corrections = spark.createDataFrame([(first, 1), (second, None)], "unique_id long, sale_price long")
    deletions = spark.createDataFrame([(third,)], "unique_id long")
    housing.apply_sales_batch(table, 1, corrections=corrections)
    table.delete_keys(deletions, "unique_id")
    table.append(sales.where(F.col("unique_id") == third).withColumn("last_batch", F.lit(9)))
    housing.apply_sales_batch(table, 1, corrections=corrections, deletions=deletions)
    prices = {row["unique_id"]: (row["sale_price"], row["last_batch"]) for row in table.read().collect()}
    assert prices[first] == (1, 1) and prices[second] == (None, 1) and third not in prices and len(prices) == 19
