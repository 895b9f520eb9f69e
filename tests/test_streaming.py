"""Streaming jobs: results equal the batch answers whatever the arrival order
and batch size, and stopping, resuming or replaying a batch changes nothing."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from casebook.plans import loyalty, panel
from casebook.sources.tables import read_table
from casebook.sources.versions import BucketedTable
from casebook.streaming import jobs
from compare import assert_same_rows, duck_rows, rows_of
from conftest import data_root


def _land(source_file, landing, name, parts, sort_by=None, reverse=False, seed=None, first=None):
    """Split one table into ``parts`` files named ``<name>-NNNN.parquet``; land the first ``first``."""
    table = pq.read_table(source_file)
    if sort_by:
        table = table.sort_by([(sort_by, "descending" if reverse else "ascending")])
    if seed is not None:
        import numpy as np

        order = np.random.default_rng(seed).permutation(table.num_rows)
        table = table.take(pc.cast(order, "int64"))
    os.makedirs(landing, exist_ok=True)
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    for i, chunk in enumerate(chunks[:first] if first else chunks):
        pq.write_table(chunk, f"{landing}/{name}-{i:04d}.parquet")
    return chunks


def _land_rest(chunks, landing, name, start):
    for i, chunk in enumerate(chunks[start:], start=start):
        pq.write_table(chunk, f"{landing}/{name}-{i:04d}.parquet")


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


def test_ingest_resumes_without_loss_or_duplicates(spark, scratch, odd_dir):
    landing = f"{scratch}/landing"
    chunks = _land(f"{odd_dir}/purchases.parquet", landing, "purchases", 4, sort_by="recorded_at", first=2)
    target, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    jobs.ingest_purchases(spark, landing, target, checkpoint, files_per_batch=1)
    _land_rest(chunks, landing, "purchases", 2)
    jobs.ingest_purchases(spark, landing, target, checkpoint, files_per_batch=1)
    again = jobs.ingest_purchases(spark, landing, target, checkpoint)
    assert_same_rows(rows_of(again), duck_rows(odd_dir, jobs.INGEST_SQL))


def test_daily_revenue_late_rows_update_their_day(spark, scratch, odd_dir):
    landing = f"{scratch}/landing"
    _land(f"{odd_dir}/purchases.parquet", landing, "purchases", 5, sort_by="recorded_at")
    menu = read_table(spark, odd_dir, "menu")
    got = jobs.daily_revenue(spark, landing, menu, f"{scratch}/work", files_per_batch=2)
    assert_same_rows(rows_of(got), duck_rows(odd_dir, jobs.DAILY_REVENUE_SQL))


def test_late_quarantine_partitions_the_input(spark, scratch, odd_dir):
    landing = f"{scratch}/landing"
    _land(f"{odd_dir}/purchases.parquet", landing, "purchases", 3, sort_by="recorded_at")
    work = f"{scratch}/work"
    quarantined = jobs.late_quarantine(spark, landing, work, files_per_batch=1)
    assert_same_rows(rows_of(quarantined), duck_rows(odd_dir, jobs.LATE_QUARANTINE_SQL))
    on_time, _ = jobs.late_quarantine_parts(spark, work)
    both = rows_of(on_time) + [r[:4] for r in rows_of(quarantined)]
    assert_same_rows(both, duck_rows(odd_dir, jobs.INGEST_SQL))


def test_hourly_arrivals(spark, scratch, odd_dir):
    landing = f"{scratch}/landing"
    _land(f"{odd_dir}/purchases.parquet", landing, "purchases", 3, seed=1)
    got = jobs.hourly_arrivals(spark, landing, f"{scratch}/work", files_per_batch=1)
    assert_same_rows(rows_of(got), duck_rows(odd_dir, jobs.HOURLY_ARRIVALS_SQL))


def test_customer_points_restart(spark, scratch, odd_dir):
    landing = f"{scratch}/landing"
    chunks = _land(f"{odd_dir}/purchases.parquet", landing, "purchases", 4, sort_by="recorded_at", first=1)
    menu = read_table(spark, odd_dir, "menu")
    work = f"{scratch}/work"
    jobs.customer_points(spark, landing, menu, work)
    _land_rest(chunks, landing, "purchases", 1)
    got = jobs.customer_points(spark, landing, menu, work, files_per_batch=1)
    assert_same_rows(rows_of(got), duck_rows(odd_dir, jobs.CUSTOMER_POINTS_SQL))


def test_profile_merge_survives_a_replayed_batch(spark, scratch, odd_dir):
    landing = f"{scratch}/landing"
    _land(f"{odd_dir}/purchases.parquet", landing, "purchases", 3, sort_by="recorded_at")
    menu, members = read_table(spark, odd_dir, "menu"), read_table(spark, odd_dir, "members")
    work = f"{scratch}/work"
    jobs.merge_customer_profiles(spark, landing, menu, members, work, files_per_batch=1)
    # Forget that the last batch finished, as after a crash between the
    # table commit and the checkpoint commit: the batch runs again on restart.
    commits = f"{work}/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    got = jobs.merge_customer_profiles(spark, landing, menu, members, work, files_per_batch=1)
    assert_same_rows(rows_of(got), duck_rows(odd_dir, loyalty.CUSTOMER_SUMMARY_SQL))


def test_global_daily_any_order(spark, scratch, odd_dir):
    landing = f"{scratch}/landing"
    _land(f"{odd_dir}/covid_deaths.parquet", landing, "covid_deaths", 4, seed=11)
    got = jobs.global_daily(spark, landing, f"{scratch}/work", files_per_batch=1)
    assert_same_rows(rows_of(got), duck_rows(odd_dir, jobs.GLOBAL_DAILY_SQL))


def test_vaccination_rolling_out_of_order(spark, scratch, odd_dir):
    landing = f"{scratch}/landing"
    _land(f"{odd_dir}/vaccinations.parquet", landing, "vaccinations", 4, seed=5)
    deaths = read_table(spark, odd_dir, "covid_deaths")
    got = jobs.vaccination_rolling(spark, landing, deaths, f"{scratch}/work", files_per_batch=1)
    assert_same_rows(rows_of(got), duck_rows(odd_dir, panel.ROLLING_VACCINATIONS_SQL))


@pytest.mark.parametrize("seed,parts", [(2, 3), (9, 1)])
def test_housing_dedup_any_order_and_batch_size(spark, scratch, odd_dir, seed, parts):
    landing = f"{scratch}/landing"
    _land(f"{odd_dir}/housing.parquet", landing, "housing", parts, seed=seed)
    got = jobs.dedup_sales(spark, landing, f"{scratch}/work", files_per_batch=1)
    assert_same_rows(rows_of(got), duck_rows(odd_dir, jobs.HOUSING_DEDUP_SQL))


def test_a_batch_is_folded_into_the_slices_it_touches(spark, scratch):
    schema = "day string, customer string, units long"
    previous = spark.createDataFrame(
        [("d1", "a", 1), ("d1", "b", 2), ("d2", "a", 5), (None, "a", 7), ("d3", None, 1)], schema)
    delta = spark.createDataFrame([("d1", "a", 10), (None, "a", 1), ("d4", "c", 3), ("d3", None, 2)], schema)
    table = BucketedTable(spark, f"{scratch}/units", previous.schema, ["day"], buckets=64)
    table.append(previous, 0)
    before, units = table.folders(), [F.sum("units").alias("units")]
    assert table.fold(delta, ["day", "customer"], units, 1) and not table.fold(delta, ["day", "customer"], units, 1)
    refolded = [("d1", "a", 11), ("d1", "b", 2), (None, "a", 8), ("d4", "c", 3), ("d3", None, 3)]
    assert sorted(map(tuple, table.sharing_keys(delta).collect()), key=repr) == sorted(refolded, key=repr)
    assert sorted(map(tuple, table.read().collect()), key=repr) == sorted([*refolded, ("d2", "a", 5)], key=repr)
    assert len(before & table.folders()) == 1  # that of d2
    assert table.replace(delta.where("day is null or day = 'd1'"), 2)
    assert sorted(map(tuple, table.read().collect()), key=repr) == sorted(
        [("d1", "a", 10), (None, "a", 1), ("d2", "a", 5), ("d4", "c", 3), ("d3", None, 3)], key=repr)
