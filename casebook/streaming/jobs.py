"""Streaming jobs over arriving purchases, panel rows, vaccination exports and sales.

Each job reads its table as a Structured Streaming file source (files named
``<table>*.parquet`` landing in a folder), keeps its progress in a
checkpoint folder, and writes results so that a stopped or failed job
resumes without losing or double-counting rows:

* plain appends use the file sink, whose commit log makes them exactly-once;
* keyed results use ``foreachBatch`` with :mod:`casebook.sources.versions`,
  where a batch writes only the buckets of the keys it touches, and once;
* per-key running aggregates that Spark can keep itself (sums, maxima,
  minima) use Spark's state store in update mode, and ``foreachBatch`` only
  upserts the changed keys.

Every job function starts the query, runs it until all available input is
processed (``availableNow``), and returns the result table as stored. Run
the same function again and it continues from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.functions.columns import recorded_late
from casebook.functions.dates import parse_report_date
from casebook.plans import housing as housing_plans
from casebook.plans import loyalty, panel
from casebook.sources.storage import job_folder
from casebook.sources.tables import HOUSING, PURCHASES, read_table, stream_table
from casebook.sources.versions import BucketedTable
from casebook.streaming.state import BatchAppendLog

KEPT_VERSIONS = 3


def _run(query_writer, checkpoint: str) -> None:
    query = (query_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _table(spark: SparkSession, work: str, name: str, schema: T.StructType, keys: Sequence[str]) -> BucketedTable:
    return BucketedTable(spark, f"{work}/{name}", schema, keys, buckets=16)


def _renew(state: BucketedTable, result: BucketedTable, partial: DataFrame, by: Sequence[str],
           measures: Sequence[Column], derive: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
    """Fold a batch's partial aggregates into ``state``, and renew the ``result`` rows of the keys it touches.

    Each table knows the batches it holds, so one that is replayed after a
    failure goes on where it stopped.
    """
    partial = partial.persist()
    state.fold(partial, by, measures, batch_id)
    result.replace(derive(state.sharing_keys(partial)), batch_id)
    partial.unpersist()
    state.expire(KEPT_VERSIONS)
    result.expire(KEPT_VERSIONS)


def _schema(**fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields.items()])


# --- purchases --------------------------------------------------------------

def ingest_purchases(spark: SparkSession, landing: str, target: str, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Append arriving purchases, unchanged, to a table partitioned by order_date.

    The file sink's commit log makes the append exactly-once across restarts;
    late rows land in their own day's partition, undated rows in the NULL one.
    """
    rows = stream_table(spark, landing, "purchases", files_per_batch)
    # No shuffle before the write: each input split writes the days it holds.
    # Arrivals cover few days per split, and a hot day stays spread over the
    # splits instead of landing in one task as a shuffle on order_date would.
    _run(rows.writeStream.format("parquet").option("path", target).partitionBy("order_date"), checkpoint)
    return spark.read.schema(PURCHASES).parquet(target).select(*PURCHASES.fieldNames())


DAY_CUSTOMER = _schema(order_date=T.DateType(), customer_id=T.StringType(),
                       units=T.LongType(), revenue=T.LongType())
DAILY_REVENUE = _schema(order_date=T.DateType(), units=T.LongType(), revenue=T.LongType(),
                        customers=T.LongType())


def _daily_from(day_customer: DataFrame) -> DataFrame:
    return day_customer.groupBy("order_date").agg(
        F.sum("units").alias("units"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.count("customer_id").alias("customers"))


def daily_revenue(spark: SparkSession, landing: str, menu: DataFrame, work: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Units, revenue and distinct customers per order day, late rows included.

    State is kept per (day, customer), which makes the distinct-customer
    count exact and mergeable; each batch rewrites the days it touched.
    """
    state = _table(spark, work, "day_customer", DAY_CUSTOMER, ["order_date"])
    daily = _table(spark, work, "daily", DAILY_REVENUE, ["order_date"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        counted = batch.where(F.col("order_date").isNotNull()).join(
            menu.select("product_id", "price"), "product_id", "inner")
        partial = counted.groupBy("order_date", "customer_id").agg(
            F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"))
        _renew(state, daily, partial, ["order_date", "customer_id"],
               [F.sum("units").alias("units"), F.sum("revenue").alias("revenue")], _daily_from, batch_id)

    _run(stream_table(spark, landing, "purchases", files_per_batch).writeStream.foreachBatch(merge), f"{work}/checkpoint")
    return daily.read()


LATE_ROW = _schema(customer_id=T.StringType(), order_date=T.DateType(), product_id=T.LongType(),
                   recorded_at=T.TimestampType(), reason=T.StringType())


def late_quarantine(spark: SparkSession, landing: str, work: str, late_after_days: int = 3,
                    files_per_batch: int | None = None) -> DataFrame:
    """Split arriving purchases into on-time rows and quarantined late or undated rows.

    A row is late when it landed at or after midnight (UTC) starting
    ``order_date + late_after_days``. Each micro-batch writes both outputs
    under its own committed folder, so a replay rewrites rather than repeats.
    """
    log = BatchAppendLog(spark, f"{work}/outputs", {"on_time": PURCHASES, "quarantine": LATE_ROW})

    def split(batch: DataFrame, batch_id: int) -> None:
        if log.has(batch_id):
            return
        reason = (F.when(F.col("order_date").isNull(), F.lit("no_date"))
                  .when(recorded_late("recorded_at", "order_date", late_after_days), F.lit("late")))
        tagged = batch.withColumn("reason", reason)
        log.commit(batch_id, {
            "on_time": tagged.where(F.col("reason").isNull()).drop("reason"),
            "quarantine": tagged.where(F.col("reason").isNotNull()),
        })

    _run(stream_table(spark, landing, "purchases", files_per_batch).writeStream.foreachBatch(split), f"{work}/checkpoint")
    return log.read("quarantine")


def late_quarantine_parts(spark: SparkSession, work: str) -> tuple[DataFrame, DataFrame]:
    log = BatchAppendLog(spark, f"{work}/outputs", {"on_time": PURCHASES, "quarantine": LATE_ROW})
    return log.read("on_time"), log.read("quarantine")


HOUR_CUSTOMER = _schema(window_start=T.TimestampType(), window_end=T.TimestampType(),
                        customer_id=T.StringType(), arrivals=T.LongType(), late_arrivals=T.LongType())
HOURLY = _schema(window_start=T.TimestampType(), window_end=T.TimestampType(), arrivals=T.LongType(),
                 late_arrivals=T.LongType(), customers=T.LongType())


def hourly_arrivals(spark: SparkSession, landing: str, work: str, late_after_days: int = 2,
                    files_per_batch: int | None = None) -> DataFrame:
    """Arrivals, late arrivals and distinct customers per UTC hour of landing time."""
    state = _table(spark, work, "hour_customer", HOUR_CUSTOMER, ["window_start"])
    hourly = _table(spark, work, "hourly", HOURLY, ["window_start"])

    def per_hour(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "window_end").agg(
            F.sum("arrivals").alias("arrivals"), F.sum("late_arrivals").alias("late_arrivals"),
            F.count("customer_id").alias("customers"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        late = F.coalesce(recorded_late("recorded_at", "order_date", late_after_days), F.lit(False))
        hours = batch.select(F.window("recorded_at", "1 hour").alias("w"), "customer_id", late.alias("late"))
        partial = hours.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                "customer_id").agg(
            F.count(F.lit(1)).alias("arrivals"), F.count(F.when(F.col("late"), True)).alias("late_arrivals"))
        _renew(state, hourly, partial, ["window_start", "window_end", "customer_id"],
               [F.sum("arrivals").alias("arrivals"), F.sum("late_arrivals").alias("late_arrivals")], per_hour, batch_id)

    _run(stream_table(spark, landing, "purchases", files_per_batch).writeStream.foreachBatch(merge), f"{work}/checkpoint")
    return hourly.read()


CUSTOMER_POINTS = _schema(customer_id=T.StringType(), lifetime_points_earned=T.LongType(),
                          last_recorded=T.TimestampType())


def customer_points(spark: SparkSession, landing: str, menu: DataFrame, work: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Lifetime points per customer kept current as purchases arrive.

    Spark's state store holds the running sum and latest landing time per
    customer (update mode); each batch upserts only the changed customers.
    """
    points = _table(spark, work, "points", CUSTOMER_POINTS, ["customer_id"])
    rows = stream_table(spark, landing, "purchases", files_per_batch).where(F.col("customer_id").isNotNull())
    counted = rows.join(menu.select("product_id", "product_name", "price"), "product_id", "inner")
    running = counted.groupBy("customer_id").agg(
        F.sum(loyalty.standard_points()).alias("lifetime_points_earned"),
        F.max("recorded_at").alias("last_recorded"))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        points.replace(changed, batch_id)
        points.expire(KEPT_VERSIONS)

    _run(running.writeStream.outputMode("update").foreachBatch(upsert), f"{work}/checkpoint")
    return points.read()


DAY_FACTS = _schema(customer_id=T.StringType(), order_date=T.DateType(), spent=T.LongType(),
                    points=T.LongType())
PROFILE = _schema(customer_id=T.StringType(), total_spent=T.LongType(), days_visited=T.LongType(),
                  is_member=T.BooleanType(), join_date=T.DateType(), spend_before_join=T.LongType(),
                  lifetime_points_earned=T.LongType(), first_visit=T.DateType(), last_visit=T.DateType())


def merge_customer_profiles(spark: SparkSession, landing: str, menu: DataFrame, members: DataFrame,
                            work: str, files_per_batch: int | None = None) -> DataFrame:
    """Maintain the customer profile table by merging each batch of purchases.

    The per-(customer, day) facts are additive, so a batch's facts are summed
    into the stored ones; only customers present in the batch get their
    profile row recomputed, and the rest of the table is carried over. The
    committed versions record which batches are merged.
    """
    state = _table(spark, work, "day_facts", DAY_FACTS, ["customer_id"])
    profile = _table(spark, work, "profile", PROFILE, ["customer_id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        _renew(state, profile, loyalty.customer_day_facts(batch, menu), ["customer_id", "order_date"],
               [F.sum("spent").alias("spent"), F.sum("points").alias("points")],
               lambda facts: loyalty.profile_from_day_facts(facts, members), batch_id)

    source = stream_table(spark, landing, "purchases", files_per_batch)
    _run(source.writeStream.foreachBatch(merge), f"{work}/checkpoint")
    return profile.read()


# --- panel ------------------------------------------------------------------

LOCATION_DAY = _schema(location=T.StringType(), date=T.DateType(), new_cases=T.LongType(),
                       new_deaths=T.LongType())
GLOBAL_DAILY = _schema(date=T.DateType(), new_cases=T.LongType(), new_deaths=T.LongType(),
                       countries_reporting=T.LongType())


def global_daily(spark: SparkSession, landing: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Daily worldwide new cases and deaths over country rows, in any arrival order.

    State is the per-(location, day) maximum, which repeated or reordered
    rows cannot change; each batch recomputes the days it touched.
    """
    state = _table(spark, work, "location_day", LOCATION_DAY, ["date"])
    daily = _table(spark, work, "daily", GLOBAL_DAILY, ["date"])
    greatest = [F.max("new_cases").alias("new_cases"), F.max("new_deaths").alias("new_deaths")]

    def per_day(rows: DataFrame) -> DataFrame:
        return rows.groupBy("date").agg(
            F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
            F.count(F.lit(1)).alias("countries_reporting"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        partial = batch.where(F.col("continent").isNotNull()).groupBy("location", "date").agg(*greatest)
        _renew(state, daily, partial, ["location", "date"], greatest, per_day, batch_id)

    _run(stream_table(spark, landing, "covid_deaths", files_per_batch).writeStream.foreachBatch(merge), f"{work}/checkpoint")
    return daily.read()


PAIR = _schema(continent=T.StringType(), location=T.StringType(), date=T.DateType(),
               population=T.LongType(), new_vaccinations=T.LongType())
ROLLING = _schema(continent=T.StringType(), location=T.StringType(), date=T.DateType(),
                  population=T.LongType(), new_vaccinations=T.LongType(),
                  rolling_people_vaccinated=T.LongType())
UNREADABLE = _schema(location=T.StringType(), raw_date=T.StringType(), total_vaccinations=T.LongType(),
                     new_vaccinations=T.LongType())


def vaccination_rolling(spark: SparkSession, landing: str, deaths: DataFrame, work: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Running vaccinations per country, extended as export rows arrive in any order.

    Arriving rows pair with the static country rows of the same location and
    day; the pairs are kept, and each batch recomputes the running totals of
    the locations it touched (a late row changes later days' totals too).
    Rows whose date does not read are quarantined.
    """
    pairs = _table(spark, work, "pairs", PAIR, ["location"])
    rolling = _table(spark, work, "rolling", ROLLING, ["location"])
    quarantine = BatchAppendLog(spark, f"{work}/quarantine", {"unreadable": UNREADABLE})
    country_days = deaths.where(F.col("continent").isNotNull()).select(
        "continent", "location", "date", "population")

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.withColumn("__date", parse_report_date("date"))
        unreadable = parsed.where(F.col("__date").isNull()).select(
            "location", F.col("date").alias("raw_date"), "total_vaccinations", "new_vaccinations")
        readable = parsed.where(F.col("__date").isNotNull()).select(
            "location", F.col("__date").alias("date"), "new_vaccinations")
        new = country_days.join(readable, ["location", "date"], "inner").select(*PAIR.fieldNames()).persist()
        pairs.append(new, batch_id)
        rolling.replace(panel.with_running_vaccinations(pairs.sharing_keys(new)), batch_id)
        new.unpersist()
        if not quarantine.has(batch_id):
            quarantine.commit(batch_id, {"unreadable": unreadable})
        pairs.expire(KEPT_VERSIONS)
        rolling.expire(KEPT_VERSIONS)

    _run(stream_table(spark, landing, "vaccinations", files_per_batch).writeStream.foreachBatch(merge), f"{work}/checkpoint")
    return rolling.read()


# --- housing ----------------------------------------------------------------

def dedup_sales(spark: SparkSession, landing: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep, per repeated sale, the record with the smallest unique_id as records arrive.

    Spark's state store keeps the current smallest record per repeat key
    (NULL keys equal); each batch upserts the changed groups. Arrival order
    and batch sizes do not change the result.
    """
    key = housing_plans.REPEAT_KEY
    sales = _table(spark, work, "sales", HOUSING, key)
    others = [c for c in HOUSING.fieldNames() if c not in key and c != "unique_id"]
    rows = stream_table(spark, landing, "housing", files_per_batch)
    best = rows.groupBy(*key).agg(F.min(F.struct("unique_id", *others)).alias("__row"))
    current = best.select(*[F.col(c) if c in key else F.col(f"__row.{c}") for c in HOUSING.fieldNames()])

    def upsert(changed: DataFrame, batch_id: int) -> None:
        sales.replace(changed, batch_id)
        sales.expire(KEPT_VERSIONS)

    _run(current.writeStream.outputMode("update").foreachBatch(upsert), f"{work}/checkpoint")
    return sales.read()


# --- runners over a folder of tables ----------------------------------------

def run_purchases_ingest(spark: SparkSession, folder: str) -> DataFrame:
    work = job_folder(spark, "purchases_ingest", folder)
    return ingest_purchases(spark, folder, f"{work}/table", f"{work}/checkpoint")


def run_daily_revenue(spark, folder):
    return daily_revenue(spark, folder, read_table(spark, folder, "menu"),
                         job_folder(spark, "purchases_daily_revenue", folder))


def run_late_quarantine(spark, folder):
    return late_quarantine(spark, folder, job_folder(spark, "purchases_late_quarantine", folder))


def run_hourly_arrivals(spark, folder):
    return hourly_arrivals(spark, folder, job_folder(spark, "purchases_hourly_arrivals", folder))


def run_customer_points(spark, folder):
    return customer_points(spark, folder, read_table(spark, folder, "menu"),
                           job_folder(spark, "purchases_customer_points", folder))


def run_customer_summary_merge(spark, folder):
    return merge_customer_profiles(spark, folder, read_table(spark, folder, "menu"),
                                   read_table(spark, folder, "members"),
                                   job_folder(spark, "customer_profile_merge", folder))


def run_panel_global_daily(spark, folder):
    return global_daily(spark, folder, job_folder(spark, "panel_global_daily", folder))


def run_vaccination_rolling(spark, folder):
    return vaccination_rolling(spark, folder, read_table(spark, folder, "covid_deaths"),
                               job_folder(spark, "panel_vaccination_rolling", folder))


def run_housing_dedup(spark, folder):
    return dedup_sales(spark, folder, job_folder(spark, "housing_dedup", folder))


# --- the same answers as batch SQL, for the tests ---------------------------

INGEST_SQL = "SELECT customer_id, order_date, product_id, recorded_at FROM purchases"

DAILY_REVENUE_SQL = """
SELECT p.order_date, COUNT(*) AS units, COALESCE(SUM(m.price), 0) AS revenue,
       COUNT(DISTINCT p.customer_id) AS customers
FROM purchases p JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL GROUP BY 1
"""

LATE_QUARANTINE_SQL = """
SELECT customer_id, order_date, product_id, recorded_at,
       CASE WHEN order_date IS NULL THEN 'no_date' ELSE 'late' END AS reason
FROM purchases
WHERE order_date IS NULL OR recorded_at >= CAST(order_date + 3 AS TIMESTAMP) AT TIME ZONE 'UTC'
"""

HOURLY_ARRIVALS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, recorded_at AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 1 HOUR, recorded_at AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS arrivals,
       COUNT(*) FILTER (WHERE recorded_at >= CAST(order_date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC') AS late_arrivals,
       COUNT(DISTINCT customer_id) AS customers
FROM purchases GROUP BY 1, 2
"""

CUSTOMER_POINTS_SQL = """
SELECT p.customer_id,
       SUM(m.price * CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END) AS lifetime_points_earned,
       MAX(p.recorded_at) AS last_recorded
FROM purchases p JOIN menu m ON p.product_id = m.product_id
WHERE p.customer_id IS NOT NULL GROUP BY 1
"""

GLOBAL_DAILY_SQL = """
WITH d AS (SELECT location, date, MAX(new_cases) AS nc, MAX(new_deaths) AS nd
           FROM covid_deaths WHERE continent IS NOT NULL GROUP BY 1, 2)
SELECT date, SUM(nc) AS new_cases, SUM(nd) AS new_deaths, COUNT(*) AS countries_reporting FROM d GROUP BY 1
"""

HOUSING_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
                               ORDER BY unique_id) AS rn FROM housing)
WHERE rn = 1
"""
