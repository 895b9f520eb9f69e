"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) keeps every job's
input types fixed, lets the Parquet scan prune to the columns a plan uses,
and makes a file with a changed type fail at the scan rather than produce a
quietly different answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MENU = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.LongType()),
])

MEMBERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("join_date", T.DateType()),
])

PURCHASES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
])

COVID_DEATHS = T.StructType([
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("population", T.LongType()),
    T.StructField("total_cases", T.LongType()),
    T.StructField("new_cases", T.LongType()),
    T.StructField("total_deaths", T.LongType()),
    T.StructField("new_deaths", T.LongType()),
])

# The vaccination export keeps its dates as spreadsheet text.
VACCINATIONS = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("total_vaccinations", T.LongType()),
    T.StructField("new_vaccinations", T.LongType()),
])

HOUSING = T.StructType([
    T.StructField("unique_id", T.LongType()),
    T.StructField("parcel_id", T.StringType()),
    T.StructField("land_use", T.StringType()),
    T.StructField("property_address", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("sale_price", T.LongType()),
    T.StructField("legal_reference", T.StringType()),
    T.StructField("sold_as_vacant", T.StringType()),
    T.StructField("owner_name", T.StringType()),
    T.StructField("owner_address", T.StringType()),
    T.StructField("acreage", T.DoubleType()),
    T.StructField("tax_district", T.StringType()),
    T.StructField("land_value", T.LongType()),
    T.StructField("building_value", T.LongType()),
    T.StructField("total_value", T.LongType()),
    T.StructField("year_built", T.LongType()),
    T.StructField("bedrooms", T.LongType()),
    T.StructField("full_bath", T.LongType()),
    T.StructField("half_bath", T.LongType()),
])

# Times of the web store's events carry no zone.
EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

SCHEMAS = {
    "menu": MENU,
    "members": MEMBERS,
    "purchases": PURCHASES,
    "covid_deaths": COVID_DEATHS,
    "vaccinations": VACCINATIONS,
    "housing": HOUSING,
    "events": EVENTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream with its declared schema.

    ``folder`` is a landing folder; everything named ``<name>*.parquet`` that
    appears in it, a file or a folder of part files, is read once, in arrival
    order, so new files extend the stream and a restarted query picks up where
    its checkpoint left off.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
