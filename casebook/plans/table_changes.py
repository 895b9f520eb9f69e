"""Table-level steps of the cleaning workflow, each over a whole stored table.

These are the building blocks the cleaning scripts apply one at a time:
reading a table whole, adding a typed empty column, dropping raw columns and
deleting rows by a predicate. Each returns the table's next version; a deletion
is stored, and writes only the parts of the table that it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.tables import add_null_column, drop_columns
from casebook.sources.storage import job_folder, new_version_id
from casebook.sources.tables import read_table
from casebook.sources.versions import BucketedTable


def run_scan_housing(spark: SparkSession, folder: str) -> DataFrame:
    """The whole sales table, every column."""
    return read_table(spark, folder, "housing")


SCAN_HOUSING_SQL = "SELECT * FROM housing"


def run_add_split_city_column(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table with a new, empty text column for the split city."""
    return add_null_column(read_table(spark, folder, "housing"), "property_split_city", "string")


ADD_SPLIT_CITY_COLUMN_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS property_split_city FROM housing"


def run_drop_raw_address_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table without the raw owner address, tax district and property address."""
    return drop_columns(read_table(spark, folder, "housing"), "owner_address", "tax_district", "property_address")


DROP_RAW_ADDRESS_COLUMNS_SQL = "SELECT * EXCLUDE (owner_address, tax_district, property_address) FROM housing"


def run_delete_negative_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The stored panel after deleting rows that report negative new cases (NULL counts stay)."""
    deaths = read_table(spark, folder, "covid_deaths")
    target = f"{job_folder(spark, 'panel_deletions', folder)}/{new_version_id()}"
    table = BucketedTable(spark, target, deaths.schema, ["location", "date"])
    table.append(deaths)
    table.delete_where(F.col("new_cases") < 0)
    return table.read()


DELETE_NEGATIVE_REPORTS_SQL = "SELECT * FROM covid_deaths WHERE NOT COALESCE(new_cases < 0, false)"
