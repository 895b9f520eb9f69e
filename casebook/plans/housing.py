"""Cleaning and analysing the property-sales table ``housing``.

The cleaning steps, each seeing the result of the previous one:

1. fill a missing ``property_address`` from another sale of the same parcel
   (the smallest address by code point);
2. split the property address into street and city, and the owner address
   into street, city and state (classic position arithmetic, untrimmed);
3. recode ``sold_as_vacant`` so that ``Y``/``N`` read ``Yes``/``No``;
4. number repeated sales (equal parcel, address, price, date and legal
   reference, NULL equal to NULL) by ascending ``unique_id``, archive every
   row numbered 2 or more, keep the rest;
5. drop the raw address columns and publish the clean table together with
   the archive, in one committed run.

Plan shape: the fill joins only the rows that need an address to a per-parcel
donor aggregate; the splits and recode are one projection; the kept row of
each repeat group is a minimum, found by one aggregation. Only the rows of
groups with repeats are numbered, with
:func:`casebook.operators.numbering.number_in_groups`, which range-partitions
on the repeat key and ``unique_id`` so that even one huge group of copies is
numbered by many tasks.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.functions.text import split_at_first_comma, split_from_right, \
    split_street_city_state
from casebook.operators.components import label_components
from casebook.operators.fill import fill_candidates as pair_fill_candidates
from casebook.operators.fill import fill_from_group
from casebook.operators.merge import assert_unique_key, merge_by_key
from casebook.operators.numbering import number_in_groups, previous_in_groups
from casebook.sources.delimited import RAW, HeaderCollisionError, read_delimited
from casebook.sources.storage import job_folder, latest_run, publish_tables, read_published
from casebook.sources.tables import HOUSING, read_table
from casebook.sources.versions import BucketedTable

REPEAT_KEY = ["parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"]
FLAG_RECODE = {"Y": "Yes", "N": "No"}


def missing_addresses(housing: DataFrame) -> DataFrame:
    """Sales without a property address, by parcel (NULL parcels first)."""
    return housing.where(F.col("property_address").isNull()).orderBy(
        F.col("parcel_id").asc_nulls_first(), "unique_id")


MISSING_ADDRESSES_SQL = "SELECT * FROM housing WHERE property_address IS NULL"


def fill_candidates(housing: DataFrame) -> DataFrame:
    """Each sale missing an address paired with every other sale of its parcel."""
    pairs = pair_fill_candidates(housing, "parcel_id", "unique_id", "property_address")
    return pairs.select("unique_id", "parcel_id", "property_address", "donor_unique_id",
                        "donor_parcel_id", F.col("donor_value").alias("donor_address"), "fill_test")


FILL_CANDIDATES_SQL = """
SELECT a.unique_id, a.parcel_id, a.property_address, b.unique_id AS donor_unique_id,
       b.parcel_id AS donor_parcel_id, b.property_address AS donor_address,
       COALESCE(a.property_address, b.property_address) AS fill_test
FROM housing a JOIN housing b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
"""


def fill_address(housing: DataFrame) -> DataFrame:
    """All sales, with missing property addresses filled from their parcel."""
    return fill_from_group(housing, "parcel_id", "property_address")


FILLED_SQL = """
SELECT h.* REPLACE (COALESCE(h.property_address, d.addr) AS property_address)
FROM housing h LEFT JOIN (
  SELECT parcel_id, MIN(property_address) AS addr FROM housing
  WHERE parcel_id IS NOT NULL AND property_address IS NOT NULL GROUP BY parcel_id) d
ON h.parcel_id = d.parcel_id
"""

FILL_ADDRESS_SQL = f"""
SELECT unique_id, parcel_id, property_address, sale_date, sale_price, legal_reference FROM ({FILLED_SQL})
"""


def add_property_split(df: DataFrame) -> DataFrame:
    street, city = split_at_first_comma("property_address")
    return df.withColumns({"property_split_address": street, "property_split_city": city})


def add_owner_split(df: DataFrame) -> DataFrame:
    street, city, state = split_street_city_state("owner_address")
    return df.withColumns({"owner_split_address": street, "owner_split_city": city,
                           "owner_split_state": state})


def recode_flag(df: DataFrame, source: str = "sold_as_vacant",
                target: str = "sold_as_vacant_corrected", mapping: dict | None = None) -> DataFrame:
    """Map exact values through ``mapping`` (default Y to Yes, N to No); others pass."""
    expr = None
    for raw, clean in (mapping or FLAG_RECODE).items():
        cond = F.col(source) == F.lit(raw)
        expr = F.when(cond, F.lit(clean)) if expr is None else expr.when(cond, F.lit(clean))
    return df.withColumn(target, expr.otherwise(F.col(source)))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Occurrences of each exact value; NULL is its own row with count 0."""
    return df.groupBy(column).agg(F.count(column).alias("n"))


SPLIT_PROPERTY_SQL = f"""
SELECT unique_id, property_address,
       substring(property_address, 1, instr(property_address, ',') - 1) AS property_split_address,
       substring(property_address, instr(property_address, ',') + 2) AS property_split_city
FROM ({FILLED_SQL})
"""

SPLIT_OWNER_SQL = """
WITH a AS (SELECT unique_id, owner_address AS s, instr(owner_address, ',') AS p FROM housing),
b AS (SELECT *, CASE WHEN p > 0 THEN substring(s, p + 1) ELSE s END AS r FROM a),
c AS (SELECT *, instr(r, ',') AS q FROM b)
SELECT unique_id, s AS owner_address, substring(s, 1, p - 1) AS owner_split_address,
       substring(r, 1, q - 1) AS owner_split_city, substring(r, q + 2) AS owner_split_state
FROM c
"""

FLAG_PROFILE_SQL = "SELECT sold_as_vacant, COUNT(sold_as_vacant) AS n FROM housing GROUP BY 1"


def inspect_derived_columns(housing: DataFrame) -> DataFrame:
    """Each sale's raw columns beside the columns the cleaning steps derive.

    The check a cleaner runs between steps: the filled property address next
    to its street and city, the owner address next to its street, city and
    state, and the vacancy flag next to its recoded value, one row per input
    row. Every step is a projection, so the scan reads only these columns.
    """
    derived = recode_flag(add_owner_split(add_property_split(fill_address(housing))))
    return derived.select("unique_id", "property_address", "property_split_address", "property_split_city",
                          "owner_address", "owner_split_address", "owner_split_city", "owner_split_state",
                          "sold_as_vacant", "sold_as_vacant_corrected")


INSPECT_DERIVED_SQL = f"""
WITH a AS (SELECT *, instr(property_address, ',') AS pp, instr(owner_address, ',') AS p FROM ({FILLED_SQL})),
b AS (SELECT *, CASE WHEN p > 0 THEN substring(owner_address, p + 1) ELSE owner_address END AS r FROM a),
c AS (SELECT *, instr(r, ',') AS q FROM b)
SELECT unique_id, property_address,
       substring(property_address, 1, pp - 1) AS property_split_address,
       substring(property_address, pp + 2) AS property_split_city,
       owner_address, substring(owner_address, 1, p - 1) AS owner_split_address,
       substring(r, 1, q - 1) AS owner_split_city, substring(r, q + 2) AS owner_split_state,
       sold_as_vacant,
       CASE WHEN sold_as_vacant = 'Y' THEN 'Yes' WHEN sold_as_vacant = 'N' THEN 'No' ELSE sold_as_vacant END
         AS sold_as_vacant_corrected
FROM c
"""

RECODE_SQL = """
SELECT unique_id, sold_as_vacant,
       CASE WHEN sold_as_vacant = 'Y' THEN 'Yes' WHEN sold_as_vacant = 'N' THEN 'No' ELSE sold_as_vacant END
         AS sold_as_vacant_corrected
FROM housing
"""

RECODE_CHECK_SQL = f"""
SELECT sold_as_vacant_corrected, COUNT(sold_as_vacant_corrected) AS n FROM ({RECODE_SQL}) GROUP BY 1
"""


def number_repeats(filled: DataFrame) -> DataFrame:
    """Add ``row_num``: 1, 2, ... within each repeat group by ascending unique_id."""
    return number_in_groups(filled, REPEAT_KEY, ["unique_id"], name="row_num")


def kept_sales(filled: DataFrame) -> DataFrame:
    """One row per repeat group: the one with the smallest unique_id.

    A single aggregation keyed on the repeat key, combined map-side, so a
    huge group of copies costs one small partial row per task.
    """
    others = [c for c in filled.columns if c not in REPEAT_KEY and c != "unique_id"]
    best = F.min(F.struct("unique_id", *others)).alias("__row")
    grouped = filled.groupBy(*REPEAT_KEY).agg(best)
    return grouped.select(*[F.col(c) if c in REPEAT_KEY else F.col(f"__row.{c}") for c in filled.columns])


def repeated_sales(filled: DataFrame) -> DataFrame:
    """The rows of repeat groups with more than one row, numbered by :func:`number_repeats`."""
    keys = (filled.groupBy(*[F.col(c).alias(f"__k_{c}") for c in REPEAT_KEY]).agg(F.count(F.lit(1)).alias("__rows"))
            .where(F.col("__rows") > 1))
    same = reduce(and_, [filled[c].eqNullSafe(keys[f"__k_{c}"]) for c in REPEAT_KEY])
    return number_repeats(filled.join(keys, same, "left_semi"))


NUMBERED_SQL = f"""
SELECT *, ROW_NUMBER() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
                             ORDER BY unique_id) AS row_num
FROM ({FILLED_SQL})
"""

FIND_DUPLICATES_SQL = f"""
SELECT unique_id, parcel_id, property_address, sale_price, sale_date, legal_reference,
       CAST(row_num AS INTEGER) AS row_num
FROM ({NUMBERED_SQL}) WHERE row_num > 1
"""

REMOVE_DUPLICATES_SQL = f"""
SELECT unique_id, parcel_id, property_address, sale_price, sale_date, legal_reference
FROM ({NUMBERED_SQL}) WHERE row_num = 1
"""

ARCHIVE_SQL = f"SELECT * FROM ({NUMBERED_SQL}) WHERE row_num > 1"


CLEAN_COLUMNS = ["unique_id", "parcel_id", "land_use", "sale_date", "sale_price", "legal_reference",
                 "sold_as_vacant", "owner_name", "acreage", "land_value", "building_value", "total_value",
                 "year_built", "bedrooms", "full_bath", "half_bath", "property_split_address",
                 "property_split_city", "owner_split_address", "owner_split_city", "owner_split_state",
                 "sold_as_vacant_corrected"]


def clean_sales(housing: DataFrame) -> DataFrame:
    """The clean table: one row per sale, addresses filled and split, flag recoded, raw columns dropped."""
    kept = kept_sales(fill_address(housing))
    return recode_flag(add_owner_split(add_property_split(kept))).select(*CLEAN_COLUMNS)


def cleaning_outputs(housing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean table, archive of removed repeats) from the raw sales table.

    The archive carries every housing column as it stands after the fill,
    plus ``row_num``; the clean table carries the derived columns instead of
    the raw addresses. Their rows together are exactly the input rows.
    """
    archive = repeated_sales(fill_address(housing)).where(F.col("row_num") > 1).select(*housing.columns, "row_num")
    return clean_sales(housing), archive


CLEANED_SQL = f"""
WITH n AS ({NUMBERED_SQL}),
s AS (SELECT *, instr(property_address, ',') AS pp, instr(owner_address, ',') AS op FROM n WHERE row_num = 1),
r AS (SELECT *, CASE WHEN op > 0 THEN substring(owner_address, op + 1) ELSE owner_address END AS orest FROM s),
q AS (SELECT *, instr(orest, ',') AS oq FROM r)
SELECT unique_id, parcel_id, land_use, sale_date, sale_price, legal_reference, sold_as_vacant, owner_name,
       acreage, land_value, building_value, total_value, year_built, bedrooms, full_bath, half_bath,
       substring(property_address, 1, pp - 1) AS property_split_address,
       substring(property_address, pp + 2) AS property_split_city,
       substring(owner_address, 1, op - 1) AS owner_split_address,
       substring(orest, 1, oq - 1) AS owner_split_city,
       substring(orest, oq + 2) AS owner_split_state,
       CASE WHEN sold_as_vacant = 'Y' THEN 'Yes' WHEN sold_as_vacant = 'N' THEN 'No' ELSE sold_as_vacant END
         AS sold_as_vacant_corrected
FROM q
"""


def publish_cleaning(spark: SparkSession, housing: DataFrame, target: str) -> str:
    """Archive the removed repeats and write the clean table as one committed run.

    The archive is written first; the run becomes visible only after both
    tables are complete, and the input table is never modified.
    """
    clean, archive = cleaning_outputs(housing)
    return publish_tables(spark, target, {"archive": archive, "clean": clean}, concurrent_writes=1)


def cleaning_log(housing: DataFrame) -> DataFrame:
    """Every change that cleaning makes to a record, with its old and new value.

    ``change`` is ``address_filled``, ``flag_recoded`` or ``removed``; a
    removed record names the one kept in its place in ``kept_unique_id``.
    """
    filled = fill_address(housing.withColumn("raw_address", F.col("property_address")))
    nobody = F.lit(None).cast("long").alias("kept_unique_id")

    def change(name: str, old: str, new: str):
        return F.when(~F.col(old).eqNullSafe(F.col(new)), F.struct(
            F.lit(name).alias("change"), F.col(old).alias("old_value"), F.col(new).alias("new_value")))

    changes = F.array_compact(F.array(change("address_filled", "raw_address", "property_address"),
                                      change("flag_recoded", "sold_as_vacant", "sold_as_vacant_corrected")))
    edited = recode_flag(filled).select("unique_id", F.explode(changes).alias("c")).select("unique_id", "c.*", nobody)
    repeats = repeated_sales(filled.select("unique_id", *REPEAT_KEY))
    kept = repeats.where("row_num = 1").select(F.col("unique_id").alias("kept_unique_id"),
                                               *[F.col(c).alias(f"__k_{c}") for c in REPEAT_KEY])
    same = reduce(and_, [repeats[c].eqNullSafe(kept[f"__k_{c}"]) for c in REPEAT_KEY])
    nothing = F.lit(None).cast("string")
    removed = repeats.where("row_num > 1").join(kept, same).select(
        "unique_id", F.lit("removed").alias("change"), nothing.alias("old_value"), nothing.alias("new_value"), "kept_unique_id")
    return edited.unionByName(removed)


CLEANING_LOG_SQL = f"""
SELECT h.unique_id, 'address_filled' AS change, NULL AS old_value, d.addr AS new_value, NULL AS kept_unique_id
FROM housing h JOIN (SELECT parcel_id, MIN(property_address) AS addr FROM housing GROUP BY 1) d ON h.parcel_id = d.parcel_id
WHERE h.property_address IS NULL AND d.addr IS NOT NULL
UNION ALL
SELECT unique_id, 'flag_recoded', sold_as_vacant, sold_as_vacant_corrected, NULL
FROM ({RECODE_SQL}) WHERE sold_as_vacant <> sold_as_vacant_corrected
UNION ALL
SELECT unique_id, 'removed', NULL, NULL, kept
FROM (SELECT *, MIN(unique_id) OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference) AS kept
      FROM ({NUMBERED_SQL})) WHERE row_num > 1
"""


# --- analyses of the cleaned table -----------------------------------------

def city_sales_summary(clean: DataFrame) -> DataFrame:
    return clean.groupBy("property_split_city").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("sale_price").alias("total_price"),
        F.min("sale_price").alias("min_price"), F.max("sale_price").alias("max_price"),
        (F.sum("sale_price") / F.count(F.lit(1))).cast("double").alias("mean_price"),
        F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"))


CITY_SALES_SQL = f"""
SELECT property_split_city, COUNT(*) AS sales, SUM(sale_price) AS total_price, MIN(sale_price) AS min_price,
       MAX(sale_price) AS max_price, CAST(SUM(sale_price) AS DOUBLE) / COUNT(*) AS mean_price,
       MIN(sale_date) AS first_sale, MAX(sale_date) AS last_sale
FROM ({CLEANED_SQL}) GROUP BY 1
"""


def price_quantiles_by_city(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of sale price per city.

    ``percentile_approx`` keeps one bounded sketch per city and task; with
    ``accuracy`` 10000 the rank error is at most 1/10000 of the city's sales.
    """
    q = F.percentile_approx("sale_price", [0.25, 0.5, 0.75, 0.9], accuracy)
    grouped = clean.groupBy("property_split_city").agg(F.count(F.lit(1)).alias("sales"), q.alias("__q"))
    return grouped.select("property_split_city", "sales",
                          *[F.col("__q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def parcel_price_change(clean: DataFrame) -> DataFrame:
    """Each sale with its parcel's previous sale (by date, then id) and the price change."""
    sales = clean.where(F.col("parcel_id").isNotNull()).select("unique_id", "parcel_id", "sale_date", "sale_price")
    with_prev = previous_in_groups(sales, ["parcel_id"], ["sale_date", "unique_id"],
                                   ["unique_id", "sale_date", "sale_price"])
    return with_prev.select(
        "unique_id", "parcel_id", "sale_date", "sale_price", "prev_unique_id", "prev_sale_date",
        F.col("prev_sale_price").alias("prev_price"),
        (F.col("sale_price") - F.col("prev_sale_price")).alias("price_change"),
        F.datediff("sale_date", "prev_sale_date").alias("days_between"))


PARCEL_PRICE_CHANGE_SQL = f"""
WITH c AS (SELECT unique_id, parcel_id, sale_date, sale_price FROM ({CLEANED_SQL}) WHERE parcel_id IS NOT NULL),
l AS (SELECT *, LAG(unique_id) OVER w AS prev_unique_id, LAG(sale_date) OVER w AS prev_sale_date,
             LAG(sale_price) OVER w AS prev_price
      FROM c WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_date, unique_id))
SELECT *, sale_price - prev_price AS price_change, CAST(sale_date - prev_sale_date AS INTEGER) AS days_between FROM l
"""


def fit_price_levels(changes: Sequence[tuple[dt.date, dt.date, int, float]]) -> dict[dt.date, float | None]:
    """Log price level of each quarter by least squares, 0 for the earliest, from ``(earlier, later, pairs, log change)``.

    The log change is summed over the pairs. A quarter that no chain of pairs
    links to the earliest has no level.
    """
    quarters = sorted({quarter for row in changes for quarter in row[:2]})
    place = {quarter: i for i, quarter in enumerate(quarters)}
    # Setting the derivative to zero gives one equation for each quarter.
    weights, sums = np.zeros((len(quarters), len(quarters))), np.zeros(len(quarters))
    for earlier, later, pairs, change in changes:
        a, b = place[earlier], place[later]
        weights[[a, b], [b, a]] -= pairs
        weights[[a, b], [a, b]] += pairs
        sums[b] += change
        sums[a] -= change
    linked, reached = {0} if quarters else set(), -1
    while reached != len(linked):
        reached = len(linked)
        linked |= {int(i) for i in np.flatnonzero(weights[sorted(linked)].any(axis=0))}
    free = sorted(linked - {0})
    levels = np.linalg.solve(weights[np.ix_(free, free)], sums[free]) if free else []
    return dict.fromkeys(quarters) | {quarters[0]: 0.0 for _ in quarters[:1]} | {
        quarters[i]: float(level) for i, level in zip(free, levels)}


def repeat_sale_index(clean: DataFrame) -> DataFrame:
    """Quarterly price index, 100 for the first quarter, from parcels that were sold more than once.

    Only price changes of the same parcel count, so a changing mix of homes
    does not move the index. Spark sums the changes per pair of quarters; their
    number is bounded by the calendar, and so is the system that is solved.
    """
    changes = parcel_price_change(clean).where("sale_price > 0 and prev_price > 0").select(
        F.date_trunc("quarter", "prev_sale_date").cast("date").alias("earlier"),
        F.date_trunc("quarter", "sale_date").cast("date").alias("later"),
        (F.log("sale_price") - F.log("prev_price")).alias("change"))
    summed = [tuple(row) for row in changes.where("earlier <> later").groupBy("earlier", "later")
              .agg(F.count(F.lit(1)), F.sum("change")).orderBy("earlier", "later").collect()]
    levels = fit_price_levels(summed)
    rows = [(quarter, sum(row[2] for row in summed if quarter in row[:2]),
             None if level is None else 100 * math.exp(level)) for quarter, level in levels.items()]
    return clean.sparkSession.createDataFrame(rows, "quarter date, pairs long, price_index double")


def owner_state_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("owner_split_state", "owner_split_city").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("sale_price").alias("total_price"))


OWNER_STATE_SQL = f"""
SELECT owner_split_state, owner_split_city, COUNT(*) AS sales, SUM(sale_price) AS total_price
FROM ({CLEANED_SQL}) GROUP BY 1, 2
"""


def vacant_share_by_year(clean: DataFrame) -> DataFrame:
    flag = F.col("sold_as_vacant_corrected")
    grouped = clean.groupBy(F.year("sale_date").cast("int").alias("sale_year"), "land_use").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(flag == "Yes", True)).alias("vacant"),
        F.count(F.when(flag.isNull() | ~flag.isin("Yes", "No"), True)).alias("unknown"))
    return grouped.withColumn("vacant_share", F.try_divide(F.col("vacant").cast("double"),
                                                           (F.col("sales") - F.col("unknown")).cast("double")))


VACANT_SHARE_SQL = f"""
WITH g AS (SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, land_use, COUNT(*) AS sales,
                  COUNT(*) FILTER (WHERE sold_as_vacant_corrected = 'Yes') AS vacant,
                  COUNT(*) FILTER (WHERE sold_as_vacant_corrected IS NULL
                                   OR sold_as_vacant_corrected NOT IN ('Yes', 'No')) AS unknown
           FROM ({CLEANED_SQL}) GROUP BY 1, 2)
SELECT *, CAST(vacant AS DOUBLE) / NULLIF(sales - unknown, 0) AS vacant_share FROM g
"""


def land_use_yearly(kept: DataFrame) -> DataFrame:
    return kept.groupBy("land_use", F.year("sale_date").cast("int").alias("sale_year")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("sale_price").alias("total_price"),
        (F.sum("sale_price") / F.count(F.lit(1))).cast("double").alias("avg_price"),
        F.max("sale_price").alias("max_price"))


LAND_USE_YEARLY_SQL = f"""
SELECT land_use, CAST(year(sale_date) AS INTEGER) AS sale_year, COUNT(*) AS sales, SUM(sale_price) AS total_price,
       CAST(SUM(sale_price) AS DOUBLE) / COUNT(*) AS avg_price, MAX(sale_price) AS max_price
FROM ({NUMBERED_SQL}) WHERE row_num = 1 GROUP BY 1, 2
"""


def owner_groups(housing: DataFrame) -> DataFrame:
    """Parcels grouped by chains of shared owner names or owner addresses."""
    parcels = housing.where(F.col("parcel_id").isNotNull())
    nodes = parcels.select(F.col("parcel_id").alias("node")).distinct()
    by_name = parcels.where(F.col("owner_name").isNotNull()).select(
        F.col("parcel_id").alias("node"), F.struct(F.lit("name").alias("kind"), F.col("owner_name").alias("value")).alias("token"))
    by_address = parcels.where(F.col("owner_address").isNotNull()).select(
        F.col("parcel_id").alias("node"), F.struct(F.lit("address").alias("kind"), F.col("owner_address").alias("value")).alias("token"))
    labels = label_components(nodes, by_name.unionByName(by_address))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("parcel_id"), F.col("component").alias("group_id"), "group_size")


def owner_group_sales(housing: DataFrame) -> DataFrame:
    """Sales and their total price per group of parcels that share an owner.

    A sale recorded twice counts once. ``owner_name`` is the smallest name
    among all records of the group's parcels.
    """
    # One row per repeat group is one kept sale, with the smallest owner name of its copies.
    sales = (fill_address(housing).where(F.col("parcel_id").isNotNull())
             .groupBy(*REPEAT_KEY).agg(F.min("owner_name").alias("owner_name")))
    parcels = sales.groupBy("parcel_id").agg(F.min("owner_name").alias("owner_name"), F.count(F.lit(1)).alias("sales"),
                                             F.sum("sale_price").alias("total_price"))
    return (owner_groups(housing).join(parcels, "parcel_id").groupBy("group_id")
            .agg(F.min("owner_name").alias("owner_name"), F.max("group_size").alias("parcels"),
                 F.sum("sales").alias("sales"), F.sum("total_price").alias("total_price")))


def owner_address_parts(housing: DataFrame) -> DataFrame:
    street, city, state = split_from_right("owner_address")
    return housing.select("unique_id", "owner_address", street.alias("owner_street"),
                          city.alias("owner_city"), state.alias("owner_state"))


# --- loading a spreadsheet export ------------------------------------------

def _parse(raw, field: T.StructField):
    col = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return col
    if isinstance(field.dataType, T.DateType):
        return F.try_to_date(col, "yyyy-MM-dd")
    if isinstance(field.dataType, (T.LongType, T.IntegerType)):
        exact = col.try_cast(field.dataType)
        via_decimal = col.try_cast("decimal(38,10)")
        whole = F.when(via_decimal == F.floor(via_decimal), via_decimal.try_cast(field.dataType))
        return F.coalesce(exact, whole)
    return col.try_cast(field.dataType)


def typed_columns(records: DataFrame, schema: T.StructType) -> DataFrame:
    """The text columns of ``records`` parsed into ``schema``'s columns; unparseable values become NULL."""
    missing = [f.name for f in schema.fields if f.name not in records.columns]
    if missing:
        raise ValueError(f"export lacks columns {missing}")
    return records.select(*[_parse(records, f).alias(f.name) for f in schema.fields])


def load_delimited(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read a header-bearing CSV export into ``schema``'s columns and types.

    Header names are trimmed and converted to lower snake case; two headers
    that clean to the same name fail the load. Values are parsed with
    ``try_`` casts, so an unparseable value becomes NULL instead of failing
    the job. Returns (typed rows, one row counting the records, those that do
    not fit the header, and the unparseable values of each column).
    """
    records = read_delimited(spark, path)
    fitting = records.where(F.col(RAW).isNull())
    typed = typed_columns(fitting, schema)
    checked = [f for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    bad = [F.count(F.when(F.col(f.name).isNotNull() & (F.col(f.name) != "") & _parse(records, f).isNull(), True))
           .alias(f.name) for f in checked]
    rejects = records.agg(F.count(F.lit(1)).alias("rows"), F.count(RAW).alias("rejected_records"), *bad)
    return typed, rejects


def load_housing_export(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load a housing export and store it as Parquet (with its reject counts) in one run."""
    typed, rejects = load_delimited(spark, path, HOUSING)
    publish_tables(spark, target, {"typed": typed, "rejects": rejects})
    return read_published(spark, target, "typed", schema=HOUSING)


def load_with_quarantine(spark: SparkSession, path: str, schema: T.StructType, target: str) -> DataFrame:
    """Load an export into a typed table, and the records that do not fit its header into a quarantine table.

    Both appear in one run under ``target``: ``loaded`` with ``schema``'s
    columns, and ``quarantine`` with each record's exact text in
    ``raw_record``. Returns all records with their ``status``, ``loaded`` or
    ``rejected``.
    """
    records = read_delimited(spark, path)
    publish_tables(spark, target, {"loaded": typed_columns(records.where(F.col(RAW).isNull()), schema),
                                   "quarantine": records.where(F.col(RAW).isNotNull()).select(RAW)})
    loaded = read_published(spark, target, "loaded", schema=schema).withColumn("status", F.lit("loaded"))
    rejected = read_published(spark, target, "quarantine").withColumn("status", F.lit("rejected"))
    return loaded.unionByName(rejected, allowMissingColumns=True)


# --- runners over a folder of tables ----------------------------------------

def _housing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "housing")


def run_missing_addresses(spark, folder):
    return missing_addresses(_housing(spark, folder))


def run_fill_candidates(spark, folder):
    return fill_candidates(_housing(spark, folder))


def run_fill_address(spark, folder):
    return fill_address(_housing(spark, folder)).select(
        "unique_id", "parcel_id", "property_address", "sale_date", "sale_price", "legal_reference")


def run_split_property(spark, folder):
    return add_property_split(fill_address(_housing(spark, folder))).select(
        "unique_id", "property_address", "property_split_address", "property_split_city")


def run_split_owner(spark, folder):
    return add_owner_split(_housing(spark, folder)).select(
        "unique_id", "owner_address", "owner_split_address", "owner_split_city", "owner_split_state")


def run_inspect_derived(spark, folder):
    return inspect_derived_columns(_housing(spark, folder))


def run_flag_profile(spark, folder):
    return value_counts(_housing(spark, folder), "sold_as_vacant")


def run_recode_flag(spark, folder):
    return recode_flag(_housing(spark, folder)).select("unique_id", "sold_as_vacant", "sold_as_vacant_corrected")


def run_recode_check(spark, folder):
    return value_counts(recode_flag(_housing(spark, folder)), "sold_as_vacant_corrected")


def run_find_duplicates(spark, folder):
    numbered = repeated_sales(fill_address(_housing(spark, folder)))
    return numbered.where(F.col("row_num") > 1).select(
        "unique_id", "parcel_id", "property_address", "sale_price", "sale_date", "legal_reference",
        F.col("row_num").cast("int").alias("row_num"))


def run_remove_duplicates(spark, folder):
    return kept_sales(fill_address(_housing(spark, folder))).select(
        "unique_id", "parcel_id", "property_address", "sale_price", "sale_date", "legal_reference")


def run_archive_duplicates(spark, folder):
    housing = _housing(spark, folder)
    numbered = repeated_sales(fill_address(housing))
    archive = numbered.where(F.col("row_num") > 1).select(*housing.columns, "row_num")
    base = job_folder(spark, "housing_archive", folder)
    publish_tables(spark, base, {"archive": archive})
    return read_published(spark, base, "archive")


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    base = job_folder(spark, "housing_cleaning", folder)
    publish_cleaning(spark, _housing(spark, folder), base)
    return read_published(spark, base, "clean")


def run_cleaning(spark, folder):
    return _cleaned(spark, folder)


def run_city_sales_summary(spark, folder):
    return city_sales_summary(clean_sales(_housing(spark, folder)))


def run_price_quantiles_by_city(spark, folder):
    return price_quantiles_by_city(clean_sales(_housing(spark, folder)))


def run_parcel_price_change(spark, folder):
    return parcel_price_change(clean_sales(_housing(spark, folder)))


def run_repeat_sale_index(spark, folder):
    return repeat_sale_index(clean_sales(_housing(spark, folder)))


def run_owner_state_counts(spark, folder):
    return owner_state_counts(clean_sales(_housing(spark, folder)))


def run_vacant_share_by_year(spark, folder):
    return vacant_share_by_year(clean_sales(_housing(spark, folder)))


def run_land_use_yearly(spark, folder):
    return land_use_yearly(kept_sales(fill_address(_housing(spark, folder))))


def run_owner_groups(spark, folder):
    return owner_groups(_housing(spark, folder))


def run_owner_address_parts(spark, folder):
    return owner_address_parts(_housing(spark, folder))


def run_cleaning_log(spark, folder):
    base = job_folder(spark, "housing_cleaning_log", folder)
    publish_tables(spark, base, {"log": cleaning_log(_housing(spark, folder))})
    return read_published(spark, base, "log")


def run_owner_group_sales(spark, folder):
    return owner_group_sales(_housing(spark, folder))


ASSESSED_COLUMNS = ["owner_name", "owner_address", "land_value", "building_value", "total_value"]


def assessment_update(spark: SparkSession, housing: DataFrame, roll: DataFrame, target: str) -> DataFrame:
    """Apply the assessor's roll, one entry per parcel, to every sale of the listed parcels.

    The table stored under ``target`` is updated, or ``housing`` if there is
    none yet. Rejects a roll that repeats a parcel before anything is written;
    otherwise writes the next version, in which only buckets of parcels that
    the roll lists are new.
    """
    table = BucketedTable(spark, target, housing.schema, ["parcel_id"])
    assert_unique_key(roll, "parcel_id")
    if not table.versions():
        table.append(housing)
    table.update_from(roll, "parcel_id", ASSESSED_COLUMNS)
    return table.read()


def sales_table(spark: SparkSession, housing: DataFrame, target: str) -> BucketedTable:
    """The stored sales table under ``target``, with the number of the batch that last wrote each record.

    It starts as ``housing``.
    """
    schema = T.StructType([*housing.schema.fields, T.StructField("last_batch", T.IntegerType())])
    table = BucketedTable(spark, target, schema, ["unique_id"])
    table.append(housing.withColumn("last_batch", F.lit(None).cast("int")), load="start")
    return table


def apply_sales_batch(table: BucketedTable, number: int, corrections: DataFrame | None = None,
                      deletions: DataFrame | None = None, records: DataFrame | None = None, keep: int = 2) -> None:
    """Apply an arriving batch to the stored sales table, once, and keep the newest ``keep`` versions.

    ``corrections`` has ``unique_id`` and the columns to replace, ``deletions``
    has ``unique_id``, and ``records`` are new rows. They are applied in this
    order, each as a version of its own; a batch that was interrupted goes on
    where it stopped, and one that was applied before changes nothing.
    """
    batch = F.lit(number).alias("last_batch")
    if corrections is not None:
        columns = [c for c in corrections.columns if c != "unique_id"]
        table.update_from(corrections.select("*", batch), "unique_id", [*columns, "last_batch"], f"{number}-corrections")
    if deletions is not None:
        table.delete_keys(deletions, "unique_id", f"{number}-deletions")
    if records is not None:
        table.append(records.select("*", batch), f"{number}-records")
    table.expire(keep)


def address_upsert(spark: SparkSession, housing: DataFrame, batch: DataFrame, target: str) -> DataFrame:
    """Merge a keyed batch of (unique_id, property_address) into the sales table.

    The batch is merged into the newest version stored under ``target``, or
    into ``housing`` if there is none yet. Rejects a batch that repeats an id,
    writes the merged table and the list of changes as a new committed version
    and returns the latter: (unique_id, property_address, change).
    """
    current = housing if latest_run(spark, target) is None else read_published(spark, target, "sales")
    merged = merge_by_key(current, batch.select("unique_id", "property_address"), "unique_id",
                          ["property_address"])
    publish_tables(spark, target, {"sales": merged.drop("change"),
                                   "changes": merged.select("unique_id", "property_address", "change")})
    return read_published(spark, target, "changes")
