"""Hand-made sales for the cleaning rules: fill, splits, recode, repeats,
and the invariants the cleaning must keep."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casebook.plans import housing
from casebook.sources.tables import HOUSING

D = dt.date

ROWS = [
    (1, "P1", "1 MAIN ST, RIVERTON", "1 MAIN ST, RIVERTON, TN", "L1", "Y"),
    (2, "P1", None, None, "L1", "N"),
    (3, "P2", None, None, "L2", "Yes"),
    (4, "P2", None, None, "L2", "No"),
    (5, None, "LOT 9", "PO BOX 7, HILLDALE", "L3", None),
    (6, None, None, None, "L4", "y"),
    (7, "P3", "9 OAK RD, UNIT 2, LAKESIDE", None, "L5", "N"),
    (8, "P3", "8 OAK RD, LAKESIDE", None, "L6", "No"),
    (9, "P3", None, None, "L7", "Y"),
]


@pytest.fixture(scope="module")
def sales(spark):
    full = [(uid, parcel, "SINGLE FAMILY", addr, D(2020, 1, 1), 100, legal, flag, None, owner, None, "URBAN",
             None, None, None, None, None, None, None) for uid, parcel, addr, owner, legal, flag in ROWS]
    return spark.createDataFrame(full, HOUSING)


def test_fill(sales):
    got = {r["unique_id"]: r["property_address"] for r in housing.fill_address(sales).collect()}
    assert got[2] == "1 MAIN ST, RIVERTON" and got[9] == "8 OAK RD, LAKESIDE"
    assert got[3] is None and got[4] is None and got[6] is None
    assert len(got) == 9


def test_fill_is_idempotent(sales):
    once = housing.fill_address(sales)
    twice = housing.fill_address(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_fill_candidates(sales):
    pairs = sorted((r["unique_id"], r["donor_unique_id"]) for r in housing.fill_candidates(sales).collect())
    assert pairs == [(2, 1), (3, 4), (4, 3), (9, 7), (9, 8)]


def test_property_split(sales):
    got = {r["unique_id"]: (r["property_split_address"], r["property_split_city"])
           for r in housing.add_property_split(sales).collect()}
    assert got[1] == ("1 MAIN ST", "RIVERTON")
    assert got[5] == ("", "OT 9")
    assert got[7] == ("9 OAK RD", "UNIT 2, LAKESIDE")
    assert got[2] == (None, None)


def test_owner_split(sales):
    got = {r["unique_id"]: (r["owner_split_address"], r["owner_split_city"], r["owner_split_state"])
           for r in housing.add_owner_split(sales).collect()}
    assert got[1] == ("1 MAIN ST", " RIVERTON", "TN")
    assert got[5] == ("PO BOX 7", "", "HILLDALE")


def test_owner_parts_from_right(spark):
    df = spark.createDataFrame([(1, "A, B , C, D"), (2, "PO BOX 7"), (3, None), (4, ""), (5, "X,,Y")],
                               "unique_id bigint, owner_address string")
    got = {r["unique_id"]: (r["owner_street"], r["owner_city"], r["owner_state"])
           for r in housing.owner_address_parts(df).collect()}
    assert got == {1: ("A, B", "C", "D"), 2: (None, None, "PO BOX 7"), 3: (None, None, None),
                   4: (None, None, ""), 5: ("X", "", "Y")}


def test_recode_counts(sales):
    counts = {r["sold_as_vacant_corrected"]: r["n"]
              for r in housing.value_counts(housing.recode_flag(sales), "sold_as_vacant_corrected").collect()}
    assert counts == {"Yes": 3, "No": 4, "y": 1, None: 0}


def test_repeats_after_fill(sales):
    numbered = housing.number_repeats(housing.fill_address(sales))
    dupes = sorted((r["unique_id"], r["row_num"]) for r in numbered.where(F.col("row_num") > 1).collect())
    assert dupes == [(2, 2), (4, 2)]
    kept = sorted(r["unique_id"] for r in housing.kept_sales(housing.fill_address(sales)).collect())
    assert kept == [1, 3, 5, 6, 7, 8, 9]


def test_cleaning_outputs_partition_the_input(sales):
    clean, archive = housing.cleaning_outputs(sales)
    kept = {r["unique_id"] for r in clean.collect()}
    archived = {r["unique_id"] for r in archive.collect()}
    assert kept | archived == set(range(1, 10)) and not kept & archived
    assert clean.columns == housing.CLEAN_COLUMNS
    assert "owner_address" in archive.columns and "row_num" in archive.columns


def test_delimited_headers_and_collisions(spark, scratch):
    from casebook.functions.text import camel_to_snake

    assert camel_to_snake("UniqueID ") == "unique_id"
    assert camel_to_snake(" SalePrice") == "sale_price"
    assert camel_to_snake("LegalReference") == "legal_reference"
    path = f"{scratch}/clash.csv"
    with open(path, "w") as fh:
        fh.write("UniqueID,Unique ID\n1,2\n")
    with pytest.raises(housing.HeaderCollisionError):
        housing.load_delimited(spark, path, HOUSING)


def test_delimited_rejects_bad_values(spark, scratch):
    from pyspark.sql import types as T

    path = f"{scratch}/export.csv"
    with open(path, "w") as fh:
        fh.write('UniqueID ,SalePrice,SaleDate,Acreage,OwnerName\n1,12.0,2015-01-02,0.5,"DOE, J"\n'
                 '2,abc,2015-02-30,,\n3,,,x1,""\n')
    schema = T.StructType([T.StructField("unique_id", T.LongType()), T.StructField("sale_price", T.LongType()),
                           T.StructField("sale_date", T.DateType()), T.StructField("acreage", T.DoubleType()),
                           T.StructField("owner_name", T.StringType())])
    typed, rejects = housing.load_delimited(spark, path, schema)
    rows = sorted(map(tuple, typed.collect()))
    assert rows[0] == (1, 12, D(2015, 1, 2), 0.5, "DOE, J")
    assert rows[1][1:4] == (None, None, None)
    r = rejects.collect()[0]
    assert (r["rows"], r["sale_price"], r["sale_date"], r["acreage"]) == (3, 1, 1, 1)
