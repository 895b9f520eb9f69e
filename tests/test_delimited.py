"""Exports whose text is broken into lines in every possible way, read back exactly."""

import csv
import io
import random

import pytest

from casebook.plans import housing
from casebook.sources.delimited import UnclosedQuoteError, read_delimited
from pyspark.sql import types as T


def write(path, text):
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write(text)
    return path


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_any_text_survives_in_files_of_many_splits(spark, scratch, line_end):
    chance = random.Random(8)
    texts = ["", " ", '"', '""', "\\", '\\"', "a\nb", "\n\n\n", ",", 'x,"y"\nz', "ü\t日本", "-" * 500]
    rows = [[str(i), *(chance.choice(texts) + chance.choice(texts) for _ in range(2))] for i in range(3000)]
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator=line_end).writerows([["Row ID", "First", "SecondText"], *rows])
    path = write(f"{scratch}/export.csv", out.getvalue())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # many splits, most starting inside a record
    try:
        found = read_delimited(spark, path)
        assert found.columns == ["row_id", "first", "second_text", "raw_record"]
        got = sorted(found.collect(), key=lambda r: int(r[0]))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [list(r)[:3] for r in got] == rows and {r[3] for r in got} == {None}


def test_records_that_do_not_fit_are_kept_whole(spark, scratch):
    path = write(f"{scratch}/export.csv", '\ufeffId,Name,Price\n1,"a ""b""\nc",5\n2,"short\nrecord"\n\n3,,\n4,"",x,9\n5,\\,7')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("price", T.LongType())])
    got = set(map(tuple, housing.load_with_quarantine(spark, path, schema, f"{scratch}/loaded")
                  .select("id", "name", "price", "status", "raw_record").collect()))
    assert got == {(1, 'a "b"\nc', 5, "loaded", None), (3, None, None, "loaded", None), (5, "\\", 7, "loaded", None),
                   (None, None, None, "rejected", '2,"short\nrecord"'), (None, None, None, "rejected", '4,"",x,9')}
    typed, counts = housing.load_delimited(spark, path, schema)
    assert typed.count() == 3 and counts.first()[:2] == (5, 2)


def test_a_file_that_ends_inside_a_field_fails(spark, scratch):
    with pytest.raises(UnclosedQuoteError):
        read_delimited(spark, write(f"{scratch}/export.csv", 'Id,Name\n1,"open\n2,b\n'))
