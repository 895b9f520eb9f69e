"""Reading spreadsheet exports record by record, however their text is broken into lines.

In a delimited file a quoted field may hold line breaks, so a line is not
always a record. A record ends at the first line break with an even number of
quotes before it. The reader counts quotes per line in every part of a file at
once, adds up the counts of the parts before it, and then knows for each line
whether it continues a record. Large files are therefore split over many tasks,
and only lines that belong to longer records are brought together.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.text import camel_to_snake

#: Doubled quotes inside quoted text, backslashes as they are; an unquoted empty field is NULL, a quoted one is not.
FIELD_OPTIONS = {"quote": '"', "escape": '"', "emptyValue": "", "nullValue": "\u0000", "mode": "PERMISSIVE",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}
RAW = "raw_record"


class HeaderCollisionError(ValueError):
    """Two header names clean to the same column name."""


class UnclosedQuoteError(ValueError):
    """A file ends inside a quoted field, so its records cannot be told apart."""


def clean_header(header: str) -> list[str]:
    """Column names in lower snake case; two names that clean to the same one are an error."""
    seen: dict[str, str] = {}
    for original in next(csv.reader([header])):
        name = camel_to_snake(original)
        if name in seen:
            raise HeaderCollisionError(f"headers {seen[name]!r} and {original!r} both clean to {name!r}")
        seen[name] = original
    return list(seen)


def split_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files at ``path`` as column ``raw_record``, with their exact text but the final line feed."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value", (quotes % 2).alias("odd"))
    of_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("odd_lines"))
    unclosed = blocks.groupBy("file").agg(F.sum("odd_lines").alias("n")).where("n % 2 = 1").select("file").first()
    if unclosed:
        raise UnclosedQuoteError(f"{unclosed[0]} ends inside a quoted field")
    offsets = blocks.select("file", "block", F.coalesce(F.sum("odd_lines").over(of_file), F.lit(0)).alias("offset"))
    # A block is one read split, so its window is bounded by the split size.
    in_block = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    placed = (lines.withColumn("before", F.coalesce(F.sum("odd").over(in_block), F.lit(0)))
              .join(offsets, ["file", "block"]).withColumn("before", F.col("before") + F.col("offset"))
              .withColumn("inside", F.col("before") % 2))
    broken = (F.col("inside") == 1) | (F.col("odd") == 1)
    whole = placed.where(~broken).select(F.col("value").alias(RAW))
    parts = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    joined = (placed.where(broken).groupBy("file", (F.col("before") - F.col("inside")).alias("record"))
              .agg(F.array_join(parts["value"], "\n").alias(RAW)))
    return whole.unionByName(joined.select(RAW))


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """The records of a comma-delimited export: one text column for each header name, and ``raw_record``.

    Every file starts with the same one-line header. ``raw_record`` is NULL for
    records with a field for each name; for any other it holds the record's
    exact text, and the named columns are NULL. Blank lines are no records.
    The result is checkpointed, so that the export is read once.
    """
    header = spark.read.option("lineSep", "\n").text(path).first()[0]
    line_end = "\r" if header.endswith("\r") else ""
    names = clean_header(header.removeprefix("\ufeff").removesuffix(line_end))
    if RAW in names:
        raise HeaderCollisionError(f"the export has a column named {RAW}")
    records = split_records(spark, path).where(F.col(RAW) != header)
    if line_end:
        records = records.select(F.regexp_replace(RAW, "\r$", "").alias(RAW))
    schema = ", ".join(f"`{name}` string" for name in [*names, "unfit_"])
    fields = F.from_csv(RAW, schema, FIELD_OPTIONS | {"columnNameOfCorruptRecord": "unfit_"})
    parsed = records.where(F.col(RAW) != "").withColumn("fields", fields)
    fits = F.col("fields.unfit_").isNull()
    return parsed.select(*[F.when(fits, F.col("fields")[name]).alias(name) for name in names],
                         F.when(~fits, F.col(RAW)).alias(RAW)).checkpoint()
