"""Shared tables that the text operators read and write.

Intermediate tables go under the session's shared checkpoint folder, one new
folder for each run, so that executors can be lost at any time and a later
stage still finds its input.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.session import ensure_checkpoint_dir
from casebook.sources.storage import delete_path

# Folders written inside each open intermediate_tables block, innermost last.
_written: list[list[str]] = []


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A name for a new folder in shared storage, never used before."""
    return f"{ensure_checkpoint_dir(spark)}/casebook-llm/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and return the stored table.

    Cuts the lineage, fixes row placement for steps that depend on it, and
    gives the planner the table's real size for its broadcast decisions.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    if _written:
        _written[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Remove every table that :func:`stored` writes inside the block when the block ends.

    What is needed afterwards must be written by the block itself. Tables
    written elsewhere, or by other runs, are left alone.
    """
    _written.append([])
    try:
        yield
    finally:
        for path in _written.pop():
            delete_path(spark, path)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents kept for measuring a classifier, never for fitting it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_documents: int) -> DataFrame:
    """At most ``max_documents`` labelled texts for fitting: columns ``doc_id``, ``text``, ``label``.

    Held-out documents are left out. The choice depends only on a hash of
    ``doc_id``, so it is the same in every run. A document labelled more than
    once takes its largest label; NULL labels are ignored.
    """
    marked = (labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    # One row per document id; at most max_documents small rows are sent to every executor.
    # Of rows with the same id one text counts, so the bound holds however often an id is repeated.
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(marked), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text")))
