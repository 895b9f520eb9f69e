"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with all their columns; the last returns packed sequences. Between stages the
result is stored as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from casebook.llm import quality, toxicity
from casebook.llm.decontaminate import remove_leaks
from casebook.llm.packing import pack_documents
from casebook.llm.simhash import keep_first_of_each
from casebook.llm.storage import intermediate_tables, new_folder, read_corpus
from casebook.sources.storage import delete_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_corpus(spark, folder, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with toxic passages."""
    return toxicity.drop_toxic(docs, read_corpus(spark, folder, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id, or one without an id where none has any."""
    return keep_first_of_each(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return remove_leaks(docs, read_corpus(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``.

    Only the last stage's result stays in shared storage: a stage's input and
    the tables it stored on its way are removed once its result is written.
    """
    docs, previous = read_corpus(spark, folder, "documents"), None
    for name, stage in STAGES:
        path = new_folder(spark, f"stage-{name.replace(' ', '-')}")
        with intermediate_tables(spark):
            result = stage(spark, docs, folder)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
        if previous:
            delete_path(spark, previous)
        previous = path
    return docs
