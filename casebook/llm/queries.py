"""The text operators applied to the corpus tables of a folder.

Each function takes ``(spark, folder)``, where ``folder`` holds ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet, and applies
one operator to its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from casebook.llm import (decontaminate, divergence, filter_audit, html_text, licences, packing, quality, simhash,
                          token_counts, topk, toxicity, url_filter, warc)
from casebook.llm.storage import read_corpus


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with its toxic passages."""
    return toxicity.toxicity_scores(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_corpus(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs of all documents that declare a licence."""
    return licences.find_licences(read_corpus(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return decontaminate.find_leaks(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.quality_scores(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(read_corpus(spark, folder, "pages"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL."""
    return url_filter.judge_urls(read_corpus(spark, folder, "pages"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with the tokenizer in ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_corpus(spark, folder, "documents"), tokenizer)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every query vector."""
    return topk.top_matches(read_corpus(spark, folder, "embeddings"))


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, and the records read back."""
    return warc.archive_round_trip(spark, read_corpus(spark, folder, "pages"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five common document filters remove in every order, for each source."""
    return filter_audit.audit_filters(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the terms each source overuses."""
    return divergence.compare_sources(read_corpus(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, with the vocabulary in ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read_corpus(spark, folder, "documents"), model)
