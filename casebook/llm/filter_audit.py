"""How document filters interact: what each would remove in every order they could run in.

Which filters a document fails is a mask of a few bits. Each mask maps to one
wide integer with a 64-bit field for every step of every filter order, 1 where
a document with that mask is removed there. Summing these integers over
documents counts all steps of all orders at once.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_BITS = 64
WORD_BREAK = r"[\x20\x09-\x0D]+"
STEP_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
               "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column, min_words: int = 200) -> dict[str, Column]:
    """Failure conditions on a text alone: short, repetitive, many capitals, markup characters."""
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    count, distinct = (F.size(w).cast("long") for w in (words, F.array_distinct(words)))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    return {
        "A": count < min_words,
        "B": 100 * distinct < 50 * count,
        "C": 100 * capitals > 2 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def removal_counters(filters: str) -> list[int]:
    """For each mask, the integer whose field ``order * steps + step`` is 1 where that order removes the document."""
    orders = list(permutations(filters))
    counters = []
    for mask in range(2 ** len(filters)):
        failed = {f for bit, f in enumerate(filters) if mask >> bit & 1}
        steps = (number * len(filters) + next(i for i, f in enumerate(order) if f in failed)
                 for number, order in enumerate(orders) if failed)
        counters.append(sum(1 << (FIELD_BITS * step) for step in steps))
    return counters


def unpack(total: int, fields: int) -> list[int]:
    """The fields of a sum of counters, lowest first."""
    packed = total.to_bytes(fields * FIELD_BITS // 8, "little")
    return [int.from_bytes(packed[at:at + FIELD_BITS // 8], "little") for at in range(0, len(packed), FIELD_BITS // 8)]


def order_report(part: str, filters: str, masks: Iterable[tuple[int, int, int, int]]) -> pd.DataFrame:
    """One row per filter order and step, from ``(mask, documents, good, toxic)`` counts of one part.

    A filter that comes first removes all that fail it, and one that comes
    last removes only what no other would, so both counts are read off the
    removals too.
    """
    counters, orders = removal_counters(filters), list(permutations(filters))
    masks, steps = list(masks), len(filters)
    removed, good, toxic = (unpack(sum(counters[row[0]] * row[i] for row in masks), len(orders) * steps)
                            for i in (1, 2, 3))
    documents = sum(row[1] for row in masks)
    fails, alone, shared = {}, {}, dict.fromkeys(filters, 0)
    for number, order in enumerate(orders):
        at = number * steps
        fails[order[0]], alone[order[-1]] = removed[at], removed[at + steps - 1]
        for step, name in enumerate(order):
            shared[name] += removed[at + step]
    rows = []
    for number, order in enumerate(orders):
        kept = documents
        for step, name in enumerate(order):
            at = number * steps + step
            kept -= removed[at]
            rows.append((part, "".join(order), step + 1, kept, removed[at], fails[name] - removed[at], alone[name],
                         good[at], toxic[at], shared[name]))
    return pd.DataFrame(rows, columns=[column.split()[0] for column in STEP_SCHEMA.split(", ")])


def audit_filters(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  part_column: str = "source", min_words: int = 200) -> DataFrame:
    """Apply filters A to E in all 120 orders and report every step, for each part of the documents.

    Filters A to D are those of :func:`text_failures`; E removes a text that a
    document with a smaller id has too. ``labels`` has ``doc_id``, ``quality``
    and ``toxic``; a document labelled more than once takes its largest. A NULL
    text is empty, a NULL part the empty string; a document without an id has
    no smaller id, and repeated rows count each. No documents, no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    bits = [F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(text_failures(text, min_words).values())]
    # Whole texts are read once; what is shuffled after that is a few dozen bytes for each document.
    judged = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(part_column), F.lit("")).alias("part"),
                              F.unhex(F.sha2(text, 256)).alias("digest"), sum(bits[1:], bits[0]).alias("mask"))
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    # Joined on both columns, so copies of one text are spread by their ids.
    repeated = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    masks = (judged.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
             .withColumn("mask", F.col("mask") + F.when(repeated, 16).otherwise(0))
             .groupBy("part", "mask").agg(F.count(F.lit(1)).alias("documents"), F.count_if(F.col("quality") == 1).alias("good"),
                                          F.count_if(F.col("toxic") == 1).alias("toxic")))

    def report(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        columns = (group[c].tolist() for c in ("mask", "documents", "good", "toxic"))
        return order_report(key[0], "ABCDE", zip(*columns))

    return masks.groupBy("part").applyInPandas(report, STEP_SCHEMA)  # at most 32 rows for each part
