"""How far the sources of each language differ in their words.

Texts that occur more than once are collapsed first, with the number of times
each source holds them, so that each is cut into words once. Sources are then
compared on the words they have; words that neither has are added in one step.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.storage import stored

# Letters and all bytes of non-ASCII characters stay; capitals A to Z become small; the rest separates words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def count_terms(batches: Iterator[pa.RecordBatch], held_terms: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Sum documents and occurrences of every term over a task's texts, weighted by how often each source has the text.

    One row for each language and term, with its documents, occurrences and a
    list of the sources that have it, each with the occurrences there. The sums are passed
    on whenever ``held_terms`` of them are held.
    """
    documents: dict[str, Counter] = defaultdict(Counter)
    occurrences: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))

    def sums() -> Iterator[pa.RecordBatch]:
        for lang, terms in documents.items():
            place = dict(zip(terms, range(len(terms))))
            sources, counts = list(occurrences[lang]), list(occurrences[lang].values())
            term = np.concatenate([np.fromiter(map(place.__getitem__, c), np.int64, len(c)) for c in counts])
            by_term = np.argsort(term, kind="stable")
            source = np.repeat(np.arange(len(sources), dtype=np.int32), list(map(len, counts)))[by_term]
            n = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in counts])[by_term]
            starts = np.append(0, np.cumsum(np.bincount(term, minlength=len(terms)))).astype(np.int32)
            held = pa.StructArray.from_arrays([pa.array(sources, pa.string()).take(pa.array(source)), pa.array(n)],
                                              ["source", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array(list(terms), pa.binary()),
                 pa.array(terms.values(), pa.int64()), pa.array(np.add.reduceat(n, starts[:-1])),
                 pa.ListArray.from_arrays(pa.array(starts), held)], ["lang", "term", "documents", "n", "held"])
        documents.clear()
        occurrences.clear()

    for batch in batches:
        for lang, text, held in zip(*(batch[c].to_pylist() for c in ("lang", "text", "held"))):
            terms = Counter(text.translate(LETTERS).split())
            if not terms:
                continue
            documents[lang].update(dict.fromkeys(terms, sum(copies["n"] for copies in held)))
            for copies in held:
                times = copies["n"]
                occurrences[lang][copies["source"]].update(
                    terms if times == 1 else {term: n * times for term, n in terms.items()})
            if sum(len(c) for by_source in occurrences.values() for c in by_source.values()) > held_terms:
                yield from sums()
    yield from sums()


def share(count: Column | str, total: Column | str, terms: Column | str, smoothing: int, scale: int) -> Column:
    """Smoothed share of a term in parts of ``scale``, in whole numbers of any size."""
    count, total, terms = (F.col(c) if isinstance(c, str) else c for c in (count, total, terms))
    return F.call_function("div", (count.cast("decimal(20)") + smoothing) * F.lit(scale).cast("decimal(12)"),
                           total.cast("decimal(20)") + smoothing * terms.cast("decimal(12)")).cast("long") + 1


def compare_sources(documents: DataFrame, min_documents: int = 30, smoothing: int = 5, scale: int = 1_000_000_000,
                    top_terms: int = 50) -> DataFrame:
    """Compare every source with the others of its language, and list the terms it overuses.

    ``documents`` has ``text``, ``lang`` and ``source``; NULLs are empty
    strings. Terms that fewer than ``min_documents`` documents of the language
    have are left out. Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``: in part ``pair`` the item is another source and the
    value the summed difference of all shares; in part ``term`` it is one of
    the ``top_terms`` terms whose share exceeds the language's most. Repeated
    rows count each. Without documents there are no rows, and sources without
    terms in common use differ by 0.
    """
    columns = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    texts = documents.select(*columns).withColumn("digest", F.unhex(F.sha2("text", 256)))
    # Two digests of small rows, and each different text crosses the network once for each task that holds it.
    copies = (texts.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("held")))
    distinct = texts.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    collapsed = distinct.join(copies, ["lang", "digest"]).select("lang", F.col("text").cast("binary").alias("text"), "held")
    counted = stored(collapsed.mapInArrow(count_terms, "lang string, term binary, documents long, n long, "
                                                       "held array<struct<source: string, n: long>>"), "term-counts")
    common = (counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"))
              .where(F.col("documents") >= min_documents).drop("documents"))
    # Rare terms, which are most of them, are gone before their sources are looked at.
    kept = stored(counted.drop("n").join(common, ["lang", "term"]).select("lang", "term", "lang_n", F.inline("held"))
                  .groupBy("lang", "source", F.col("term").cast("string").alias("term"), "lang_n")
                  .agg(F.sum("n").alias("n")), "kept-terms")

    def smoothed(count: Column | str, total: str) -> Column:
        return share(count, total, "terms", smoothing, scale)

    langs = kept.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("present"))
    groups = stored(documents.select(*columns[:2]).distinct().join(langs, "lang", "left")
                    .join(totals, ["lang", "source"], "left").na.fill(0)
                    .withColumn("absent", F.when(F.col("terms") > 0, smoothed(F.lit(0), "total"))), "groups")
    shares = stored(kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "absent", smoothed("n", "total").alias("p"),
        smoothed("lang_n", "lang_total").alias("q")), "shares")

    overused = (shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                             (F.col("p") - F.col("q")).alias("value")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    overused = overused.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)

    # Terms that one source has, against a source without them: many terms have equal shares, so these are counted first.
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    against_absent = (shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("n")).join(others, "lang")
                      .where("source <> item").groupBy("lang", "source", "item")
                      .agg(F.sum(F.expr("n * abs(p - other_absent)")).alias("value")))
    # Terms that both have: their true difference replaces the two counted above.
    right = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("other_p"),
                          F.col("absent").alias("other_absent"))
    both = (shares.drop("q").join(right, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item")
            .agg(F.sum(F.expr("abs(p - other_p) - abs(p - other_absent) - abs(absent - other_p)"
                              " + abs(absent - other_absent)")).alias("value")))
    # Terms that neither has.
    neither = (groups.join(groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"),
                                         F.col("present").alias("other_present")), "lang").where("source <> item")
               .select("lang", "source", "item", F.coalesce(F.expr(
                   "(terms - present - other_present) * abs(absent - other_absent)"), F.lit(0)).alias("value")))
    turned = [F.col("lang"), F.col("item").alias("source"), F.col("source").alias("item"), F.col("value")]
    pairs = (neither.unionByName(against_absent).unionByName(against_absent.select(*turned))
             .unionByName(both).unionByName(both.select(*turned))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).withColumn("part", F.lit("pair")))
    return pairs.select(*overused.columns).unionByName(overused)
