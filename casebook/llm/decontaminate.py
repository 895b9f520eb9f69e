"""Benchmark decontamination with BM25 over an index of test items.

Test items are cut into entries of bounded length and indexed. Every passage
of every document is a query. An entry's BM25 score is given as a share of the
score it gets from its own text, so one threshold serves all entries. Entries
are grouped in blocks with the highest score of each term in the block
(block-max): a passage is only matched against blocks whose highest scores
could reach the threshold, and WAND skips the entries within them that cannot.
What remains is verified: both the question and the answer of the item must
occur in the text around the passage.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.storage import stored

WORD = re.compile(r"\w+")
PASSAGE = 64
BLOCK_ENTRIES = 8
TEXTS_AT_ONCE = 200


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Split an item at its last line or sentence, or where that leaves nothing, before its last quarter."""
    parts = [p for p in re.split(r"\n|(?<=[.?!])\s+", text) if words_of(p)]
    words, last = words_of(text), words_of(parts[-1]) if parts else []
    if len(last) >= 3 and len(words) - len(last) >= 3:
        return words[:-len(last)], last
    cut = len(words) - max(len(words) // 4, 1)
    return (words[:cut], words[cut:]) if cut else (words, words)


def shingles(words: list[str], size: int = 3) -> set[tuple[str, ...]]:
    size = min(size, len(words))
    return set(zip(*(words[i:] for i in range(size))))


class ItemIndex:
    """Inverted index of test items with block-max scores.

    ``statistics`` are the number of entries, their mean length and the entries
    that hold each word, where the items are only part of a larger index.
    """

    def __init__(self, items: list[tuple[int, str]], threshold: float,
                 statistics: tuple[int, float, dict[str, int]] | None = None, k1: float = 1.2, b: float = 0.75):
        self.threshold, self.ids, self.sides, self.lengths = threshold, [], [], []
        entries: list[tuple[int, list[str]]] = []
        for item_id, text in sorted(items, key=lambda x: (len(x[1]), x[0], x[1])):
            words = words_of(text)
            if words:
                entries += [(len(self.ids), words[i:i + PASSAGE]) for i in range(0, len(words), PASSAGE)]
                self.ids.append(item_id)
                self.sides.append(tuple(map(shingles, question_and_answer(text))))
                self.lengths.append(len(words))
        self.items = [item for item, _ in entries]
        total, mean, holding = statistics or (
            len(entries), sum(len(words) for _, words in entries) / max(len(entries), 1),
            Counter(w for _, words in entries for w in set(words)))
        self.terms = {word: i for i, word in enumerate(holding)}
        self.postings: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        for entry, (_, words) in enumerate(entries):
            scores = {w: math.log(1 + (total - holding[w] + 0.5) / (holding[w] + 0.5)) * n * (k1 + 1)
                      / (n + k1 * (1 - b + b * len(words) / mean)) for w, n in Counter(words).items()}
            own = sum(scores.values())
            for word, score in scores.items():
                self.postings[self.terms[word]].append((entry, score / own))
        self._bound_blocks(len(entries))

    def _bound_blocks(self, entries: int) -> None:
        """Each term's highest score in each block; the most frequent terms share one bound for each block."""
        self.blocks = -(-entries // BLOCK_ENTRIES)
        best: list[dict[int, float]] = []
        for postings in self.postings:
            highest: dict[int, float] = defaultdict(float)
            for entry, score in postings:
                highest[entry // BLOCK_ENTRIES] = max(highest[entry // BLOCK_ENTRIES], score)
            best.append(highest)
        # Terms found in many blocks tell little. While their scores together stay low, they are only bounded.
        self.common_bound = np.zeros(self.blocks)
        common = np.zeros(len(best), dtype=bool)
        for term in sorted(range(len(best)), key=lambda t: -len(best[t])):
            raised = self.common_bound.copy()
            for block, score in best[term].items():
                raised[block] += score
            if len(best[term]) < 3 or raised.max() > self.threshold / 2:
                break
            self.common_bound, common[term] = raised, True
        kept = [sorted(h.items()) if not c else [] for h, c in zip(best, common)]
        self.starts = np.concatenate([[0], np.cumsum([len(h) for h in kept])]).astype(np.int64)
        flat = [pair for h in kept for pair in h]
        self.block_of = np.array([block for block, _ in flat], dtype=np.int64)
        self.block_max = np.array([score for _, score in flat])

    def promising(self, terms: np.ndarray, passages: np.ndarray) -> list[tuple[int, int]]:
        """(passage, block) pairs whose block-max scores can reach the threshold."""
        pairs = np.unique(passages * len(self.postings) + terms)
        passages, terms = np.divmod(pairs, len(self.postings))
        sizes = self.starts[terms + 1] - self.starts[terms]
        before = np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.repeat(self.starts[terms], sizes) + np.arange(sizes.sum()) - before
        keys = np.repeat(passages, sizes) * self.blocks + self.block_of[at]
        found, position = np.unique(keys, return_inverse=True)
        bounds = np.bincount(position, weights=self.block_max[at], minlength=len(found))
        chosen = found[bounds + self.common_bound[found % self.blocks] >= self.threshold]
        return [divmod(int(key), self.blocks) for key in chosen]

    def search(self, terms: set[int], block: int) -> list[tuple[int, float]]:
        """WAND within a block: every entry whose score reaches the threshold."""
        first, end = block * BLOCK_ENTRIES, (block + 1) * BLOCK_ENTRIES
        lists = []
        for term in terms:
            postings = self.postings[term]
            low, high = bisect_left(postings, (first, 0.0)), bisect_left(postings, (end, 0.0))
            if low < high:
                part = postings[low:high]
                lists.append([0, part, max(score for _, score in part)])
        found = []
        while lists:
            lists.sort(key=lambda cursor: cursor[1][cursor[0]][0])
            bound, pivot = 0.0, None
            for cursor in lists:
                bound += cursor[2]
                if bound >= self.threshold:
                    pivot = cursor[1][cursor[0]][0]
                    break
            if pivot is None:
                break
            score = 0.0
            for cursor in lists:
                while cursor[0] < len(cursor[1]) and cursor[1][cursor[0]][0] < pivot:
                    cursor[0] += 1
                if cursor[0] < len(cursor[1]) and cursor[1][cursor[0]][0] == pivot:
                    score += cursor[1][cursor[0]][1]
                    cursor[0] += 1
            lists = [cursor for cursor in lists if cursor[0] < len(cursor[1])]
            if score >= self.threshold:
                found.append((pivot, score))
        return found

    def matches(self, texts: list[str], min_overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap) of all verified matches, the best passage of each."""
        get = self.terms.get
        found_words = [words_of(text) for text in texts]
        # Passages of two steps overlap by one step, so any run of words as long as a step lies in one of them.
        steps = np.array([len(words) // PASSAGE + 1 for words in found_words])
        first_step = np.concatenate([[0], np.cumsum(steps + 1)])
        passages, terms = [], []
        for start, words in zip(first_step, found_words):
            ids = np.fromiter((get(w, -1) for w in words), dtype=np.int64, count=len(words))
            at = np.flatnonzero(ids >= 0)
            passages.append(start + 1 + at // PASSAGE)
            terms.append(ids[at])
        step, term = np.concatenate(passages), np.concatenate(terms)
        if not len(step):
            return
        step, term = np.concatenate([step, step - 1]), np.concatenate([term, term])
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for passage, block in self.promising(term, step):
            text = int(np.searchsorted(first_step, passage, side="right")) - 1
            begin = (passage - int(first_step[text]) - 1) * PASSAGE
            words = found_words[text]
            held = {self.terms[w] for w in words[max(begin, 0):begin + 2 * PASSAGE] if w in self.terms}
            for entry, score in self.search(held, block):
                item = self.items[entry]
                reach = self.lengths[item]
                around = words[max(begin - reach, 0):begin + 2 * PASSAGE + reach]
                question, answer = (len(side & shingles(around, len(next(iter(side))))) / len(side)
                                    for side in self.sides[item])
                if min(question, answer) >= min_overlap:
                    best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), (score, question, answer))
        for (text, item), (score, question, answer) in best.items():
            yield text, self.ids[item], score, question, answer


def count_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Entries of each part that hold a word, all entries as word ``""``, and their length as word ``" "``."""
    for batch in batches:
        held: Counter = Counter()
        for part, text in zip(batch["part"], batch["text"]):
            words = words_of(text)
            for start in range(0, len(words), PASSAGE):
                entry = words[start:start + PASSAGE]
                held.update((part, word) for word in {*entry, ""})
                held[part, " "] += len(entry)
        yield pd.DataFrame([(*key, n) for key, n in held.items()], columns=["part", "word", "n"])


def item_indexes(benchmark: DataFrame, threshold: float, items_per_index: int) -> list[Broadcast]:
    """Indexes of all items, each of about ``items_per_index`` at most, sent to the executors.

    All share the statistics of the whole benchmark, so scores do not depend on the number of indexes.
    """
    spark = benchmark.sparkSession
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    parts = max(1, math.ceil(items.count() / (0.8 * items_per_index)))
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).cast("int"))
    if parts > 1:
        counted = stored(items.mapInPandas(count_entries, "part int, word string, n long")
                         .groupBy("part", "word").agg(F.sum("n").alias("n")), "item-words")
        everywhere = counted.groupBy("word").agg(F.sum("n").alias("n"))
        words = stored(counted.select("part", "word").join(everywhere, "word"), "word-statistics")

    def index(part: int) -> Broadcast:
        rows = [tuple(r) for r in items.where(F.col("part") == part).select("item_id", "text").collect()]
        statistics = None
        if parts > 1:
            holding = {r[0]: r[1] for r in words.where(F.col("part") == part).select("word", "n").collect()}
            total = holding.pop("", 0)
            statistics = total, holding.pop(" ", 0) / max(total, 1), holding
        return spark.sparkContext.broadcast(ItemIndex(rows, threshold, statistics))

    return [index(part) for part in range(parts)]


def find_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6, min_overlap: float = 0.6,
               items_per_index: int = 20000) -> DataFrame:
    """Documents that hold a test item: ``doc_id``, ``item_id``, ``score``, ``question_overlap``, ``answer_overlap``.

    ``threshold`` is the least BM25 score as a share of an item's own,
    ``min_overlap`` the least share of three-word runs of the question, and of
    the answer, found around the passage. A benchmark of more than
    ``items_per_index`` items is indexed and searched in parts of that size.
    Items and texts that are NULL or hold no word match nothing; repeated rows
    give repeated results.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    doc_type = texts.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = (f"doc_id {doc_type}, item_id {item_type}, score double, question_overlap double, answer_overlap double")

    def search(index: Broadcast) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids, found = batch["doc_id"], []
                for start in range(0, len(batch), TEXTS_AT_ONCE):
                    found += [(ids.iloc[start + text], *match) for text, *match in
                              index.value.matches(batch["text"].iloc[start:start + TEXTS_AT_ONCE].to_list(), min_overlap)]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return texts.mapInPandas(run, schema)

    return reduce(DataFrame.unionByName, map(search, item_indexes(benchmark, threshold, items_per_index)))


def remove_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6, min_overlap: float = 0.6,
                 items_per_index: int = 20000) -> DataFrame:
    """The documents in which no test item is found, with all their columns.

    Parameters are those of :func:`find_leaks`. Each row is judged by its own
    text, so NULL and repeated ids do no harm.
    """
    def is_clean(index: Broadcast) -> Column:
        @F.pandas_udf("boolean")
        def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                clean = np.ones(len(batch), dtype=bool)
                for start in range(0, len(batch), TEXTS_AT_ONCE):
                    for text, *_ in index.value.matches(batch.iloc[start:start + TEXTS_AT_ONCE].to_list(), min_overlap):
                        clean[start + text] = False
                yield pd.Series(clean)

        return judge(F.coalesce("text", F.lit("")))

    for index in item_indexes(benchmark, threshold, items_per_index):
        documents = documents.where(is_clean(index))
    return documents
