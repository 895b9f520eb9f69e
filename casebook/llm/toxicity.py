"""Toxic passages by maximum-scoring segment search.

Each word, or else its stem, carries a log-odds score of toxic against other
text, smoothed by a Dirichlet prior taken from the whole sample. A document is read once: the scan
keeps the segments whose score cannot be raised by extending or cutting them,
so every separate toxic passage is found in linear time. Under ordinary text
the best segment of a document follows an extreme-value law; its parameters,
fitted on non-toxic documents, turn segment scores into expected chance
counts, which are combined over a document's significant passages and mapped
to a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.storage import held_out, labelled_sample

WORD = re.compile(r"[^\W\d_]+")
STEM = 5
SEGMENTS = "array<struct<start:int,end:int,score:double,expected:double>>"


def maximal_segments(scores: list[float], positions: list[int], gap_score: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first word, last word, score).

    ``positions`` lists the words with a score of their own, ``scores`` their
    scores; every other word scores ``gap_score`` (negative). Runs in linear
    time: each candidate is merged into an earlier one at most once.
    """
    # Candidates in order; below[i] is the nearest earlier one that starts from a lower total.
    first: list[int] = []
    last: list[int] = []
    start: list[float] = []
    end: list[float] = []
    below: list[int] = []
    total, reached = 0.0, 0
    for position, score in zip(positions, scores):
        total += gap_score * (position - reached)
        reached = position + 1
        begin, before = position, total
        total += score
        if score <= 0:
            continue
        j = len(first) - 1
        while True:
            while j >= 0 and start[j] >= before:
                j = below[j]
            if j < 0 or end[j] >= total:
                break
            begin, before, lower = first[j], start[j], below[j]
            for column in (first, last, start, end, below):
                del column[j:]
            j = lower
        for column, value in ((first, begin), (last, position), (start, before), (end, total), (below, j)):
            column.append(value)
    return [(f, l, e - s) for f, l, s, e in zip(first, last, start, end)]


def stem(word: str) -> str:
    """The key under which words with the same beginning share a score."""
    return word[:STEM] + "*"


def document_segments(text: str, log_odds: dict[str, float], gap_score: float) -> tuple[list[tuple[int, int, float]], int]:
    """The maximal segments of one text and its number of words.

    A word without a score of its own takes that of its stem. A word that only
    repeats the one before it adds nothing.
    """
    words = WORD.findall(text.lower())
    scores, positions, get, previous = [], [], log_odds.get, None
    for i, word in enumerate(words):
        score = get(word)
        if score is None:
            score = get(word[:STEM] + "*")
        if score is not None and word != previous:
            scores.append(score)
            positions.append(i)
        previous = word
    return maximal_segments(scores, positions, gap_score), len(words)


class ToxicityModel:
    """Word log-odds and the extreme-value calibration of segment scores."""

    def __init__(self, log_odds: dict[str, float], gap_score: float, decay: float, rate: float,
                 intercept: float, slope: float):
        self.log_odds, self.gap_score = log_odds, gap_score
        self.decay, self.rate = decay, rate
        self.intercept, self.slope = intercept, slope

    def expected(self, score: float, words: int) -> float:
        """How many segments this good a text of ``words`` ordinary words holds by chance."""
        return self.rate * max(words, 1) * math.exp(-min(self.decay * score, 700.0))

    def evidence(self, segments: list[tuple[int, int, float]], words: int, significance: float) -> float:
        """Log evidence summed over the significant segments; without any, that of the best one."""
        logs = [-math.log(max(self.expected(s, words), 1e-300)) for _, _, s in segments]
        strong = [x for x in logs if x >= -math.log(significance)]
        return sum(strong) if strong else max(logs, default=-math.log(self.rate * max(words, 1)))

    def probability(self, evidence: float) -> float:
        z = self.intercept + self.slope * min(max(evidence, -20.0), 60.0)
        return 1.0 / (1.0 + math.exp(-min(max(z, -60.0), 60.0)))


def _word_scores(counts: dict[str, tuple[int, int]], prior_weight: float,
                 min_z: float) -> tuple[dict[str, float], float]:
    toxic_total = sum(a for a, _ in counts.values())
    clean_total = sum(b for _, b in counts.values())
    everything = toxic_total + clean_total
    scores = {}
    for word, (toxic, clean) in counts.items():
        prior = 0.5 + prior_weight * (toxic + clean) / everything
        a, b = toxic + prior, clean + prior
        log_odds = (math.log(a / (toxic_total + prior_weight - a))
                    - math.log(b / (clean_total + prior_weight - b)))
        if log_odds / math.sqrt(1 / a + 1 / b) >= min_z:
            scores[word] = log_odds
    # The remaining words are rarer in toxic text by what the scored words take up there.
    taken = sum(counts[w][0] for w in scores) / max(toxic_total, 1)
    clean_taken = sum(counts[w][1] for w in scores) / max(clean_total, 1)
    gap = math.log(max(1 - taken, 1e-6)) - math.log(max(1 - clean_taken, 1e-6))
    return scores, min(gap, -0.01)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a one-variable logistic fit by Newton steps, lightly regularised."""
    beta = np.zeros(2)
    design = np.column_stack([np.ones_like(x), x])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - 0.01 * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(max(beta[1], 0.0))


def fit(documents: DataFrame, labels: DataFrame, max_documents: int = 8000, prior_weight: float = 500.0,
        min_z: float = 3.0, significance: float = 0.05) -> ToxicityModel | None:
    """Fit on at most ``max_documents`` labelled texts; None if none is labelled.

    ``prior_weight`` is the Dirichlet prior's weight in words, ``min_z`` the
    standard score a word's log-odds need to count. Words are counted by
    Spark; only words seen in toxic texts and small per-document figures reach
    the driver, both bounded by ``max_documents``.
    """
    sample = labelled_sample(documents, labels, "toxic", max_documents).persist()
    try:
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for batch in batches:
                for text, label in zip(batch["text"], batch["label"]):
                    words = set(WORD.findall(text.lower()))
                    totals[int(label > 0)].update(words | {stem(w) for w in words if len(w) > STEM})
            for label, counter in totals.items():
                if not counter:  # an empty column would have no type
                    continue
                yield pd.DataFrame({"word": list(counter), "label": label, "n": list(counter.values())})

        counted = sample.select("text", "label").dropDuplicates().mapInPandas(count, "word string, label int, n long")
        per_word = (counted.groupBy("word")
                    .agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
                         F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean")))
        # Words never seen in toxic text cannot score; they only count in the total.
        rows = (per_word.groupBy(F.when(F.col("toxic") > 1, F.col("word")).alias("word"))
                .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect())
        counts = {r["word"] or "": (r["toxic"], r["clean"]) for r in rows}
        if not counts or not any(a for a, _ in counts.values()):
            return None
        scores, gap = _word_scores(counts, prior_weight, min_z)
        scores.pop("", None)

        def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in filter(len, batches):
                found = [document_segments(t, scores, gap) for t in batch["text"]]
                yield pd.DataFrame({"label": batch["label"], "words": [n for _, n in found],
                                    "segments": [[s for _, _, s in segments] for segments, _ in found]})

        seen = (sample.select("text", "label")
                .mapInPandas(best, "label int, words int, segments array<double>").toPandas())
    finally:
        sample.unpersist()
    # Extreme-value law of the best segment: P(best > x) = 1 - exp(-rate * words * exp(-decay * x)).
    clean = seen[seen["label"] == 0]
    tops = np.array([max(s, default=0.0) for s in clean["segments"]])
    sizes = np.maximum(clean["words"].to_numpy(dtype=float), 1.0)
    spread = float(tops.std()) if len(tops) > 1 else 0.0
    decay = min(max(math.pi / (math.sqrt(6) * spread), 0.2), 1.0) if spread > 0 else 1.0
    rate = len(tops) / float((sizes * np.exp(-decay * tops)).sum()) if len(tops) else 1e-3
    model = ToxicityModel(scores, gap, decay, min(rate, 1.0), 0.0, 1.0)
    evidence = np.array([model.evidence([(0, 0, float(x)) for x in s], int(n), significance)
                         for s, n in zip(seen["segments"], seen["words"])])
    model.intercept, model.slope = _logistic(np.clip(evidence, -20, 60), (seen["label"] > 0).to_numpy(dtype=float))
    return model


def toxicity_column(text: Column, model: ToxicityModel, significance: float = 0.05) -> Column:
    """A struct of ``score`` and the significant ``passages`` for each whole text of a column; NULL counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # its words are bounded by the fitting sample

    @F.pandas_udf(f"score double, passages {SEGMENTS}")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for batch in batches:
            scores, passages = [], []
            for content in batch:
                segments, words = document_segments(content, m.log_odds, m.gap_score)
                scores.append(m.probability(m.evidence(segments, words, significance)))
                marked = [(a, b, s, m.expected(s, words)) for a, b, s in segments]
                passages.append([{"start": a, "end": b, "score": s, "expected": e}
                                 for a, b, s, e in marked if e <= significance])
            yield pd.DataFrame({"score": scores, "passages": passages})

    return score(F.coalesce(text, F.lit("")))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, significance: float = 0.05,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1) and the significant ``passages``.

    A passage has its first and last word (counted from 0), its score and the
    number of equally good passages expected by chance. NULL and empty texts
    have no words and score like a text without evidence; without a model
    every score is 0. Repeated rows are scored alike, one result each.
    """
    if model is None:
        result = F.struct(F.lit(0.0).alias("score"), F.array().cast(SEGMENTS).alias("passages"))
    else:
        result = toxicity_column(F.col(text_column), model, significance)
    return (documents.select(F.col(id_column).alias("doc_id"), result.alias("result"))
            .select("doc_id", "result.score", "result.passages"))


def toxicity_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Fit on the labelled documents that are not held out, and score all documents.

    Returns ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from
    ``threshold`` on) and ``passages``.
    """
    scored = score_toxicity(documents, fit(documents, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns.

    Each row is judged by its own text, so NULL and repeated ids do no harm.
    Without labelled texts to fit on, all documents stay.
    """
    model = fit(documents, labels)
    if model is None:
        return documents
    return documents.where(toxicity_column(F.col("text"), model)["score"] < threshold)
