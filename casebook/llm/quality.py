"""Document quality from random-indexing word vectors and a small network.

Every vocabulary word has a fixed sparse random index vector; its word vector
adds up the index vectors of the words around it. A document is the mean of
its word vectors, and a two-layer network maps that to a probability, whose
temperature is fitted on documents the network was not trained on.

Words outside the vocabulary are described by their shape (case and length),
runs of punctuation are words of their own, and a word that repeats the one
before it adds a repetition mark.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.storage import held_out, labelled_sample

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
REPEATED = "<repeated>"
FIT_PARTITIONS = 8


def word_shape(word: str) -> str:
    """The class that stands for a word outside the vocabulary."""
    if word.isdigit():
        return "<digits>"
    if not word[0].isalpha():
        return "<marks>"
    case = "upper" if word.isupper() and len(word) > 1 else "title" if word[0].isupper() else "lower"
    return f"<{case}-{min(len(word) // 5, 3)}>"


SHAPES = ["<digits>", "<marks>", REPEATED, *(f"<{c}-{n}>" for c in ("upper", "title", "lower") for n in range(4))]


def index_vector(word: str, dimensions: int, nonzero: int = 8) -> np.ndarray:
    """The sparse vector of +1 and -1 that stands for ``word``, the same everywhere."""
    random = np.random.default_rng(crc32(word.encode()))
    vector = np.zeros(dimensions, dtype=np.float32)
    vector[random.choice(dimensions, nonzero, replace=False)] = random.choice([-1.0, 1.0], nonzero)
    return vector


class QualityModel:
    """Vocabulary, word vectors and the trained network."""

    def __init__(self, vocabulary: dict[str, int], vectors: np.ndarray):
        self.vocabulary, self.vectors = vocabulary, vectors
        self.layers: tuple[np.ndarray, ...] = ()
        self.temperature = 1.0

    def pool(self, text: str) -> np.ndarray:
        """The mean word vector of a whole text; zeros if it has no words."""
        words = TOKEN.findall(text)
        if not words:
            return np.zeros(self.vectors.shape[1], dtype=np.float32)
        known = self.vocabulary
        totals: dict[int, int] = {known[REPEATED]: sum(map(eq, words, words[1:]))}
        for word, n in Counter(words).items():
            i = known.get(word)
            if i is None:
                i = known[word_shape(word)]
            totals[i] = totals.get(i, 0) + n
        counts = np.fromiter(totals.values(), dtype=np.float32, count=len(totals))
        return counts @ self.vectors[np.fromiter(totals, dtype=np.int64, count=len(totals))] / len(words)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        centre, scale, w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - centre) / scale @ w1 + b1) @ w2 + b2

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -60, 60)))


def train_network(model: QualityModel, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60,
                  seed: int = 7) -> None:
    """Train the two layers with Adam on four fifths of the rows; fit the temperature on the rest."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(x))
    cut = max(1, len(x) // 5)
    check, use = (order[:cut], order[cut:]) if len(x) >= 50 else (order, order)
    centre, scale = x[use].mean(0), x[use].std(0) + 1e-3
    w = [random.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
         random.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(1)]
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in w]
    scaled, step = (x - centre) / scale, 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(use), max(1, len(use) // 64)):
            h = np.tanh(scaled[rows] @ w[0] + w[1])
            error = (1 / (1 + np.exp(-np.clip(h @ w[2] + w[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, w[2]) * (1 - h * h)
            step += 1
            gradients = [scaled[rows].T @ back + 1e-4 * w[0], back.sum(0), h.T @ error + 1e-4 * w[2],
                         np.array([error.sum()])]
            for value, g, m in zip(w, gradients, moments):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g * g
                value -= 0.003 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
    model.layers = (centre, scale, *w)
    logits = model.logits(x[check])

    def loss(temperature: float) -> float:
        z = logits / temperature
        return float(np.mean(np.logaddexp(0, z) - y[check] * z))

    model.temperature = min(np.geomspace(0.25, 8, 61), key=loss)


def fit(documents: DataFrame, labels: DataFrame, max_documents: int = 8000, max_words: int = 4000,
        dimensions: int = 128, window: int = 2) -> QualityModel | None:
    """Fit on at most ``max_documents`` labelled texts; None if none is labelled.

    The vocabulary holds the ``max_words`` most frequent words of that sample,
    ``window`` is how many neighbours on each side make up a word's context.
    The driver receives word counts, partial word vectors and pooled
    documents, all bounded by these parameters.
    """
    sample = labelled_sample(documents, labels, "quality", max_documents).repartition(FIT_PARTITIONS, "doc_id").persist()
    spark = documents.sparkSession
    try:
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counter: Counter = Counter()
            for batch in batches:
                for text in batch["text"]:
                    counter.update(TOKEN.findall(text))
            if counter:
                yield pd.DataFrame({"word": list(counter), "n": list(counter.values())})

        frequent = (sample.select("text").mapInPandas(count, "word string, n long")
                    .groupBy("word").agg(F.sum("n").alias("n"))
                    .where("n >= 5").orderBy(F.desc("n"), "word").limit(max_words).collect())
        words = [*SHAPES, *(r["word"] for r in frequent)]
        vocabulary = {word: i for i, word in enumerate(words)}
        index = np.stack([index_vector(word, dimensions) for word in words])

        def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(index)
            for batch in batches:
                for text in batch["text"]:
                    found = TOKEN.findall(text)
                    ids = np.array([vocabulary[w] if w in vocabulary else vocabulary[word_shape(w)]
                                    for w in found], dtype=np.int64)
                    for distance in range(1, window + 1):
                        left, right = ids[:-distance], ids[distance:]
                        np.add.at(total, left, index[right])
                        np.add.at(total, right, index[left])
            yield pd.DataFrame({"total": [total.astype(np.float32).tobytes()]})

        # Each task sends a whole table of word vectors, so their number is fixed here.
        parts = sample.select("text").coalesce(FIT_PARTITIONS).mapInPandas(contexts, "total binary").collect()
        if not parts:
            return None
        context = sum(np.frombuffer(r["total"], dtype=np.float32).reshape(index.shape) for r in parts)
        norm = np.linalg.norm(context, axis=1, keepdims=True)
        vectors = (index / np.linalg.norm(index, axis=1, keepdims=True) + context / np.maximum(norm, 1)).astype(np.float32)
        model = QualityModel(vocabulary, vectors)
        shared = spark.sparkContext.broadcast(model)  # bounded by max_words and dimensions

        def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in filter(len, batches):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                    "pooled": pd.Series([shared.value.pool(t).tobytes() for t in batch["text"]],
                                                         dtype=object, index=batch.index)})

        kind = sample.schema["doc_id"].dataType.simpleString()
        rows = (sample.select("doc_id", "text", "label")
                .mapInPandas(pool, f"doc_id {kind}, label int, pooled binary").toPandas().sort_values(["doc_id", "pooled"]))
    finally:
        sample.unpersist()
    if rows.empty:
        return None
    x = np.stack([np.frombuffer(v, dtype=np.float32) for v in rows["pooled"]]).astype(np.float64)
    train_network(model, x, (rows["label"] > 0).to_numpy(dtype=float))
    return model


def quality_column(text: Column, model: QualityModel) -> Column:
    """The quality (0 to 1) of each whole text of a column; NULL counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # bounded by its vocabulary

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        for batch in batches:
            pooled = [m.pool(content) for content in batch]
            yield pd.Series(m.probabilities(np.stack(pooled).astype(np.float64)) if pooled else [], dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def score_quality(documents: DataFrame, model: QualityModel | None,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score`` (0 to 1, higher is better).

    NULL and empty texts pool to zeros and get the network's answer for them;
    without a model every score is 0.5. Repeated rows are scored alike.
    """
    score = F.lit(0.5) if model is None else quality_column(F.col(text_column), model)
    return documents.select(F.col(id_column).alias("doc_id"), score.alias("score"))


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Fit on the labelled documents that are not held out, and score all documents.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on).
    """
    scored = score_quality(documents, fit(documents, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns.

    Each row is judged by its own text, so NULL and repeated ids do no harm.
    Without labelled texts to fit on, all documents stay.
    """
    model = fit(documents, labels)
    return documents if model is None else documents.where(quality_column(F.col("text"), model) >= threshold)
