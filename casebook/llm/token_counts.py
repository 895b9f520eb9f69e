"""Counting the tokens of texts under a subword vocabulary, without producing the tokens.

Texts are cut into words, and each word that a worker has not met yet is
merged together with all other new words of its batch: the symbols of all
words lie in one array, and each round joins, in every word at once, the pair
that the vocabulary ranks lowest there. What counts in the end is how many
symbols survive, so a word is remembered by one number.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NO_PAIR = np.iinfo(np.int64).max


class PieceCounter:
    """Counts the pieces that a byte-pair model with byte fallback cuts a text into.

    The counts equal those of the model's own encoder. Word counts are
    remembered until there are more than ``cached_words``. A word of more than
    ``longest_in_step`` characters is merged on its own and not remembered, so
    that it does not prolong the rounds of all others.
    """

    def __init__(self, model: bytes, cached_words: int = 500_000, longest_in_step: int = 100):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cached_words, self.longest_in_step = cached_words, longest_in_step
        self.known: dict[str, int] = {}
        special = (self.model.is_byte, self.model.is_control, self.model.is_unknown, self.model.is_unused)
        scores = {self.model.id_to_piece(i): self.model.get_score(i)
                  for i in range(len(self.model)) if not any(is_special(i) for is_special in special)}
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("the vocabulary has pieces that span words")
        symbols = {s: i for i, s in enumerate(sorted(scores.keys() | {c for piece in scores for c in piece}))}
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        merges = sorted((symbols[piece[:cut]] * len(symbols) + symbols[piece[cut:]], ranks[score], symbols[piece])
                        for piece, score in scores.items() for cut in range(1, len(piece))
                        if piece[:cut] in symbols and piece[cut:] in symbols)
        self.pairs, self.pair_ranks, self.joined = (np.array(c, dtype=np.int64) for c in zip(*merges))
        # A character without a piece of its own counts as its bytes.
        self.weights = np.array([1 if s in scores else len(s.encode()) for s in symbols], dtype=np.int64)
        self.characters = np.full(0x110000, -1, dtype=np.int64)
        for symbol, number in symbols.items():
            if len(symbol) == 1:
                self.characters[ord(symbol)] = number

    def count(self, texts: list[str]) -> list[int]:
        """The number of pieces of each text."""
        cut = [WORD.findall(text) for text in self.model.normalize(texts)]
        if len(self.known) > self.cached_words:
            self.known = {}
        found = [list(map(self.known.get, words)) for words in cut]
        new = list({word for words, counts in zip(cut, found) if None in counts
                    for word, count in zip(words, counts) if count is None})
        self.known.update(zip(new, self.merge(new).tolist()))
        found = [sum(map(self.known.__getitem__, words) if None in counts else counts)
                 for words, counts in zip(cut, found)]
        for word in new:
            if len(word) > self.longest_in_step:
                del self.known[word]
        return found

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined symbol of each pair; ``NO_PAIR`` where the vocabulary does not join it."""
        wanted = np.where((left >= 0) & (right >= 0), left * len(self.weights) + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        found = self.pairs[at] == wanted
        return np.where(found, self.pair_ranks[at], NO_PAIR), self.joined[at]

    def merge(self, words: list[str]) -> np.ndarray:
        """The number of pieces of each word, merging all words side by side."""
        counts = np.zeros(len(words), dtype=np.int64)
        if not words:
            return counts
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        symbols = self.characters[points]
        lengths = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words)), lengths)
        unknown = symbols < 0
        size = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        np.add.at(counts, word[unknown], size[unknown])
        ends = np.cumsum(lengths)
        for number in np.flatnonzero(lengths > self.longest_in_step):
            counts[number] += self.merge_alone(symbols[ends[number] - lengths[number]:ends[number]])
        short = lengths[word] <= self.longest_in_step
        symbols, word = symbols[short], word[short]
        ranks, joined = np.full(len(symbols), NO_PAIR), np.zeros(len(symbols), dtype=np.int64)
        changed = np.arange(len(symbols))
        while len(symbols):
            changed = changed[(changed >= 0) & (changed < len(symbols) - 1)]
            ranks[changed], joined[changed] = self.look_up(symbols[changed], symbols[changed + 1])
            ends = np.append(word[1:] != word[:-1], True)
            ranks[ends] = NO_PAIR
            first = np.flatnonzero(np.append(True, ends[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(word))))
            done = lowest == NO_PAIR
            left = done & (symbols >= 0)
            np.add.at(counts, word[left], self.weights[symbols[left]])
            at = np.flatnonzero((ranks == lowest) & ~done)
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])] if len(at) else at  # the leftmost of equal pairs
            symbols[at] = joined[at]
            done[at + 1] = True
            places = np.cumsum(~done) - 1
            symbols, word, ranks, joined = (values[~done] for values in (symbols, word, ranks, joined))
            changed = np.concatenate([places[at] - 1, places[at]])
        return counts

    def merge_alone(self, symbols: np.ndarray) -> int:
        """The number of pieces of one word, joining its lowest-ranked, leftmost pair each time."""
        ranks, joined = self.look_up(symbols[:-1], symbols[1:])
        known = dict(zip(zip(symbols[:-1].tolist(), symbols[1:].tolist()), zip(ranks.tolist(), joined.tolist())))
        row = symbols.tolist()
        after, before = list(range(1, len(row) + 1)), list(range(-1, len(row) - 1))
        waiting = [(known[pair][0], at, *pair) for at, pair in enumerate(zip(row, row[1:])) if known[pair][0] != NO_PAIR]
        heapq.heapify(waiting)
        while waiting:
            _, at, left, right = heapq.heappop(waiting)
            other = after[at]
            if row[at] != left or other >= len(row) or row[other] != right:
                continue  # one of the two has been joined since
            row[at], row[other] = known[left, right][1], None
            after[at] = after[other]
            if after[at] < len(row):
                before[after[at]] = at
            for a, b in ((before[at], at), (at, after[at])):
                if a >= 0 and b < len(row):
                    pair = row[a], row[b]
                    if pair not in known:
                        rank, piece = self.look_up(np.array([pair[0]]), np.array([pair[1]]))
                        known[pair] = int(rank[0]), int(piece[0])
                    if known[pair][0] != NO_PAIR:
                        heapq.heappush(waiting, (known[pair][0], a, *pair))
        return int(sum(self.weights[s] for s in row if s is not None and s >= 0))


@lru_cache(maxsize=1)
def shared_counter(model: bytes) -> PieceCounter:
    """One counter for each Python worker, kept from task to task."""
    return PieceCounter(model)


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096, id_column: str = "doc_id",
                 text_column: str = "text", texts_at_once: int = 1000) -> DataFrame:
    """Count the tokens of every text, and mark those of more than ``limit`` tokens.

    ``model_path`` is a byte-pair model with byte fallback that the driver can
    read; it is sent to the executors. Returns ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit``, one row for each row of ``documents``,
    repeated ones included. A NULL or empty text has no bytes and no tokens.
    Special strings in a text are ordinary text, and none are added. A worker
    holds the words of ``texts_at_once`` texts in memory.
    """
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        counter, held = shared_counter(model.value), texts.tolist()
        return pd.Series([n for at in range(0, len(held), texts_at_once)
                          for n in counter.count(held[at:at + texts_at_once])], dtype="int64")

    text = F.coalesce(F.col(text_column), F.lit(""))
    return (documents.select(F.col(id_column).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                             tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
