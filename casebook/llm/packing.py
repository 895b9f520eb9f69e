"""Packing documents into fixed-length training sequences by harmonic classes.

Each document is cut into full sequences, then into halves of halves of a
sequence, and a short tail. All pieces of one length form a class whose
sequences hold a fixed number of pieces, capacity divided by length, so a
worker needs no view of other workers' documents: a piece's sequence follows
from its rank in its class. The pieces left over when a class does not fill
its last sequence are few, whatever the corpus size, and share sequences.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casebook.llm.storage import stored

CLASS_SPACING = 2 ** 40
SHORTEST_HALF = 64
PUNCTUATION = ".,;:!?"
LAST_LATIN = "\u00ff"


class TextEncoder:
    """Encodes texts word by word with a bounded cache; the ids equal those of encoding the whole text.

    The tokenizer never joins characters across white space, so words can be
    encoded apart. The same holds between a letter and a final punctuation mark.
    """

    def __init__(self, definition: str, cached_words: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.cached_words = cached_words
        self.ids: dict[bytes, bytes] = {}
        self.marks = {m: self._encode([m.encode()])[0] for m in PUNCTUATION}

    def _encode(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        words = text.encode().split()
        get = self.ids.get
        found = list(map(get, words))
        if None in found:
            self._learn({w for w, ids in zip(words, found) if ids is None})
            found = list(map(get, words))
            if len(self.ids) > self.cached_words:
                self.ids.clear()
        return b"".join(found)

    def _learn(self, words: set[bytes]) -> None:
        parts = {}
        for word in words:
            stem, mark = word.decode(), b""
            if len(stem) > 1 and stem[-1] in self.marks and stem[-2].isalpha() and stem[-2] <= LAST_LATIN:
                stem, mark = stem[:-1], self.marks[stem[-1]]
            if stem.isalpha() and max(stem) <= LAST_LATIN:  # the tokenizer lowers these letters one by one, too
                stem = stem.lower()
            parts[word] = (stem.encode(), mark)
        missing = [stem for stem in {stem for stem, _ in parts.values()} if stem not in self.ids]
        self.ids.update(zip(missing, self._encode(missing)))
        self.ids.update({word: self.ids[stem] + mark for word, (stem, mark) in parts.items()})


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return TextEncoder(definition)


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Cut ``tokens`` into full sequences, halved lengths down to 64, and a tail."""
    lengths = [capacity] * (tokens // capacity)
    rest, half = tokens % capacity, capacity // 2
    while half >= SHORTEST_HALF:
        if rest >= half:
            lengths.append(half)
            rest -= half
        half //= 2
    return [*lengths, rest] if rest else lengths


def share_sequences(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Place left-over pieces, longest first, each into the fullest sequence that still has room."""
    pieces = pieces.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True])
    used: list[int] = []
    sequences, offsets = [], []
    for length in pieces["length"]:
        fits = [i for i, n in enumerate(used) if n + length <= capacity]
        at = max(fits, key=used.__getitem__, default=len(used))
        if at == len(used):
            used.append(0)
        sequences.append(at)
        offsets.append(used[at])
        used[at] += length
    return pieces.assign(sequence_id=np.array(sequences, dtype=np.int64), offset=np.array(offsets, dtype=np.int64))


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    ``tokenizer_path`` is a tokenizer definition the driver can read; it is
    sent to the executors. Returns one row per piece: ``doc_id``, ``start``
    (tokens of the document before it), ``length``, ``ids_crc32`` of its ids,
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. A NULL
    or empty text is a single ``end_id``. Repeated rows are packed each.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    ending = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(definition.value)
        worker = TaskContext.get().partitionId()
        ranks: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + ending
                start = 0
                for length in piece_lengths(len(ids) // 4, capacity):
                    rows.append((doc_id, start, length, crc32(ids[4 * start:4 * (start + length)]), len(ids) // 4,
                                 worker, ranks[length]))
                    ranks[length] += 1
                    start += length
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "worker", "rank"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    # Stored, so that each piece keeps the worker and rank it was given.
    pieces = stored(texts.mapInPandas(cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                           "worker int, rank long"), "pieces")
    by_worker = pieces.groupBy("length", "worker").agg(F.count(F.lit(1)).alias("n"))
    whole_class = Window.partitionBy("length")
    earlier = whole_class.orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    places = stored(by_worker.select("length", "worker", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                                     F.sum("n").over(whole_class).alias("total")), "places")
    each = F.floor(F.lit(capacity) / F.col("length"))
    ranked = (pieces.join(places, ["length", "worker"])
              .withColumns({"rank": F.col("rank") + F.col("before"), "each": each})
              .withColumn("left_over", F.col("rank") >= F.floor(F.col("total") / F.col("each")) * F.col("each")))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    full = ranked.where(~F.col("left_over")).select(
        *columns, (F.col("length") * CLASS_SPACING + F.floor(F.col("rank") / F.col("each"))).alias("sequence_id"),
        (F.col("rank") % F.col("each") * F.col("length")).alias("offset"))
    # Fewer than capacity / length pieces of each length are left over: some ten thousand at most.
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    shared = (ranked.where("left_over").select(*columns).groupBy(F.lit(0).alias("all"))
              .applyInPandas(lambda group: share_sequences(group[columns], capacity), schema))
    return full.unionByName(shared)
