"""Exact top-k search by inner product, accumulated term at a time.

Vectors become integer weights, stored in blocks term by term, as postings. A
block of queries meets every block of candidates; for each term, the weights
of the queries that have it are scattered over the posting column into a dense
array of scores. Each block's best candidates are selected by partition, and
the blocks' selections are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.storage import stored

BLOCK = "block long, n int, ids binary, rows binary, weights binary"
QUERIES = "n int, ids binary, blocks binary, rows binary, weights binary"
# Queries whose scores are added up together; few enough for the score array to stay in the processor's cache.
SCORED_AT_ONCE = 16


def accumulate(queries: np.ndarray, postings: np.ndarray) -> np.ndarray:
    """Scores of all queries (rows) against all candidates (columns of ``postings``), one term at a time."""
    scores = np.zeros((len(queries), postings.shape[1]), dtype=np.int64)
    for term in range(postings.shape[0]):
        having = np.flatnonzero(queries[:, term])
        if len(having) == len(queries):
            scores += queries[:, term, None] * postings[term]
        elif len(having):
            scores[having] += queries[having, term, None] * postings[term]
    return scores


def select_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the earlier position."""
    if len(scores) <= k:
        return np.arange(len(scores))
    bound = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > bound)
    return np.concatenate([above, np.flatnonzero(scores == bound)[:k - len(above)]])


def weight_blocks(vectors: DataFrame, scale: float, block_rows: int,
                  id_column: str, vector_column: str) -> DataFrame:
    """Integer weights ``floor(scale * x)`` packed into blocks of at most ``block_rows`` vectors of one length."""
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = usable.where(F.col("id").isNotNull() & F.col("v").isNotNull() & finite)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for _, group in batch.groupby(batch["v"].map(len)):
                for start in range(0, len(group), block_rows):
                    part = group.iloc[start:start + block_rows].sort_values("id", kind="stable")
                    values = np.stack(part["v"].to_list()).astype(np.float64).reshape(len(part), -1)
                    weights = np.floor(scale * values).astype(np.int64)
                    yield pd.DataFrame({"block": [number], "n": [len(part)], "ids": [part["id"].to_numpy().tobytes()],
                                        "rows": [np.arange(len(part), dtype=np.int64).tobytes()],
                                        "weights": [np.ascontiguousarray(weights.T).tobytes()]})
                    number += 1

    return usable.mapInPandas(pack, BLOCK)


def unpack(n: int, ids: bytes, rows: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.frombuffer(ids, dtype=np.int64), np.frombuffer(rows, dtype=np.int64),
            np.frombuffer(weights, dtype=np.int64).reshape(-1, n))


def query_blocks(blocks: DataFrame, query_every: int, block_rows: int) -> DataFrame:
    """The vectors whose id is divisible by ``query_every``, in full blocks of about ``block_rows``.

    Each keeps the block and row it has among the candidates. The number of
    blocks follows the number of queries, not the number of candidate blocks.
    """
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, n, *packed in batch.itertuples(index=False):
                ids, rows, weights = unpack(n, *packed)
                chosen = np.flatnonzero(ids % query_every == 0)
                if len(chosen):
                    yield pd.DataFrame({"n": [len(chosen)], "ids": [ids[chosen].tobytes()],
                                        "blocks": [np.full(len(chosen), block, dtype=np.int64).tobytes()],
                                        "rows": [rows[chosen].tobytes()],
                                        "weights": [np.ascontiguousarray(weights[:, chosen]).tobytes()]})

    def join(pieces: list[tuple]) -> pd.DataFrame:
        count = sum(piece[0] for piece in pieces)
        weights = np.hstack([np.frombuffer(piece[4], dtype=np.int64).reshape(-1, piece[0]) for piece in pieces])
        return pd.DataFrame({"n": [count], **{name: [b"".join(piece[i] for piece in pieces)]
                                              for i, name in enumerate(("ids", "blocks", "rows"), 1)},
                             "weights": [weights.tobytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list[tuple]] = {}
        for batch in batches:
            for piece in batch.itertuples(index=False, name=None):
                terms = len(piece[4]) // piece[0]
                pieces = waiting.setdefault(terms, [])
                pieces.append(piece)
                if sum(p[0] for p in pieces) >= block_rows:
                    yield join(waiting.pop(terms))
        for pieces in waiting.values():
            yield join(pieces)

    picked = stored(blocks.mapInPandas(pick, QUERIES), "query-pieces")
    count = picked.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return stored(picked.repartition(max(1, -(-count // block_rows))).mapInPandas(merge, QUERIES), "queries")


def top_matches(vectors: DataFrame, k: int = 5, query_every: int = 50, scale: float = 256.0, block_rows: int = 4096,
                id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` best candidates of every query, by integer inner product.

    Queries are the rows whose id is divisible by ``query_every``; candidates
    are all rows but the query's own. Ties go to the smaller id. Rows with a
    NULL id, and vectors that are NULL or hold a NULL or non-finite component,
    take no part; vectors of different lengths are not compared. A query row
    that is repeated is answered each time and finds its copies. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    blocks = stored(weight_blocks(vectors, scale, block_rows, id_column, vector_column), "postings")

    queries = query_blocks(blocks, query_every, block_rows)
    terms = F.length("weights") / F.col("n")
    # A stated set of queries against all rows: blocks of queries meet blocks of candidates of the same length.
    left = queries.select(F.struct("*").alias("q"), terms.alias("terms"))
    right = blocks.select(F.struct("*").alias("c"), terms.alias("terms")).repartition(F.col("c.block"))
    met = left.join(right.hint("shuffle_replicate_nl"), left["terms"] == right["terms"]).select("q.*", *[
        F.col(f"c.{name}").alias(f"c_{name}") for name in blocks.columns])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, ids, own_blocks, rows, weights, c_block, c_n, c_ids, c_rows, c_weights in batch.itertuples(index=False):
                query_ids, query_rows, wanted = unpack(n, ids, rows, weights)
                query_block = np.frombuffer(own_blocks, dtype=np.int64)
                candidate_ids, _, postings = unpack(c_n, c_ids, c_rows, c_weights)
                found = []
                for start in range(0, n, SCORED_AT_ONCE):
                    scores = accumulate(wanted[:, start:start + SCORED_AT_ONCE].T, postings)
                    for i, row in enumerate(scores, start):
                        here = query_block[i] == c_block
                        best = select_best(row, k + here)
                        if here:
                            best = best[best != query_rows[i]]
                        found += [(query_block[i], query_rows[i], query_ids[i], candidate_ids[j], row[j]) for j in best]
                yield pd.DataFrame(found, columns=["block", "row", "query_id", "vec_id", "score"])

    best = met.mapInPandas(search, "block long, row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("block", "row").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
