"""Shared parts of the vector searches: usable vectors, bounded query blocks, best-k lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.session import write_and_reread

# Queries that one pass over the corpus answers; this bounds what is sent to every task.
QUERIES_PER_PASS = 4096
# Corpus vectors and queries compared at once.
ROWS_AT_ONCE = 2048
QUERIES_AT_ONCE = 512


def usable_vectors(df: DataFrame, key: str, vector: str, zero_allowed: bool) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) without null vectors and vectors holding null or non-finite components.

    Without ``zero_allowed``, vectors that have no component but zero are left out too.
    """
    rows = df.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("vector").isNotNull() & F.coalesce(finite, F.lit(False)))
    return rows if zero_allowed else rows.filter(F.exists("vector", lambda x: x != 0))


def matrices(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, ids and the matrix of the vectors of each length."""
    if isinstance(vectors, pa.ChunkedArray):
        ids, vectors = ids.combine_chunks(), vectors.combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        yield rows, ids.to_numpy(zero_copy_only=False)[rows], values.reshape(len(rows), length)


def query_blocks(queries: DataFrame, size: int = QUERIES_PER_PASS) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The different queries in blocks of about ``size``; each maps a vector length to numbers, ids and a matrix.

    Rows with the same ``vec_id`` and ``vector`` are one query.  An id with
    several vectors is several queries, told apart by their numbers in the
    block.  Only one block at a time reaches the driver.
    """
    queries, _ = write_and_reread(queries.select("vec_id", "vector").distinct(), "queries")
    blocks = -(-queries.count() // size)
    for block in range(blocks):
        part = queries.filter(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)) == block).toArrow()
        yield {m.shape[1]: (numbers, ids, m) for numbers, ids, m in matrices(part.column("vec_id"), part.column("vector"))}


class BestLists:
    """The ``k`` best different (score, id) of every query so far; smaller scores are better, then smaller ids."""

    def __init__(self, queries: int, k: int, dtype: type = np.float64):
        self.k = k
        self.query = np.empty(0, np.int64)
        self.score = np.empty(0, dtype)
        self.id = np.empty(0, np.int64)
        self.worst = np.full(queries, np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, ids = np.concatenate([self.query, query]), np.concatenate([self.id, ids])
        score = np.concatenate([self.score, score])
        order = np.lexsort((ids, score, query))
        query, score, ids = query[order], score[order], ids[order]
        new = np.ones(len(query), bool)
        new[1:] = (query[1:] != query[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
        query, score, ids = query[new], score[new], ids[new]
        starts = np.searchsorted(query, query)
        rank = np.arange(len(query)) - starts
        keep = rank < self.k
        full = rank == self.k - 1
        self.worst[query[full]] = score[full]
        self.query, self.score, self.id = query[keep], score[keep], ids[keep]


def first_ranks(found: DataFrame, k: int, best_first: str) -> DataFrame:
    """``query``, ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of every query's ``k`` best different rows.

    ``query`` is the query's number in its block.  Tasks that found them hold ``k`` rows per query at most, so the window stays small.
    """
    score = F.col("score").desc() if best_first == "largest" else F.col("score").asc()
    order = Window.partitionBy("query").orderBy(score, F.col("vec_id").asc())
    # Copies of a row share its rank; the first of them stays.
    last = F.lag(F.struct("score", "vec_id")).over(order)
    ranked = found.withColumns({"rank": F.dense_rank().over(order), "_copy": last.eqNullSafe(F.struct("score", "vec_id"))})
    ranked = ranked.filter((F.col("rank") <= k) & ~F.col("_copy"))
    return ranked.select("query", "query_id", "rank", "vec_id", "score")
