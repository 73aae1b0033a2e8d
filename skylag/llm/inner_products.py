"""Exact best inner products of integer vectors in three phases with a uniform threshold.

The components are cut into slices, and a score is the sum of its slices'
partial scores.  First every task gathers its best entries of each slice and of
their totals; the k-th best total over all tasks is a cutoff that the answer
cannot fall below.  A vector that reaches the cutoff reaches an equal share of
it in some slice at least, so only such vectors are collected, and only their
totals are resolved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.vector_blocks import (
    QUERIES_AT_ONCE,
    ROWS_AT_ONCE,
    BestLists,
    first_ranks,
    matrices,
    query_blocks,
    usable_vectors,
)
from skylag.session import write_and_reread

SLICES = 4
_EXACT = 2.0**53
_LONG = 2**63 - 1


def _partial_scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Partial scores by slice, vector and query; exact integers of any size."""
    size = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * max(vectors.shape[1], 1)
    if size >= _EXACT:
        # Beyond the exact range of doubles; Python integers take over.
        vectors, queries = (np.vectorize(int, otypes=[object])(m) if m.size else m.astype(object) for m in (vectors, queries))
    cuts = [vectors.shape[1] * i // SLICES for i in range(SLICES + 1)]
    return np.stack([vectors[:, a:b] @ queries[:, a:b].T for a, b in zip(cuts, cuts[1:])])


def _longs(scores: np.ndarray) -> np.ndarray:
    """Whole numbers as 64-bit integers, the nearest one beyond their range."""
    if scores.dtype == object:
        return np.array([max(-_LONG, min(_LONG, int(s))) for s in scores], np.int64)
    return scores.astype(np.int64)


def _tiles(batches: Iterator[pa.RecordBatch], block: dict) -> Iterator[tuple]:
    """Vector length, first query's place, a mask for pairs of different rows, ids and partial scores, tile by tile."""
    for batch in batches:
        for _, ids, matrix in matrices(batch.column("vec_id"), batch.column("vector")):
            _, query_ids, queries = block.get(matrix.shape[1], (None, np.empty(0, np.int64), None))
            for at in range(0, len(ids), ROWS_AT_ONCE):
                for q in range(0, len(query_ids), QUERIES_AT_ONCE):
                    part, asked = slice(at, at + ROWS_AT_ONCE), slice(q, q + QUERIES_AT_ONCE)
                    other = ids[part, None] != query_ids[asked]
                    yield matrix.shape[1], q, other, ids[part], _partial_scores(matrix[part], queries[asked])


def _rows(best: dict[int, BestLists], block: dict) -> Iterator[pa.RecordBatch]:
    for n, (numbers, query_ids, _) in block.items():
        asked = best[n].query
        columns = [pa.array(numbers[asked]), pa.array(query_ids[asked]), pa.array(best[n].id), pa.array(-best[n].score)]
        yield pa.RecordBatch.from_arrays(columns, ["query", "query_id", "vec_id", "score"])


def _gather(batches: Iterator[pa.RecordBatch], block: dict, k: int) -> Iterator[pa.RecordBatch]:
    """Phase one: totals of the vectors that lead some slice of this task's share."""
    best = {n: BestLists(len(ids), k, np.int64) for n, (_, ids, _) in block.items()}
    for n, q, other, ids, parts in _tiles(batches, block):
        leads = np.zeros(other.shape, bool)
        for scores in parts:
            first = np.argpartition(-scores, min(k, len(ids) - 1), axis=0)[: k + 1] if len(ids) > k else np.arange(len(ids))[:, None]
            np.put_along_axis(leads, np.broadcast_to(first, (len(first), other.shape[1])), True, axis=0)
        row, query = np.nonzero(leads & other)
        best[n].add(query + q, -_longs(parts.sum(axis=0)[row, query]), ids[row])
    yield from _rows(best, block)


def _collect(batches: Iterator[pa.RecordBatch], block: dict, k: int, cutoffs: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Phases two and three: vectors with an equal share of the cutoff in some slice, and their exact totals."""
    best = {n: BestLists(len(ids), k, np.int64) for n, (_, ids, _) in block.items()}
    # A query with fewer than k gathered totals has no cutoff: every vector counts.
    limits = {n: np.array([cutoffs.get(int(i), -np.inf) for i in numbers], float) for n, (numbers, _, _) in block.items()}
    for n, q, other, ids, parts in _tiles(batches, block):
        cutoff = limits[n][q : q + other.shape[1]]
        share = np.nextafter(cutoff / SLICES, -np.inf)
        enough = np.zeros(other.shape, bool)
        for scores in parts:
            enough |= (scores >= share).astype(bool)
        row, query = np.nonzero(enough & other)
        total = _longs(parts[:, row, query].sum(axis=0))
        reached = (total >= np.nextafter(cutoff[query], -np.inf)).astype(bool)
        best[n].add(query[reached] + q, -total[reached], ids[row[reached]])
    yield from _rows(best, block)


def best_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Every query's ``k`` highest inner products as ``query_id``, ``rank``, ``vec_id`` and ``score`` (long).

    Both tables have ``vec_id`` and ``vector`` with whole numbers as components.
    Rows with a query's id are no candidates; ties go to the smaller id.  Copies
    of a row count once, as queries and as candidates; an id with several
    vectors gets a list for each.  Vectors meet
    only vectors of their own length.  Scores beyond 64 bits are shown as the
    nearest long.  Queries are taken in bounded blocks, two passes over the
    vectors for each.
    """
    spark, found = vectors.sparkSession, []
    schema = "query long, query_id long, vec_id long, score long"
    for block in query_blocks(queries):
        lists = vectors.mapInArrow(lambda batches, block=block: _gather(batches, block, k), schema)
        kth = first_ranks(lists, k, "largest").groupBy("query").agg(F.min("score").alias("score"), F.count(F.lit(1)).alias("n"))
        cutoffs = {row["query"]: row["score"] for row in kth.filter(F.col("n") == k).collect()}
        hits = vectors.mapInArrow(
            lambda batches, block=block, cutoffs=cutoffs: _collect(batches, block, k, cutoffs), schema
        )
        found.append(write_and_reread(first_ranks(hits, k, "largest").drop("query"), "products")[1])
    schema = "query_id long, rank int, vec_id long, score long"
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def whole_vectors(df: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``vec_id`` and ``vector`` with every component x as floor(scale * x); unusable vectors are left out."""
    usable = usable_vectors(df, key, vector, zero_allowed=True)
    # Spark's floor returns a long; a double keeps values beyond its range whole as well.
    scaled = F.transform("vector", lambda x: F.when(F.abs(x * scale) < _EXACT, F.floor(x * scale).cast("double")).otherwise(x * scale))
    return usable.select("vec_id", scaled.alias("vector"))


def best_products_of(df: DataFrame, key: str, vector: str, every: int, k: int, scale: int) -> DataFrame:
    """The ``k`` best other vectors by inner product for every vector whose id is divisible by ``every``."""
    vectors, _ = write_and_reread(whole_vectors(df, key, vector, scale), "whole-vectors")
    return best_inner_products(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
