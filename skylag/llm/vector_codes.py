"""Approximate nearest neighbours with randomly rotated one-bit codes.

A vector is shifted by the corpus centre, scaled to length one and rotated at
random; the signs of its components are its code.  The inner product with a
rotated query, divided by how well the code matches its own vector, estimates
the true one, with a known error.  Only vectors whose best possible distance
reaches the current best list are compared exactly.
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

# Width of the error bound in standard deviations of the estimate.
ERROR_WIDTH = 3.0
_PAIRS_AT_ONCE = 1 << 15


def rotation(dimensions: int, seed: int = 11) -> np.ndarray:
    """A random rotation, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def centres(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The mean vector for each vector length."""
    parts = vectors.select(F.size("vector").alias("n"), F.posexplode("vector"))
    means: dict[int, np.ndarray] = {}
    for row in parts.groupBy("n", "pos").agg(F.avg("col").alias("mean")).collect():
        means.setdefault(row["n"], np.zeros(row["n"]))[row["pos"]] = row["mean"]
    return means


def build_index(df: DataFrame, key: str, vector: str) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """One row per usable vector, written to the shared checkpoint folder, and the centres used.

    Columns: ``vec_id``, ``vector``, ``code`` (packed signs), ``norm`` (distance
    from the centre) and ``match`` (inner product of the code with its vector).
    Null vectors, zero vectors and those with null or non-finite components are left out.
    """
    vectors = usable_vectors(df, key, vector, zero_allowed=False)
    means = centres(vectors)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, matrix in matrices(batch.column("vec_id"), batch.column("vector")):
                turned = (matrix - means[matrix.shape[1]]) @ rotation(matrix.shape[1])
                norm = np.linalg.norm(turned, axis=1)
                match = np.abs(turned).sum(axis=1) / np.maximum(norm, 1e-300) / np.sqrt(matrix.shape[1])
                codes = np.packbits(turned > 0, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids),
                        batch.column("vector").take(pa.array(rows)),
                        pa.array([c.tobytes() for c in codes], pa.binary()),
                        pa.array(norm),
                        pa.array(match),
                    ],
                    ["vec_id", "vector", "code", "norm", "match"],
                )

    schema = "vec_id long, vector array<double>, code binary, norm double, match double"
    return write_and_reread(vectors.mapInArrow(encode, schema), "vector-codes")[0], means


def _search(
    batch: pa.RecordBatch, queries: np.ndarray, ids: np.ndarray, centre: np.ndarray, best: BestLists, first: int
) -> None:
    """Compare the rows of ``batch`` with ``queries`` of the same length; ``best`` numbers them from ``first``."""
    dimensions = queries.shape[1]
    _, vec_ids, vectors = next(matrices(batch.column("vec_id"), batch.column("vector")))
    codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(vec_ids), -1)
    signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    norm, match = (batch.column(c).to_numpy()[:, None] for c in ("norm", "match"))
    match = np.maximum(match, 1e-12)
    turned = (queries - centre) @ rotation(dimensions)
    length = np.linalg.norm(turned, axis=1)
    unit = (turned / np.maximum(length, 1e-300)[:, None]).astype(np.float32)
    estimate = signs @ unit.T / np.sqrt(dimensions) / match
    error = ERROR_WIDTH * np.sqrt(np.maximum(1 - match**2, 0) / match**2 / max(dimensions - 1, 1))
    middle = norm**2 + length**2 - 2 * norm * length * estimate
    margin = 2 * norm * length * error + 1e-6 * (norm**2 + length**2)
    upper = middle + margin
    different = np.unique(vec_ids, return_index=True)[1]
    if len(different) > best.k:
        # One of the k + 1 smallest may be the query itself; copies of a row count once.
        reach = np.partition(upper if len(different) == len(vec_ids) else upper[different], best.k, axis=0)[best.k]
    else:
        reach = upper.max(axis=0)
    reach = np.minimum(reach, best.worst[first : first + len(ids)] ** 2 * (1 + 1e-9))
    row, query = np.nonzero((middle - margin <= reach) & (vec_ids[:, None] != ids))
    distances = [
        np.sqrt(((vectors[row[i : i + _PAIRS_AT_ONCE]] - queries[query[i : i + _PAIRS_AT_ONCE]]) ** 2).sum(axis=1))
        for i in range(0, len(row), _PAIRS_AT_ONCE)
    ]
    if distances:
        best.add(query + first, np.concatenate(distances), vec_ids[row])


def nearest(index: DataFrame, means: dict[int, np.ndarray], queries: DataFrame, k: int) -> DataFrame:
    """Every query's ``k`` nearest indexed vectors by Euclidean distance, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` are rows of the index; rows with a query's id are no candidates,
    and ties go to the smaller id.  Copies of a row count once, as queries and as
    candidates; an id with several vectors gets a list for each.  Distances are exact, the choice of what to
    compare rests on the codes.  Vectors meet only vectors of their own length.
    """
    spark, found = index.sparkSession, []
    for block in query_blocks(queries.select("vec_id", "vector")):

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            best = {n: BestLists(len(ids), k) for n, (_, ids, _) in block.items()}
            for batch in batches:
                for rows, _, matrix in matrices(batch.column("vec_id"), batch.column("vector")):
                    n = matrix.shape[1]
                    for at in range(0, len(rows) if n in block else 0, ROWS_AT_ONCE):
                        part = batch.take(pa.array(rows[at : at + ROWS_AT_ONCE]))
                        _, ids, vectors = block[n]
                        for q in range(0, len(ids), QUERIES_AT_ONCE):
                            asked = slice(q, q + QUERIES_AT_ONCE)
                            _search(part, vectors[asked], ids[asked], means[n], best[n], q)
            for n, (numbers, ids, _) in block.items():
                asked = best[n].query
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[asked]), pa.array(ids[asked]), pa.array(best[n].id), pa.array(best[n].score)],
                    ["query", "query_id", "vec_id", "score"],
                )

        hits = index.mapInArrow(search, "query long, query_id long, vec_id long, score double")
        found.append(write_and_reread(first_ranks(hits, k, "smallest").drop("query"), "nearest")[1])
    schema = "query_id long, rank int, vec_id long, score double"
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def nearest_neighbours(df: DataFrame, key: str, vector: str, every: int, k: int) -> DataFrame:
    """The ``k`` nearest other vectors of every vector whose id is divisible by ``every``."""
    index, means = build_index(df, key, vector)
    return nearest(index, means, index.filter(F.col("vec_id") % every == 0), k)
