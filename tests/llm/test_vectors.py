"""Vector searches against all distances and all products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from skylag.llm import inner_products, vector_codes

SCHEMA = "vec_id long, embedding array<float>, rank int"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((12, 24))
    values = (centres[draw.integers(0, 12, 3000)] + 0.4 * draw.standard_normal((3000, 24))).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(values)]
    # Ties, a zero vector, nulls and values that are no numbers.
    rows += [(5000, rows[50][1], 0), (5001, rows[50][1], 0), (5050, [0.0] * 24, 0), (5100, None, 0)]
    rows += [(5150, [None] + [1.0] * 23, 0), (5200, [math.nan] * 24, 0), (5250, [math.inf] + [1.0] * 23, 0)]
    return rows


def usable(rows, zero_allowed):
    kept = [(i, np.array(v, float)) for i, v, _ in rows if v is not None and None not in v and np.isfinite(v).all()]
    return [(i, v) for i, v in kept if zero_allowed or v.any()]


def best(rows, score, every, k):
    out = []
    ids, matrix = np.array([i for i, _ in rows]), np.stack([v for _, v in rows])
    for query, vector in rows:
        if query % every == 0:
            scores = score(matrix, vector)
            order = [j for j in np.lexsort((ids, scores)) if ids[j] != query][:k]
            out += [(query, rank + 1, int(ids[j]), scores[j]) for rank, j in enumerate(order)]
    return out


def test_nearest_vectors_are_found(spark, vectors):
    table = spark.createDataFrame(vectors, SCHEMA).repartition(4)
    found = sorted(map(tuple, vector_codes.nearest_neighbours(table, "vec_id", "embedding", 50, 10).collect()))
    expected = best(usable(vectors, False), lambda m, v: np.sqrt(((m - v) ** 2).sum(axis=1)), 50, 10)
    assert len(found) == len(expected)
    hits = {(q, i) for q, _, i, _ in found} & {(q, i) for q, _, i, _ in expected}
    assert len(hits) >= 0.95 * len(expected)
    exact = {(q, i): s for q, _, i, s in best(usable(vectors, False), lambda m, v: np.sqrt(((m - v) ** 2).sum(axis=1)), 50, 3100)}
    assert all(math.isclose(s, exact[q, i], rel_tol=1e-12) for q, _, i, s in found)


def test_best_products_are_exact(spark, vectors):
    table = spark.createDataFrame(vectors, SCHEMA).repartition(4)
    found = sorted(map(tuple, inner_products.best_products_of(table, "vec_id", "embedding", 50, 10, 1024).collect()))
    whole = [(i, np.floor(v * 1024).astype(np.int64)) for i, v in usable(vectors, True)]
    assert found == [(q, r, i, -int(s)) for q, r, i, s in sorted(best(whole, lambda m, v: -(m @ v), 50, 10))]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0], 0)], [(0, [1.0, 2.0], 0), (3, [2.0, 2.0], 0), (4, None, 0)]])
def test_few_vectors(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    for found in (
        vector_codes.nearest_neighbours(table, "vec_id", "embedding", 100, 10),
        inner_products.best_products_of(table, "vec_id", "embedding", 100, 10, 1024),
    ):
        assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found.collect()] == [(0, 1, 3)] * (len(rows) > 1)


def test_copies_of_rows_count_once_and_every_vector_of_an_id_is_asked(spark):
    draw = np.random.default_rng(4)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(draw.standard_normal((300, 8)).astype(np.float32))]
    other = (100, draw.standard_normal(8).astype(np.float32).tolist(), 0)
    once = spark.createDataFrame([*rows, other], SCHEMA)
    copied = spark.createDataFrame([*rows * 2, *rows[:1] * 12, other], SCHEMA).repartition(3)
    for search in (
        lambda t: vector_codes.nearest_neighbours(t, "vec_id", "embedding", 100, 10),
        lambda t: inner_products.best_products_of(t, "vec_id", "embedding", 100, 10, 1024),
    ):
        found = sorted((r["query_id"], r["rank"], r["vec_id"], round(r["score"], 9)) for r in search(copied).collect())
        assert found == sorted((r["query_id"], r["rank"], r["vec_id"], round(r["score"], 9)) for r in search(once).collect())
        assert [q for q, *_ in found] == [0] * 10 + [100] * 20 + [200] * 10
        assert len({i for q, _, i, _ in found if q == 0}) == 10
