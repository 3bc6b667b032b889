"""Vector searches against a full scan, with copies, ties and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest

from churnflow.llm.exact_search import highest_inner_products
from churnflow.llm.tree_search import nearest_by_cosine

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, score STRING"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(1)
    centres = random.normal(size=(12, 16))
    rows = (centres[random.integers(0, 12, 1500)] + 0.4 * random.normal(size=(1500, 16))).astype(np.float32)
    rows[300:700] = rows[50]  # one much repeated vector
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), None, "clash") for i, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(2000 + 50 * i, v, None, None) for i, v in enumerate(odd)] + [(None, vectors[0].tolist(), 1, "")]
    return spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(4)


def expected(scores: np.ndarray, query: int) -> list[int]:
    scores = scores.astype(np.float64)
    scores[query] = -np.inf
    return np.lexsort((np.arange(len(scores)), -scores))[:5].tolist()


def test_exact_search_equals_a_full_scan(table, vectors):
    values = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    found = highest_inner_products(table).orderBy("query_id", "rank").collect()
    want = [(q, n, v, int(values[q] @ values[v])) for q in range(0, 1500, 50) for n, v in enumerate(expected(values @ values[q], q), 1)]
    assert [tuple(r) for r in found] == want


def test_tree_search_finds_most_neighbours(table, vectors):
    wide = vectors.astype(np.float64)
    found = nearest_by_cosine(table).collect()
    assert len(found) == 150
    hits = sum(r.vec_id in expected(np.round(wide @ wide[r.query_id], 12), r.query_id) for r in found)
    assert hits >= 0.9 * len(found)
    for r in found:
        a, b = wide[r.query_id], wide[r.vec_id]
        assert r.score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (1, [1.0, 1.0], 1, ""), (2, [0.0, 0.0], 1, "")], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest_by_cosine(few).collect()] == [(0, 1)]
    assert [(r.vec_id, r.score) for r in highest_inner_products(few).orderBy("rank").collect()] == [(1, 65536), (2, 0)]
    assert nearest_by_cosine(few.limit(0)).count() == highest_inner_products(few.limit(0)).count() == 0
