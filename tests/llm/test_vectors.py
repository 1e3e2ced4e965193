"""Vector searches against brute force, with unusable, repeated and tied vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabshift.llm.exact_search import search
from tabshift.llm.neighbours import neighbours

SCHEMA = "vec_id long, embedding array<double>, score string, packed int"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(11)
    return {i: v for i, v in enumerate(np.round(random.normal(size=(900, 12)), 3))} | {
        i: np.full(12, 0.25) for i in range(900, 930)}


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(2000, None), (2010, [1.0, None]), (2020, [float("nan")] * 12), (2030, [float("inf")] * 12), (None, [1.0] * 12)]
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(5, vectors[5].tolist())] + odd
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(3)


def top(scores: dict[int, float], k: int) -> list[int]:
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


def test_exact_search_equals_brute_force(table, vectors):
    rows = search(table, F.col("vec_id") % 10 == 0, k=7).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(64 * v).astype(int) for i, v in vectors.items()}
    for q in range(0, 930, 10):
        scores = {i: int(whole[q] @ v) for i, v in whole.items() if i != q}
        assert [(r["vec_id"], r["score"]) for r in rows if r["query_id"] == q] == [(i, scores[i]) for i in top(scores, 7)]


def test_exact_search_of_large_components(spark):
    """Scores close to the end of 64 bits, many of them tied."""
    random = np.random.default_rng(4)
    whole = {i: [int(x) for x in v] for i, v in enumerate(random.integers(-3, 4, (400, 3)) * 500_000_000)} | {
        400: [2**32, 0, 0], 410: [1, 1, 0]}
    table = spark.createDataFrame([(i, [float(x) for x in v], "", 0) for i, v in whole.items()], SCHEMA)
    rows = search(table, F.col("vec_id") % 10 == 0, k=7, scale=1.0).orderBy("query_id", "rank").collect()
    for q in range(0, 411, 10):
        scores = {i: sum(a * b for a, b in zip(whole[q], v)) for i, v in whole.items() if i != q}
        assert max(map(abs, scores.values())) < 2**63
        assert [(r["vec_id"], r["score"]) for r in rows if r["query_id"] == q] == [(i, scores[i]) for i in top(scores, 7)]


def test_neighbours_find_nearly_all_and_score_exactly(table, vectors):
    rows = neighbours(table, F.col("vec_id") % 10 == 0, k=5).collect()
    found = 0
    for q in range(0, 930, 10):
        cosine = {i: float(vectors[q] @ v / np.linalg.norm(vectors[q]) / np.linalg.norm(v)) for i, v in vectors.items() if i != q}
        mine = {r["vec_id"]: r["score"] for r in rows if r["query_id"] == q}
        assert len(mine) == 5 and all(abs(cosine[i] - s) < 1e-12 for i, s in mine.items())
        found += len(set(mine) & set(top({i: round(c, 12) for i, c in cosine.items()}, 5)))
    assert found >= 0.9 * 5 * 93


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], "", 0), (10, [1.0], "", 0), (20, [0.0, 0.0], "", 0)], SCHEMA)
    assert search(few, F.col("vec_id") % 10 == 0, k=5).count() == 6
    assert neighbours(few, F.col("vec_id") % 10 == 0, k=5).count() == 2
    assert search(few.limit(0), F.lit(True), k=5).count() == 0
    assert neighbours(few.limit(0), F.lit(True), k=5).count() == 0
