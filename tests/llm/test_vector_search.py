"""Nearest vectors against brute force on made-up vectors: recall, exact scores, ties, odd rows."""

from __future__ import annotations

import numpy as np

from glowcart.llm.vector_search import nearest, visits


def test_cells_come_by_rising_distance():
    rng = np.random.default_rng(1)
    first, second = rng.random(9), rng.random(7)
    found = list(visits(first, second))
    sums = [first[i] + second[j] for i, j in found]
    assert len(set(found)) == 63 and sums == sorted(sums)


def test_recall_and_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 12)) + 2 * rng.standard_normal((20, 12))[rng.integers(0, 20, 3000)]
    vectors[100:200] = vectors[50]  # one hundred copies
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(3)
    got = nearest(rows, rows.where("vec_id % 50 = 0")).collect()
    hits = 0
    for query in range(0, 3000, 50):
        score = (vectors * vectors[query]).sum(axis=1) / np.linalg.norm(vectors, axis=1) / np.linalg.norm(vectors[query])
        true = sorted((k for k in range(3000) if k != query), key=lambda k: (-round(score[k], 12), k))[:5]
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and all(abs(r.score - score[r.vec_id]) < 1e-12 for r in own)
        hits += len(set(true) & {r.vec_id for r in own})
        if query in (50, 100, 150):
            assert [r.vec_id for r in own] == [k for k in (50, 100, 101, 102, 103, 104) if k != query][:5]
    assert hits >= 0.9 * 5 * 60


def test_every_query_finds_enough_rows_among_many_copies(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([np.repeat(rng.standard_normal((300, 16)), 10, axis=0), rng.standard_normal((60, 16))])
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(3)
    found = nearest(rows, rows.where("vec_id % 5 = 0")).groupBy("query_id").count().collect()
    assert len(found) == len(vectors) // 5 and {r["count"] for r in found} == {5}


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, None, 2), (2, [0.0, 0.0], 3), (3, [nan, 1.0], 4), (4, [None, 1.0], 5), (5, [inf, 1.0], 6), (6, [1.0], 7), (7, [2.0, 0.1], 8), (None, [1.0, 1.0], 9), (50, [0.0, 3.0], 10)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    got = sorted((r.query_id, r["rank"], r.vec_id) for r in nearest(vectors, vectors).collect())
    assert got == [(0, 1, 7), (0, 2, 50), (7, 1, 0), (7, 2, 50), (50, 1, 7), (50, 2, 0)]
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0
