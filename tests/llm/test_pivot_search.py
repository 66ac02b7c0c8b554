"""Pivot search against the scores of all pairs."""

import math
import random

import numpy as np

from plantstream.llm import pivot_search

SCHEMA = "vec_id long, embedding array<double>, score int"


def expected(rows, k):
    usable = [
        (n, i, [math.floor(1024 * x) for x in v])
        for n, (i, v, _) in enumerate(rows)
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for n, i, q in usable:
        if i % 5 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, x)), j) for m, j, x in usable if m != n)
            found += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scored[:k])]
    return sorted(found)


def search(spark, rows, k=10):
    docs = spark.createDataFrame(rows, SCHEMA)
    return sorted(map(tuple, pivot_search.search_products(docs, docs.vec_id % 5 == 0, k).collect()))


def test_matches_all_pairs_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(pivot_search, "VECTOR_BLOCK", 70)
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)], 1) for i in range(300)]
    rows += [(400 + i, rows[5][1], 1) for i in range(40)]  # one common vector
    rows += [(600, None, 1), (605, [0.1, None], 1), (610, [math.nan] * 8, 1), (615, [math.inf] * 8, 1)]
    rows += [(620, [], 1), (625, [5.0, -1.0], 1), (None, [1.0] * 8, 1), (5, rows[5][1], 2)]
    assert search(spark, rows) == expected(rows, 10)


def test_fewer_rows_than_asked_for(spark):
    assert search(spark, [(0, [1.0], 1), (1, [2.0], 1)]) == [(0, 1, 1, 1024 * 2048)]
    assert search(spark, [(0, [1.0], 1)]) == []
    assert search(spark, []) == []


def test_search_stops_before_all_rows_are_evaluated():
    rng = np.random.default_rng(1)
    x = rng.integers(-50, 50, (5000, 4))
    q = x[0]
    exact = (x @ q).astype(float)
    rows, scores, evaluated = pivot_search.best_products(q, x, exact + 10, np.arange(5000), 10)
    assert scores.tolist() == sorted((x @ q).tolist(), reverse=True)[:10]
    assert evaluated < 1000
