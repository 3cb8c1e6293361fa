"""Top-k search compared with scoring every pair."""

import math

import numpy as np

from lendlens.llm.top_products import scaled_components, top_products

SCHEMA = "vec_id long, embedding array<float>, label int, part int, slice int"


def brute_force(rows, k):
    vectors = {}
    for vec_id, values, *_ in rows:
        if vec_id is not None and values is not None and all(x is not None and math.isfinite(x) for x in values):
            vectors[vec_id] = max(vectors.get(vec_id, []), [math.floor(64 * float(np.float32(x))) for x in values])
    found = set()
    for query in (q for q in vectors if q % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query]
        found |= {(query, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])}
    return found


def search(spark, rows, k):
    found = top_products(scaled_components(spark.createDataFrame(rows, SCHEMA)), "vec_id % 20 = 0", k)
    return [tuple(row) for row in found.collect()]


def test_finds_what_scoring_every_pair_finds(spark, monkeypatch):
    monkeypatch.setattr("lendlens.llm.top_products.LEAST_VALUES", 512)
    random = np.random.default_rng(1)
    rows = [(k, random.normal(0, 0.1, 12).tolist(), 0, 1, 2) for k in range(700)]
    rows += [(k, rows[3][1], 0, 1, 2) for k in range(700, 790)]  # ties
    found = search(spark, rows, 20)
    assert set(found) == brute_force(rows, 20) and len(found) == 40 * 20


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, -1.0]), (1, None), (2, [None, 1.0]), (3, [nan, 1.0]), (4, [1.0, inf]), (5, []), (6, [0.5])]
    rows += [(None, [1.0, 1.0]), (7, [9e3, 1.0]), (8, [-0.01, 0.01]), (8, [-0.01, 0.01]), (20, [-3e8, 2.0, 1.0])]
    rows = [(*row, None, None, None) for row in rows]
    found = search(spark, rows, 20)
    assert set(found) == brute_force(rows, 20) and len(found) == 2 * 5


def test_scores_beyond_64_bits_stay_at_the_limit(spark):
    found = search(spark, [(0, [3e38], 0, 0, 0), (1, [3e38], 0, 0, 0), (2, [-3e38], 0, 0, 0)], 20)
    assert [row[2:] for row in sorted(found)] == [(1, 2**63 - 1), (2, -(2**63) + 1)]


def test_empty_table(spark):
    assert search(spark, [], 20) == []
