from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagemill.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, k=5):
    rows = [(i, v) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    ids = np.array([i for i, _ in rows])
    unit = np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    out = {}
    for q in np.flatnonzero(ids % 10 == 0):
        scores = (unit @ unit[q]).round(12)
        out[int(ids[q])] = [int(ids[i]) for i in np.lexsort((ids, -scores)) if i != q][:k]
    return out


def search(spark, rows):
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).repartition(3)
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    return found


@pytest.mark.parametrize("size", [24, 64])
def test_recall(spark, size):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(size).tolist()) for i in range(600)]
    rows[5] = (5, None)
    rows[15], rows[20], rows[25] = (15, [0.0] * size), (20, [float("nan")] * size), (25, [None] * size)
    found, expected = search(spark, rows), brute_force(rows)
    hits = sum(len(set(found[q]) & set(near)) for q, near in expected.items())
    assert found.keys() == expected.keys()
    assert hits >= 0.95 * sum(map(len, expected.values()))


def test_copies_give_the_smallest_ids(spark):
    rng = np.random.default_rng(2)
    same = rng.standard_normal(64).tolist()
    rows = [(i, same) for i in range(40)] + [(100 + i, rng.standard_normal(64).tolist()) for i in range(30)]
    found = search(spark, rows)
    assert found[0] == [1, 2, 3, 4, 5]
    assert found[10] == found[30] == [0, 1, 2, 3, 4]


def test_few_and_no_vectors(spark):
    assert search(spark, [(0, [1.0, 0.0]), (1, [1.0, 0.1])]) == {0: [1]}
    assert search(spark, [(0, None)]) == {}


def test_all_others_answer_where_few_are_near(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.standard_normal(64).tolist()) for i in range(1, 6)]
    rows.append((10, (-np.sum([v for _, v in rows], axis=0)).tolist()))  # points away from all others
    assert search(spark, rows) == brute_force(rows)


def test_ties_of_different_vectors_go_to_the_smallest_ids(spark):
    rng = np.random.default_rng(6)
    one = rng.standard_normal(64).astype(np.float32)
    ids = rng.permutation(np.arange(1, 41)).tolist()
    rows = [(i, (one * 2.0**n).tolist()) for n, i in enumerate(ids)]
    found = search(spark, rows)
    assert found[10] == found[20] == found[40] == [1, 2, 3, 4, 5]
