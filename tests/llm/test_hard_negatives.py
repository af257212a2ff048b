from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from pagemill.llm import hard_negatives
from pagemill.llm.hard_negatives import mine_hard_negatives, reaching_pairs

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows):
    usable = {}
    for i, v, label in rows:
        if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = ([math.floor(256 * float(np.float32(x))) for x in v], label)
    out = []
    for a, (v, label) in usable.items():
        if a % 10:
            continue
        scored = sorted((-sum(p * q for p, q in zip(v, w)), i, other) for i, (w, other) in usable.items() if i != a)
        for best, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and 50 * -best <= 100 * -s[0] <= 95 * -best][:3]
            out += [(a, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(window, 1)]
    return sorted(out)


def mined(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))


def test_equals_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((4, 20))
    rows = [(i, (centres[i % 4] + rng.standard_normal(20)).tolist(), int(rng.integers(3))) for i in range(300)]
    rows[10], rows[20], rows[31] = (10, None, 1), (20, [float("nan")] * 20, 1), (31, [None] * 20, 1)
    rows[40], rows[51] = (40, rows[40][1], None), (None, rows[51][1], 1)
    rows[60] = (60, [0.0] * 20, 1)
    rows += [(1000 + i, rows[70][1], i % 3) for i in range(40)]  # copies tie
    expected = brute_force(rows)
    assert len(expected) > 100
    assert mined(spark, rows) == expected


def test_pairs_that_reach_a_threshold():
    rng = np.random.default_rng(2)
    stored = np.floor(rng.standard_normal((200, 30)) * np.linspace(200, 1, 30))
    asked = np.floor(rng.standard_normal((9, 30)) * 100)
    every = asked @ stored.T
    for share in (0.999, 0.9, 0.5):
        least = np.quantile(every, share, axis=1)
        row, column, score = reaching_pairs(asked, stored, least)
        assert set(zip(row, column, score)) == {(i, j, every[i, j]) for i, j in zip(*np.nonzero(every >= least[:, None]))}


def test_few_rows_and_an_empty_table(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, [1.0, 0.0], 1)]) == []
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9, 0.0], 2), (3, [0.2, 0.0], 2)]
    assert mined(spark, rows) == [(0, 1, 1, 2, 65536, 58880)]


def test_other_columns_may_have_the_same_names(spark):
    rows = [(i, [1.0 - i / 10, 0.1], i % 2) for i in range(8)]
    table = spark.createDataFrame(rows, SCHEMA)
    extra = table.withColumns({"id": F.lit("x"), "window": F.lit("y"), "vector": F.lit("z")})
    assert sorted(map(tuple, mine_hard_negatives(extra, F.col("vec_id") == 0).collect())) == mined(spark, rows)
