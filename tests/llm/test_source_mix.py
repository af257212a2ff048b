from __future__ import annotations

from collections import defaultdict

from pagemill.llm.source_mix import mix_sources
from tests.llm.conftest import prose


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, cut what is above the limit, and share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s]}
        if not above:
            return target | share
        for s in above:
            target[s] = float(most * sizes[s])
            left -= target[s]
        free -= above
    return target


def test_targets_copies_and_repeatability(make_docs):
    rows = []
    for s, (source, n) in enumerate([("a", 20), ("b", 300), ("c", 150), ("é", 40), (None, 30), ("z", 5), ("n", 1)]):
        rows += [(1000 * s + i, " ".join(prose(1000 * s + i, 5 + i % 40)), source) for i in range(n)]
    rows += [(90001, None, "a"), (90002, "", "b"), (90003, "  ", "empty source")]
    texts = {r[0]: r[1] for r in rows}
    got = mix_sources(make_docs(rows)).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken == r.copies * r.size <= 3 * r.size
        assert r.size == len((texts[r.doc_id] or "").split())
    assert len(got) == len(rows)
    expected = expected_targets(sizes)
    for source, wanted in expected.items():
        assert abs(target[source] - wanted) < 1e-6
        assert abs(taken[source] - wanted) <= 25
    assert sorted(map(str, mix_sources(make_docs(rows[::-1])).collect())) == sorted(map(str, got))


def test_preference_raises_the_odds(make_docs):
    from pyspark.sql import functions as F

    rows = [(i, " ".join(prose(i, 10)), "ab"[i % 2]) for i in range(800)]
    liked = F.when(F.col("doc_id") % 4 == 1, 8.0)
    shares = mix_sources(make_docs(rows), preference=liked).filter("source = 'b'").groupBy(F.col("doc_id") % 4 == 1)
    low, high = (r[1] for r in shares.agg(F.avg("copies")).orderBy(F.col("((doc_id % 4) = 1)")).collect())
    assert high > low + 0.2


def test_empty_table(make_docs):
    assert mix_sources(make_docs([(1, "a", "s")]).limit(0)).count() == 0
