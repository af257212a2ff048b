from __future__ import annotations

from pagemill.llm import near_duplicates
from pagemill.llm.near_duplicates import join_near_duplicates
from tests.llm.conftest import prose


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], first[group[i]], links[i]) for i in range(len(rows)))


def edited(words, *places):
    return " ".join(f"edited{places}".replace(" ", "") if i in places else w for i, w in enumerate(words))


def cases():
    base, rows = prose(1, 120), []
    # a large group of near copies, each with one or two words of its own
    rows += [(i, edited(base, i, i + 40) if i % 2 else edited(base, i)) for i in range(60)]
    rows += [(100 + i, " ".join(prose(2, 80))) for i in range(8)]
    rows += [(200 + i, " ".join(prose(300 + i, 70))) for i in range(20)]
    rows += [(300, "one two"), (301, "one  two\n"), (302, "one two three"), (303, None), (304, ""), (305, " ")]
    return rows


def test_equals_brute_force(make_docs):
    rows = cases()
    got = join_near_duplicates(make_docs(rows)).select("doc_id", "class_id", "n_links")
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_clusters_larger_than_a_block(make_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 4)
    rows = cases()
    got = join_near_duplicates(make_docs(rows)).select("doc_id", "class_id", "n_links")
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_null_ids_repeated_rows_and_empty_table(make_docs):
    text = " ".join(prose(3, 30))
    got = join_near_duplicates(make_docs([(None, text), (5, text), (5, text)])).select("doc_id", "class_id", "n_links")
    assert sorted(map(tuple, got.collect()), key=str) == [(5, 5, 2), (5, 5, 2), (None, 5, 2)]
    assert join_near_duplicates(make_docs([(1, "a")]).limit(0)).count() == 0
