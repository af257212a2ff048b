from __future__ import annotations

import re
from collections import Counter

from pagemill.llm.repeated_passages import COVER, PERIOD, remove_repeated_passages
from tests.llm.conftest import prose


def kept_by_brute_force(rows, window=35):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(rows, words, strict=True):
        cut = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        out.append((doc_id, len(w), len(cut), " ".join(x for i, x in enumerate(w) if i not in cut)))
    return sorted(out, key=str)


def test_every_shift_has_an_aligned_anchor():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_equals_brute_force_at_every_alignment(make_docs):
    passage = prose(1, 36)
    rows = [(i, " ".join(prose(100 + i, i) + passage + prose(200 + i, 5))) for i in range(25)]
    rows += [
        (30, " ".join(prose(9, 34))),
        (31, " ".join(prose(9, 34))),
        (32, "\n\t".join(prose(8, 35))),
        (33, " ".join(prose(8, 35))),
        (34, " ".join(["same"] * 60)),
        (35, " ".join(prose(7, 40) + ["between"] + prose(7, 40))),
        (36, None),
        (37, ""),
        (38, " \n "),
        (39, "nbsp stays \x1c inside"),
        (None, " ".join(prose(6, 50))),
        (None, " ".join(prose(5, 50))),
        (40, " ".join(prose(4, 50))),
        (40, " ".join(prose(4, 50))),
    ]
    got = remove_repeated_passages(make_docs(rows)).select("doc_id", "kept.n_words", "kept.n_removed", "kept.text")
    assert sorted(map(tuple, got.collect()), key=str) == kept_by_brute_force(rows)


def test_other_columns_and_empty_table(make_docs, spark):
    docs = make_docs([(1, "a b")]).withColumnRenamed("source", "places")
    assert remove_repeated_passages(docs).columns == ["doc_id", "text", "places", "kept"]
    assert remove_repeated_passages(make_docs([(1, "a")]).limit(0)).count() == 0
