from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from pagemill.llm.quality_rules import apply_quality_rules, features, fit, signals, train
from pagemill.llm.words import TextWords
from tests.llm.conftest import prose


def brute_signals(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)]


def test_signals_equal_brute_force():
    texts = [
        "a b c a b c", "x\ny\nx\n x\n\n\n", None, "", "\n", "é# *ü\né# *ü", "a b\n", "a b", "end\n\nend", "ab\n", "ab",
        " ".join(["w"] * 7), "one\r\none\r\none",
    ]
    got = np.stack(signals(TextWords(pa.array(texts))), axis=1)
    assert got.tolist() == [brute_signals(t) for t in texts]


def labelled(first, n):
    """Made-up prose, and every third text in capitals with symbols between the words."""
    rows = []
    for i in range(first, first + n):
        words = prose(i, 80)
        rows.append((i, " ### ".join(words).upper() if i % 3 == 0 else " ".join(words)))
    return rows


def test_held_out_accuracy_and_verdicts(make_docs, spark):
    rows = labelled(0, 300)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i, _ in rows] + [(None, 1), (7777, None)], "doc_id long, quality int")
    model = train(make_docs(rows), labels)
    others = [*labelled(1000, 150), (1, None), (2, "too short"), (4, "again and " * 60)]
    judged = {r.doc_id: r.quality for r in apply_quality_rules(make_docs(others), model).collect()}
    right = [judged[i].kept == (i % 3 != 0) for i in range(1000, 1150)]
    assert np.mean(right) > 0.97
    assert all(judged[i].base_failed and not judged[i].kept for i in (1, 2, 4))


def test_nothing_to_learn_from():
    rows = features(TextWords(pa.array(["some text", "other text"] * 5)))
    assert (fit(rows, np.zeros(10)).low_quality(rows) < 1e-6).all()
