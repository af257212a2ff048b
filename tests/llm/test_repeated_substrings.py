from __future__ import annotations

import random

import numpy as np
import pytest

from pagemill.llm import repeated_substrings
from pagemill.llm.repeated_substrings import COVER, PERIOD, remove_repeated_substrings


def kept_by_brute_force(rows, length=50):
    texts = [(i, (text or "").encode()) for i, text in rows]
    first = {}
    for i, text in texts:
        for at in range(len(text) - length + 1):
            part = text[at : at + length]
            first[part] = min(first.get(part, float("inf")), float("inf") if i is None else i)
    out = []
    for i, text in texts:
        own = float("inf") if i is None else i
        cut = {at + k for at in range(len(text) - length + 1) if first[text[at : at + length]] < own for k in range(length)}
        spans = [(at, next(e for e in range(at, len(text) + 1) if e not in cut) - at) for at in sorted(cut) if at - 1 not in cut]
        out.append((i, len(text), len(cut), spans, bytes(b for at, b in enumerate(text) if at not in cut)))
    return sorted(out, key=str)


def kept(docs):
    rows = remove_repeated_substrings(docs).collect()
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, [tuple(s) for s in r.spans], bytes(r.kept)) for r in rows), key=str)


def letters(seed: int, size: int) -> str:
    return "".join(random.Random(seed).choices("abcdefgh é", k=size))


def test_every_shift_leads_into_the_sample():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_overlapping_parts_are_merged():
    def merged(*parts):
        starts, ends = np.array(parts, dtype=np.int64).reshape(-1, 2).T
        return [(int(a), int(b)) for a, b in zip(*repeated_substrings._merged(starts, ends), strict=True)]

    assert merged((70, 80), (0, 50), (3, 10), (13, 63), (63, 65), (66, 67)) == [(0, 65), (66, 67), (70, 80)]
    assert merged((5, 9), (5, 7)) == [(5, 9)]
    assert merged() == []


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_equals_brute_force_at_every_alignment(make_docs, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_substrings, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeated_substrings, "BUCKET_BYTES", 1000)
    passage = letters(1, 55)
    rows = [(i, letters(100 + i, i) + passage[i % 7 :] + letters(200 + i, 9)) for i in range(30)]
    rows += [
        (50, "=" * 300),
        (51, "=" * 49),
        (52, "-" + "=" * 70 + "-"),
        (53, letters(3, 80) * 2),  # repeats only itself
        (54, letters(4, 50)),
        (55, letters(4, 50)),
        (56, letters(5, 49)),
        (57, letters(5, 49)),
        (58, None),
        (59, ""),
        (60, letters(6, 60) + "|" + letters(7, 60)),
        (61, letters(7, 60) + letters(6, 60)),
        (62, letters(8, 70)),
        (62, letters(8, 70)),
        (None, letters(8, 70)),
        (None, letters(9, 70)),
        (None, letters(9, 70)),
        (-5, letters(6, 55)),
    ]
    assert kept(make_docs(rows)) == kept_by_brute_force(rows)


def test_a_text_longer_than_a_block_and_an_empty_table(make_docs):
    long = letters(10, 2_500_000)
    rows = [(1, long), (2, "x" + long[1_000_000:1_000_100] + "y"), (3, long[:-1])]
    got = {i: (removed, spans) for i, _, removed, spans, _ in kept(make_docs(rows))}
    size = len(long[:-1].encode())
    assert got == {1: (0, []), 2: (len(long[1_000_000:1_000_100].encode()), [(1, len(long[1_000_000:1_000_100].encode()))]), 3: (size, [(0, size)])}
    assert kept(make_docs(rows).limit(0)) == []
