"""Find whole names in running text, by the words they consist of.

A word is a run of letters and digits.  A name is known by its core, from its first word
to its last, and by the signs around it: ``(Oak Labs)`` has the core ``oak labs``.  Runs
inside Spark tasks on Arrow batches, see ``pagemill.plans.mentions``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa

# In a group, so that a split keeps the words.
_WORD = re.compile(r"([^\W_]+)")

# Counts are returned in batches of about this many word runs.
BATCH_RUNS = 100_000


def plain(text: str) -> str:
    """Lower case, with single spaces between and none at the ends."""
    return " ".join(text.lower().split())


def split_names(names: pa.Array) -> pa.Array:
    """Each name's plain form, core, the signs before and after it, and its number of words."""
    rows = []
    for value in names.to_pylist():
        name = plain(value or "")
        words = [m.span() for m in _WORD.finditer(name)]
        start, end = (words[0][0], words[-1][1]) if words else (0, 0)
        rows.append({"name": name, "core": name[start:end], "before": name[:start], "after": name[end:], "words": len(words)})
    return pa.array(rows, pa.struct([(c, pa.string()) for c in ("name", "core", "before", "after")] + [("words", pa.int32())]))


def word_runs(text: str, lengths: list[int]) -> Iterator[tuple[str, str, str]]:
    """Every run of so many words, with the signs before and after it."""
    # Signs and words take turns; signs, which may be empty, come first and last.
    parts = _WORD.split(plain(text))
    # The end of the text counts as a sign that no name holds, so that nothing stands beyond it.
    parts[0], parts[-1] = "\n" + parts[0], parts[-1] + "\n"
    for length in lengths:
        for at in range(0, len(parts) - 2 * length, 2):
            yield "".join(parts[at + 1 : at + 2 * length]), parts[at], parts[at + 2 * length]


def count_runs(lengths: list[int]):
    """Counts the word runs of each page; ``cuts`` are the offsets where its text nodes begin."""

    run = pa.struct([("core", pa.string()), ("before", pa.string()), ("after", pa.string()), ("n", pa.int64())])

    def to_arrow(pages: list[Counter]) -> pa.Array:
        columns = [*zip(*chain.from_iterable(pages), strict=True)] or [(), (), ()]
        columns.append([n for runs in pages for n in runs.values()])
        values = [pa.array(column, field.type) for column, field in zip(columns, run, strict=True)]
        ends = pa.array([0, *accumulate(map(len, pages))], pa.int32())
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(values, fields=list(run)))

    def count(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, cuts in batches:
            pages, held = [], 0
            for text, places in zip(texts, cuts, strict=True):
                text, places = text.as_py() or "", [0, *(places.as_py() or ())]
                nodes = (text[start:end] for start, end in zip(places, [*places[1:], len(text)], strict=True) if start < end)
                pages.append(Counter(chain.from_iterable(word_runs(node, lengths) for node in nodes)))
                held += len(pages[-1])
                if held >= BATCH_RUNS:
                    yield to_arrow(pages)
                    pages, held = [], 0
            if pages or not len(texts):
                yield to_arrow(pages)

    return count
