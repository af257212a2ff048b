"""A word lexicon as a minimal acyclic transducer in one memory-mapped array.

Sorted words are compiled into an automaton in which equal endings share their states.
Each arc carries the number of words that come before it, so the sum along a word's
path is the word's place in sorted order, which points to its output ids.
"""

from __future__ import annotations

import io

import numpy as np


def compile_lexicon(outputs: dict[bytes, list[int]]) -> bytes:
    """The lexicon of words and their output ids, as the content of an ``.npy`` file."""
    words = sorted(w for w in outputs if w)
    states: dict[tuple, int] = {}
    path: list[list] = [[False]]

    def close(depth: int, word: bytes) -> None:
        while len(path) > depth + 1:
            state = states.setdefault(tuple(path.pop()), len(states))
            path[-1].append((word[len(path) - 1], state))

    last = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(shared, last)
        path.extend([False] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(0, last)
    root = states.setdefault(tuple(path[0]), len(states))

    below = np.zeros(len(states), dtype=np.int64)
    keys, targets, skips = [], [], []
    for (final, *arcs), state in states.items():
        count = int(final)
        for label, target in arcs:
            keys.append(state * 256 + label)
            targets.append(target)
            skips.append(count)
            count += below[target]
        below[state] = count
    bounds = np.cumsum([0, *(len(outputs[w]) for w in words)])
    sections = [keys, targets, skips, [s[0] for s in states], bounds, [i for w in words for i in outputs[w]]]
    head = [root, *np.cumsum([8, *map(len, sections)])]
    file = io.BytesIO()
    np.save(file, np.concatenate([np.asarray(x, dtype=np.int64) for x in (head, *sections)]))
    return file.getvalue()


class Lexicon:
    """Looks up many words at once in a compiled lexicon."""

    def __init__(self, path: str):
        data = np.load(path, mmap_mode="r")
        self.root, bounds = int(data[0]), data[1:8]
        parts = [data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.keys, self.targets, self.skips, self.final, self.bounds, self.ids = parts

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each (not empty) word data[start:end] in the lexicon, or -1."""
        if not len(self.keys):
            return np.full(len(starts), -1)
        place = np.zeros(len(starts), dtype=np.int64)
        state = np.full(len(starts), self.root, dtype=np.int64)
        active, step = np.arange(len(starts)), 0
        while len(active):
            wanted = state[active] * 256 + data[starts[active] + step]
            arc = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[arc] == wanted
            place[active[~found]] = -1
            active, arc = active[found], arc[found]
            place[active] += self.skips[arc]
            state[active] = self.targets[arc]
            step += 1
            active = active[ends[active] - starts[active] > step]
        place[(place >= 0) & (self.final[state] == 0)] = -1
        return place
