"""Words of whole texts as numpy arrays, for the stages that run on Arrow batches.

A word is a run of characters other than ASCII white space.  Words are compared by
64-bit hashes that are computed for a whole piece of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are worked on in pieces of about this many bytes, which bounds a worker's
# memory; a single longer text is a piece of its own.
PIECE_BYTES = 2 << 20

# Sums over powers can't tell some long sequences apart, such as two letters in Thue-Morse
# order and the same with the letters swapped.  From this length on, digests are used.
LONG_BYTES = 256

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def pieces(
    batch: pa.RecordBatch, column: str, size: int = PIECE_BYTES, rows: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive runs of rows holding about ``size`` bytes of text.

    ``rows`` bounds the rows of a run, for work that needs memory for each row.
    """
    ends = _offsets(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[start] + size, side="right")) - 1
        stop = max(min(stop, start + (rows or stop)), start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(texts.type)
    raw = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32) if len(texts) else np.zeros(1)
    return raw[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts, and where each text starts and the last one ends."""
    offsets = _offsets(texts)
    data = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@lru_cache(maxsize=4)
def byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)


def _make_powers(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and the powers of its inverse."""
    base = (0x9E3779B97F4A7C15 + 8 * seed * 0x632BE59BD9B4E019) % 2**64 | 5
    out = []
    for value in (base, pow(base, -1, 2**64)):
        factors = np.full(size, value, dtype=np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors))
    return out[0], out[1]


@lru_cache(maxsize=2)
def _piece_powers(seed: int) -> tuple[np.ndarray, np.ndarray]:
    return _make_powers(PIECE_BYTES + 1, seed)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (so that every bit depends on every bit)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def digest(values: np.ndarray, seed: int = 0) -> int:
    return int.from_bytes(blake2b(values.tobytes(), digest_size=8, salt=bytes([seed])).digest(), "little")


class RangeHashes:
    """Hashes of the value sequences values[start:end], from one running sum."""

    def __init__(self, values: np.ndarray, seed: int = 0):
        # Only a text that is a piece of its own can be longer.
        small = len(values) <= PIECE_BYTES
        powers, self.inverses = _piece_powers(seed) if small else _make_powers(len(values) + 1, seed)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers[: len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


class TextWords:
    """The words of an array of texts, in order; a null text has none."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = text_bytes(texts)
        inside = ~_SPACE[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.text_bounds[(self.text_bounds > 0) & (self.text_bounds < len(self.data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        #: words of text i are those from bounds[i] up to bounds[i + 1]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """Each word's place in its text, from 0."""
        return np.arange(len(self.starts)) - np.repeat(self.bounds[:-1], self.counts)

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        hashes = RangeHashes(byte_values(seed)[self.data], seed)(starts, ends)
        for i in np.flatnonzero(ends - starts >= LONG_BYTES):
            hashes[i] = digest(self.data[starts[i] : ends[i]], seed)
        return hashes

    def text_hashes(self, rows: np.ndarray) -> np.ndarray:
        """Hashes of all words of the texts in ``rows``, whatever stands between them."""
        words = self.hashes()
        return np.array([digest(words[self.bounds[i] : self.bounds[i + 1]]) for i in rows], dtype=np.uint64)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return self.byte_hashes(self.starts, self.ends, seed)

    def window_starts(self, length: int) -> np.ndarray:
        """Words that start a window of ``length`` words within their text."""
        room = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))
        return np.flatnonzero(room >= length)

    def window_hashes(self, starts: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
        return RangeHashes(self.hashes(seed), seed)(starts, starts + length)

    def sequence_hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        return RangeHashes(self.hashes(seed), seed)(starts, ends)

    def covered(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Which words lie in one of the windows that begin at ``starts`` (each given once)."""
        change = np.zeros(len(self.starts) + 1, dtype=np.int64)
        change[starts] += 1
        change[starts + length] -= 1
        return np.cumsum(change[:-1]) > 0
