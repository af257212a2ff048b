"""Quality rules: counted signals of each text, and a classifier learned from labels.

The classifier is a logistic regression on hashed words and hashed three-byte character
sequences.  It is fitted on a bounded sample of labelled documents and calibrated on a
part of it that the fit doesn't see, so its score is a probability of low quality that
can be held against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.words import TextWords, mixed, pieces

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LOW_QUALITY = 0.5
SYMBOLS = b"#*$%&|<>"

# Labelled documents that the classifier is fitted on, at most.
FIT_ROWS = 4000

WORD_BUCKETS = 1 << 10
CHARACTER_BUCKETS = 1 << 11

# Texts are judged in pieces of this size: each row takes a number per bucket, whatever its length.
PIECE_BYTES = 1 << 20
PIECE_ROWS = 512

_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]]."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each hash occurs in its text, and whether it is the first there."""
    own = mixed(hashes + mixed(rows.astype(np.uint64)))
    _, first, which, counts = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(own), dtype=bool)
    is_first[first] = True
    return counts[which], is_first


def signals(words: TextWords) -> list[np.ndarray]:
    """The counts named in _SIGNALS, per text."""
    data, bounds = words.data, words.text_bounds
    letters = np.zeros(len(data) + 1, dtype=np.int64)
    letters[words.starts] += 1
    letters[words.ends] -= 1
    inside = np.cumsum(letters[:-1]) > 0
    # A code point is counted at its first byte.
    characters = _sums(inside & ((data & 0xC0) != 0x80), bounds)
    symbols = _sums(np.isin(data, np.frombuffer(SYMBOLS, dtype=np.uint8)), bounds)

    breaks = np.flatnonzero(data == ord("\n"))
    line_starts = np.union1d(breaks + 1, bounds[:-1])
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.concatenate([line_starts[1:], [len(data)]])[: len(line_starts)]
    line_ends = line_ends - (data[np.maximum(line_ends - 1, 0)] == ord("\n")) if len(data) else line_ends
    has_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    rows = np.searchsorted(bounds, line_starts, side="right") - 1
    _, first = _repeats(rows, words.byte_hashes(line_starts, line_ends))
    lines = np.bincount(rows[~first], minlength=len(bounds) - 1)

    windows = words.window_starts(3)
    counts, _ = _repeats(words.rows[windows], words.window_hashes(windows, 3))
    covered = np.zeros(len(words.starts) + 3, dtype=bool)
    for step in range(3):
        covered[windows[counts > 1] + step] = True
    return [words.counts, characters, symbols, lines, _sums(covered[: len(words.starts)], words.bounds)]


def features(words: TextWords) -> np.ndarray:
    """Hashed word and character sequence counts per text, each group scaled to length 1."""
    n = len(words.bounds) - 1
    data = words.data.astype(np.uint64)
    grams = (data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]) * np.uint64(0x9E3779B97F4A7C15)
    row = np.repeat(np.arange(n), np.diff(words.text_bounds))
    within = row[:-2] == row[2:]
    groups = (
        (words.rows, words.hashes(), WORD_BUCKETS),
        (row[:-2][within], grams[within], CHARACTER_BUCKETS),
    )
    out = []
    for rows, hashes, buckets in groups:
        at = rows * buckets + (hashes >> np.uint64(65 - buckets.bit_length())).astype(np.int64)
        counts = np.bincount(at, minlength=n * buckets).reshape(n, buckets).astype(np.float32)
        out.append(counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1))
    return np.hstack(out)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and the calibrated slope and offset of their sum."""

    weights: np.ndarray
    slope: float
    offset: float

    def low_quality(self, rows: np.ndarray) -> np.ndarray:
        return _logistic(self.slope * (rows @ self.weights) + self.offset)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: np.ndarray, low: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> QualityModel:
    """Fit on four rows of five and calibrate on the fifth.

    Without rows of both kinds there is nothing to learn: no text is of low quality.
    """
    held = np.arange(len(rows)) % 5 == 4
    if min(low[~held].sum(), (1 - low[~held]).sum(), low[held].sum(), (1 - low[held]).sum()) < 1:
        return QualityModel(np.zeros(WORD_BUCKETS + CHARACTER_BUCKETS, dtype=np.float32), 0.0, -30.0)
    x, y = rows[~held], low[~held]
    importance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    weights = ahead = np.zeros(x.shape[1] + 1)
    for step in range(rounds):
        error = importance * (_logistic(x @ ahead[:-1].astype(np.float32) + ahead[-1]) - y)
        gradient = np.append(error.astype(np.float32) @ x, error.sum()) / len(x) + penalty * ahead
        moved = ahead - 1.5 * gradient
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    # Newton steps for slope and offset on the rows held out, pulled lightly towards the fit itself
    score = rows[held] @ weights[:-1].astype(np.float32) + weights[-1]
    design, line = np.stack([score, np.ones_like(score)], axis=1).astype(np.float64), np.array([1.0, 0.0])
    for _ in range(25):
        p = _logistic(design @ line)
        gradient = design.T @ (p - low[held]) + 0.1 * (line - [1.0, 0.0])
        curvature = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curvature, gradient), -1, 1)
    return QualityModel(weights[:-1].astype(np.float32), float(line[0]), float(line[0] * weights[-1] + line[1]))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text", PIECE_BYTES, PIECE_ROWS):
            rows = [r.astype(np.float16).tobytes() for r in features(TextWords(piece.column("text")))]
            yield pa.RecordBatch.from_arrays([piece.column("low"), pa.array(rows, pa.binary())], names=["low", "row"])


def train(docs: DataFrame, labels: DataFrame, most: int = FIT_ROWS) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality: 1 good, 0 bad), at most ``most`` of them.

    The sample is the labels with the smallest hashes of their ids, so reruns agree.
    """
    known = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", (1 - F.col("quality")).alias("low"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "low", "text")
    rows = found.select("low", "text").mapInArrow(_feature_rows, "low int, row binary").toPandas()
    # Row order depends on the scan; a fixed order makes the fit repeatable.
    rows = rows.sort_values(["row", "low"], kind="stable").sample(frac=1, random_state=7)
    table = np.frombuffer(b"".join(rows["row"]), dtype=np.float16).astype(np.float32)
    return fit(table.reshape(len(rows), WORD_BUCKETS + CHARACTER_BUCKETS), rows["low"].to_numpy(dtype=np.float64))


def apply_quality_rules(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality``.

    Fields: the signal counts, ``low_quality`` (a probability), ``base_failed`` (too few
    words, or too many of them in repeated windows of three words) and ``kept``.  A null
    or empty text has no words and fails.
    """

    def judge(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        out = []
        for piece in pieces(batch, "text", PIECE_BYTES, PIECE_ROWS):
            words = TextWords(piece.column("text"))
            columns = signals(words)
            low = model.low_quality(features(words))
            failed = (columns[0] < MIN_WORDS) | (100 * columns[4] > MAX_REPEAT_PERCENT * columns[0])
            kept = ~failed & (low < MAX_LOW_QUALITY)
            counts = [pa.array(c.astype(np.int64)) for c in columns]
            fields = [*counts, pa.array(low.astype(np.float64)), pa.array(failed), pa.array(kept)]
            out.append(pa.StructArray.from_arrays(fields, names=[*_SIGNALS, "low_quality", "base_failed", "kept"]))
        return pa.concat_arrays(out) if out else pa.nulls(0, _JUDGED)

    schema = ", ".join(f"{s} long" for s in _SIGNALS) + ", low_quality double, base_failed boolean, kept boolean"
    return docs.withColumn("quality", F.arrow_udf(judge, schema).asNondeterministic()(F.col(text_col)))


_JUDGED = pa.struct(
    [*((s, pa.int64()) for s in _SIGNALS), ("low_quality", pa.float64()), ("base_failed", pa.bool_()), ("kept", pa.bool_())]
)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals and verdict of every document, with a classifier learned from the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return apply_quality_rules(docs, model).select("doc_id", "quality.*")
