"""Remove passages that occur more than once in a corpus.

Every window of ``window`` consecutive words whose word sequence also starts
somewhere else (in another document or in the same one) is removed.

Hashing all windows would shuffle a row for every word.  Instead, shorter *anchors*
are hashed at the cover positions only: the places of a document whose number modulo
``PERIOD`` is in ``COVER``.  Every shift between two places is a difference of two
members of COVER, so two equal windows always hold an equal anchor at the same offset.
Only windows around an anchor that occurs twice are then extended to their full length
and compared by a 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.tables import row_key, written
from pagemill.llm.words import TextWords, mixed, pieces

# A perfect difference set: each of 1..20 is the difference of exactly one pair, modulo 21.
PERIOD = 21
COVER = (0, 1, 4, 14, 16)

WINDOW_WORDS = 35

_PLACES = "first_hash long, second_hash long, row_key long, place int, known boolean"


def _places(words: TextWords, row_keys: np.ndarray, starts: np.ndarray, length: int) -> pa.RecordBatch:
    """Rows for the windows at ``starts``, combined before they are shuffled.

    Windows that are equal within this piece are known to be repeated.  One of them
    keeps the hash, to meet its equals elsewhere; the others get a hash of their own,
    so a passage that a third of all documents share still spreads over all tasks.
    """
    first = words.window_hashes(starts, length, seed=1)
    second = words.window_hashes(starts, length, seed=2)
    places = words.positions[starts]
    keys = row_keys[words.rows[starts]]
    order = np.lexsort((second, first))
    same = (first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1])
    known = np.zeros(len(starts), dtype=bool)
    known[order[1:][same]] = True
    extra = np.flatnonzero(known)
    known[order[:-1][same]] = True
    first[extra] = mixed(keys[extra].view(np.uint64) + places[extra].astype(np.uint64))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(first.view(np.int64)),
            pa.array(second.view(np.int64)),
            pa.array(keys),
            pa.array(places.astype(np.int32)),
            pa.array(known),
        ],
        names=["first_hash", "second_hash", "row_key", "place", "known"],
    )


def _each_piece(work: Callable[[TextWords, pa.RecordBatch], pa.RecordBatch]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield work(TextWords(piece.column("text")), piece)

    return run


def _anchors(window: int):
    length = window - PERIOD + 1

    def work(words: TextWords, piece: pa.RecordBatch) -> pa.RecordBatch:
        starts = words.window_starts(length)
        starts = starts[np.isin(words.positions[starts] % PERIOD, COVER)]
        return _places(words, piece.column("row_key").to_numpy(), starts, length)

    return _each_piece(work)


def _extended(window: int):
    def work(words: TextWords, piece: pa.RecordBatch) -> pa.RecordBatch:
        anchors = _word_numbers(words, piece.column("places"))
        change = np.zeros(len(words.starts) + 1, dtype=np.int64)
        first = np.maximum(anchors - (PERIOD - 1), words.bounds[words.rows[anchors]])
        np.add.at(change, first, 1)
        np.add.at(change, anchors + 1, -1)
        near = np.cumsum(change[:-1]) > 0
        starts = words.window_starts(window)
        return _places(words, piece.column("row_key").to_numpy(), starts[near[starts]], window)

    return _each_piece(work)


def _word_numbers(words: TextWords, places: pa.Array) -> np.ndarray:
    """Places within each text, as places within the whole piece."""
    lengths = np.diff(places.offsets.to_numpy())
    return places.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(words.bounds[:-1], lengths)


def _repeated(places: DataFrame) -> DataFrame:
    """Per row key, the places of windows that occur twice or more."""
    equal = Window.partitionBy("first_hash", "second_hash")
    return (
        places.withColumn("known", F.col("known") | (F.count("*").over(equal) > 1))
        .filter("known")
        .groupBy("row_key")
        .agg(F.collect_set("place").alias("places"))
    )


def _cut(window: int) -> Callable[..., Column]:
    """Cuts the windows at the given places out of a text."""

    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        kept, totals, removed = [], [], []
        for text, starts in zip(texts, places, strict=True):
            words = (text.as_py() or "").encode().split()
            totals.append(len(words))
            if starts.is_valid:
                change = np.zeros(len(words) + 1, dtype=np.int64)
                at = starts.values.to_numpy()
                change[at] += 1
                change[at + window] -= 1
                words = list(compress(words, np.cumsum(change[:-1]) == 0))
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
            names=["text", "n_words", "n_removed"],
        )

    return F.arrow_udf(cut, "text string, n_words long, n_removed long")


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with a struct column ``kept``: text, n_words and n_removed.

    ``kept.text`` holds the words that no repeated window covers, joined by one space.
    Windows are judged on the given texts, not on what is left of them.  A null or
    empty text has no words and gives ''.  A row that occurs twice is two documents:
    its windows all repeat.  Texts shorter than ``window`` words stay whole.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    texts = docs.select(row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    anchors = _repeated(texts.mapInArrow(_anchors(window), _PLACES))
    near = texts.join(written(anchors, "repeated-anchors"), "row_key")
    repeated = written(_repeated(near.mapInArrow(_extended(window), _PLACES)), "repeated-windows")
    joined = docs.withColumn("__key", row_key(id_col, text_col)).join(
        repeated.select(F.col("row_key").alias("__key"), F.col("places").alias("__places")), "__key", "left"
    )
    return joined.withColumn("kept", _cut(window)(F.col(text_col), F.col("__places"))).drop("__key", "__places")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest of the kept text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256")
    )
