"""Remove substrings that an earlier document already holds.

Every byte is removed that a string of ``length`` bytes covers which also starts in a
document with a smaller id.

This follows the blockwise construction of suffix arrays with a difference cover.  A
suffix array keeps equal beginnings of suffixes side by side; here only the first
``length`` bytes of a suffix matter.  Places whose number modulo PERIOD is in COVER are
the cover sample.  For any two places there is a step of less than PERIOD bytes that
leads both into the sample.

The sampled suffixes are ranked first, one set of buckets at a time; a set holds the
suffixes that begin with certain bytes, so what is shuffled and held at once stays a fixed
part of the corpus.  Long ties are settled by the ranks alone: where all suffixes of one
rank also stand in equal surroundings, every suffix that a step leads there is repeated.
What is left are the suffixes near the ends of repeated passages.  They are compared by the
bytes before the step, the rank behind it, and the bytes after.  Suffixes are ordered by
hashes of their bytes rather than by the alphabet: equal ones still meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.tables import written
from pagemill.llm.words import RangeHashes, byte_values, mixed, pieces, text_bytes

# A perfect difference set: each of 1..12 is the difference of exactly one pair, modulo 13.
PERIOD = 13
COVER = (0, 1, 3, 9)

MATCH_BYTES = 50

# Texts are kept in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

# Bytes of text whose suffixes share a bucket, about, and sets of buckets that are sorted
# one after another: first those of the sample, then those near the ends of passages.
BUCKET_BYTES = 32 << 20
TURNS = 4
LAST_TURNS = 3

# Documents without an id come after all others.
_LAST_ID = (1 << 63) - 1

_BLOCKS = "ids array<long>, texts array<string>, size long"
_DEALT = "bucket long, block long, keys array<long>, contexts array<long>, ids array<long>"
_MARKS = "block long, bucket long, earlier binary, mixed binary"
_KEPT = "id long, n_bytes long, n_removed long, spans array<struct<start:long,length:long>>, kept binary"


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text", BLOCK_BYTES):
            piece = piece.sort_by("id")
            ends = pa.array([0, piece.num_rows], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, piece.column(c)) for c in ("id", "text")]
            size = pa.array([len(text_bytes(piece.column("text"))[0])])
            yield pa.RecordBatch.from_arrays([*lists, size], names=["ids", "texts", "size"])


# Stands for several contexts.
_MIXED = np.uint64(0)


class _Keys:
    """The distinct keys of a block in the order of their buckets, each with the smallest id
    that holds it and with its context."""

    def __init__(self, keys: np.ndarray, contexts: np.ndarray, rows: np.ndarray, ids: np.ndarray, buckets: int):
        order = np.argsort(keys)
        ordered = keys[order]
        new = np.ones(len(keys), dtype=bool)
        np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
        starts = np.flatnonzero(new)
        #: the order of the given keys, and where equal ones start
        self.order, self.sizes = order, np.diff(np.append(starts, len(keys)))
        self.keys = ordered[starts]
        rows, contexts = rows[order], contexts[order]
        # Rows are in the order of ids.
        first, low, high = (
            f.reduceat(v, starts) if len(starts) else v
            for f, v in ((np.minimum, rows), (np.minimum, contexts), (np.maximum, contexts))
        )
        # Ranges of keys are buckets.  Within one, keys of one document stand together, as
        # their equal ids pack well.
        edges = np.arange(1, buckets, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // buckets)
        self.bounds = np.concatenate([[0], np.searchsorted(self.keys, edges), [len(self.keys)]])
        bucket = np.repeat(np.arange(buckets), np.diff(self.bounds))
        self.dealt = np.argsort(bucket * len(ids) + first, kind="stable")
        self.keys, first, low, high = (v[self.dealt] for v in (self.keys, first, low, high))
        self.ids, self.contexts = ids[first], np.where(low == high, low, _MIXED)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Values of the distinct keys, for each of the given keys."""
        by_key, out = np.empty_like(values), np.empty(len(self.order), dtype=values.dtype)
        by_key[self.dealt] = values
        out[self.order] = np.repeat(by_key, self.sizes)
        return out

    def marks(self, found: list, name: str, turn: int) -> np.ndarray:
        """What the buckets of a turn said about the distinct keys."""
        out = np.zeros(len(self.keys), dtype=bool)
        for mark in found:
            if mark["turn"] == turn and mark[name] is not None:
                start, end = self.bounds[mark["bucket"] : mark["bucket"] + 2]
                out[start:end] = np.unpackbits(np.frombuffer(mark[name], np.uint8), count=end - start)
        return out

    def rows_to_send(self, block: int) -> pa.RecordBatch:
        filled = np.flatnonzero(np.diff(self.bounds))
        offsets = pa.array(np.append(self.bounds[filled], len(self.keys)).astype(np.int32))
        values = (self.keys.view(np.int64), self.contexts.view(np.int64), self.ids)
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in values]
        columns = [pa.array(filled), pa.array(np.full(len(filled), block)), *lists]
        return pa.RecordBatch.from_arrays(columns, names=["bucket", "block", "keys", "contexts", "ids"])


class _Block:
    """The texts of a block, and the sampled suffixes in them."""

    def __init__(self, batch: pa.RecordBatch, row: int, length: int):
        self.block, self.length, self.head = batch.column("block")[row].as_py(), length, length - PERIOD + 1
        self.ids = batch.column("ids")[row].values.to_numpy()
        self.data, self.bounds = text_bytes(batch.column("texts")[row].values)
        self.rows = np.repeat(np.arange(len(self.ids), dtype=np.int32), np.diff(self.bounds))
        self.hashes = RangeHashes(byte_values(0)[self.data])
        periods = np.arange(0, len(self.data), PERIOD)[:, None] + np.array(COVER)
        places = periods[periods < len(self.data)]
        self.sample = places[places + self.head <= self.bounds[self.rows[places] + 1]]

    def of_turn(self, places: np.ndarray, turn: int, turns: int) -> np.ndarray:
        """Sampled suffixes are dealt over the turns by their first bytes."""
        first = sum(self.data[places + i].astype(np.uint32) * np.uint32(f) for i, f in enumerate((40503, 30011, 52361, 61627)))
        return places[(first >> np.uint32(4)) % np.uint32(turns) == turn]

    def ranked(self, turn: int, buckets: int) -> tuple[np.ndarray, _Keys]:
        """Places of the sampled suffixes of a turn, and their ranks.

        The context of a rank is all that a string of ``length`` bytes around it can reach.
        """
        places = self.of_turn(self.sample, turn, TURNS)
        rows = self.rows[places]
        start = np.maximum(places - PERIOD + 1, self.bounds[rows])
        end = np.minimum(places + self.length, self.bounds[rows + 1])
        clipped = (places - start + (end - places) * PERIOD).astype(np.uint64)
        contexts = mixed(self.hashes(start, end) + clipped) | np.uint64(1)
        return places, _Keys(self.hashes(places, places + self.head), contexts, rows, self.ids, buckets)

    def near(self, places: np.ndarray, turn: int, buckets: int) -> tuple[np.ndarray, _Keys]:
        """Suffixes that a step leads to those of the sampled ``places`` of a turn, and their keys."""
        places = self.of_turn(places, turn, LAST_TURNS)
        rows = self.rows[places]
        starts, ends, ranks = self.bounds[rows], self.bounds[rows + 1], self.hashes(places, places + self.head)
        suffixes, keys = [], []
        for step in range(PERIOD):
            fits = np.flatnonzero((places - step >= starts) & (places - step + self.length <= ends))
            at = places[fits]
            before, after = self.hashes(at - step, at), self.hashes(at + self.head, at - step + self.length)
            suffixes.append(at - step)
            keys.append(mixed(mixed(ranks[fits] + np.uint64(step)) + np.uint64(3) * before + np.uint64(5) * after))
        suffixes, keys = np.concatenate(suffixes), np.concatenate(keys)
        return suffixes, _Keys(keys, np.ones(len(keys), np.uint64), self.rows[suffixes], self.ids, buckets)


def _each_block(work, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield work(_Block(batch, row, length), batch.slice(row, 1))

    return run


def _sort_bucket(bucket: pa.Table) -> pa.Table:
    """Per block, which of its keys a document with a smaller id holds, and which are held by
    several documents in different contexts."""
    lists = bucket.column("keys").combine_chunks()
    keys = lists.flatten().to_numpy()
    contexts, ids = (bucket.column(c).combine_chunks().flatten().to_numpy() for c in ("contexts", "ids"))
    order = np.argsort(keys)
    ordered, contexts, sorted_ids = keys[order], contexts[order], ids[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    low, high, first = (f.reduceat(v, starts) for f, v in ((np.minimum, contexts), (np.maximum, contexts), (np.minimum, sorted_ids)))
    earlier, mixed_up = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    earlier[order] = sorted_ids > np.repeat(first, sizes)
    mixed_up[order] = np.repeat((low != high) | (low == _MIXED.view(np.int64)), sizes)
    bounds = np.cumsum(np.append(0, lists.value_lengths().to_numpy()))

    def packed(marks: np.ndarray) -> pa.Array:
        parts = (marks[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))
        return pa.array([np.packbits(p).tobytes() if p.any() else None for p in parts], pa.binary())

    columns = [bucket.column("block"), bucket.column("bucket"), packed(earlier), packed(mixed_up)]
    return pa.table(columns, names=["block", "bucket", "earlier", "mixed"])


def _sorted_buckets(dealt: DataFrame, turn: int) -> DataFrame:
    marks = dealt.groupBy("bucket").applyInArrow(_sort_bucket, _MARKS).filter("earlier is not null or mixed is not null")
    return written(marks, "bucket-marks").withColumn("turn", F.lit(turn))


def _by_block(marks: DataFrame, name: str) -> DataFrame:
    return marks.groupBy("block").agg(F.collect_list(F.struct("turn", "bucket", "earlier", "mixed")).alias(name))


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same parts in order, with those that overlap or touch as one."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first, last = np.ones(len(starts), dtype=bool), np.ones(len(starts), dtype=bool)
    first[1:] = last[:-1] = starts[1:] > ends[:-1]
    return starts[first], ends[last]


def _cut(block: _Block, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """The documents of a block without the bytes from ``starts`` to ``ends``."""
    size = len(block.data) + 1
    removed = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size))[:-1] > 0
    edge = np.zeros(len(removed) + 1, dtype=bool)
    edge[block.bounds] = True
    before, after = np.append(False, removed[:-1]), np.append(removed[1:], False)
    starts = np.flatnonzero(removed & (~before | edge[:-1]))
    ends = np.flatnonzero(removed & (~after | edge[1:])) + 1
    total = np.append(0, np.cumsum(removed))[block.bounds]
    kept = pa.array(block.bounds - total, pa.int64()).buffers()[1]
    kept = pa.Array.from_buffers(pa.large_binary(), len(block.ids), [None, kept, pa.py_buffer(block.data[~removed])])
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - block.bounds[block.rows[starts]]), pa.array(ends - starts)], names=["start", "length"]
    )
    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, block.bounds).astype(np.int32)), spans)
    ids = pa.array(block.ids, mask=block.ids == _LAST_ID)
    columns = [ids, pa.array(np.diff(block.bounds)), pa.array(np.diff(total)), spans, kept.cast(pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["id", "n_bytes", "n_removed", "spans", "kept"])


def remove_repeated_substrings(
    docs: DataFrame, length: int = MATCH_BYTES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, n_bytes, n_removed, spans and kept.

    Texts are taken as UTF-8 bytes.  ``spans`` are the removed parts (start and length in
    bytes), ``kept`` the bytes that are left, which may begin or end within a character.
    Strings are judged on the given texts, not on what is left of them.

    Ids are whole numbers.  Documents with the same id don't count as earlier than each
    other, and those with a null id come last.  A null text counts as empty; texts
    shorter than ``length`` stay whole.
    """
    if length < PERIOD + 3:
        raise ValueError(f"length must be at least {PERIOD + 3} bytes")
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    blocks = texts.mapInArrow(_text_blocks, _BLOCKS).withColumn("block", F.monotonically_increasing_id())
    blocks = written(blocks, "text-blocks")
    buckets = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES

    def rank(turn: int):
        return _each_block(lambda block, _: block.ranked(turn, buckets)[1].rows_to_send(block.block), length)

    def settle(block: _Block, row: pa.RecordBatch) -> pa.RecordBatch:
        """Parts to remove by the ranks alone, and sampled places whose surroundings differ."""
        marks, starts, ends, unclear = row.column("marks")[0].as_py() or [], [], [], []
        for turn in range(TURNS):
            places, keys = block.ranked(turn, buckets)
            differ = keys.marks(marks, "mixed", turn) | (keys.contexts == _MIXED)
            unclear.append(places[keys.spread(differ)])
            later = keys.spread(keys.marks(marks, "earlier", turn)) | (block.ids[block.rows[places]] > keys.spread(keys.ids))
            places = places[later & ~keys.spread(differ)]
            rows = block.rows[places]
            start = np.maximum(places - PERIOD + 1, block.bounds[rows])
            end = np.minimum(places + length, block.bounds[rows + 1])
            whole = end - start >= length
            starts.append(start[whole])
            ends.append(end[whole])
        # Every sampled suffix of a long repeat gives a part, and they overlap.
        starts, ends = _merged(np.concatenate(starts), np.concatenate(ends))
        lists = [pa.array([x.astype(np.int32)], pa.list_(pa.int32())) for x in (starts, ends, np.concatenate(unclear))]
        return pa.RecordBatch.from_arrays([pa.array([block.block]), *lists], names=["block", "starts", "ends", "unclear"])

    def compare(turn: int):
        def work(block: _Block, row: pa.RecordBatch) -> pa.RecordBatch:
            return block.near(row.column("unclear")[0].values.to_numpy(), turn, buckets)[1].rows_to_send(block.block)

        return _each_block(work, length)

    def cut(block: _Block, row: pa.RecordBatch) -> pa.RecordBatch:
        starts, ends, unclear = (row.column(c)[0].values.to_numpy() for c in ("starts", "ends", "unclear"))
        marks, starts, ends = row.column("marks")[0].as_py() or [], [starts], [ends]
        for turn in range(LAST_TURNS):
            suffixes, keys = block.near(unclear, turn, buckets)
            earlier = keys.spread(keys.marks(marks, "earlier", turn))
            again = suffixes[earlier | (block.ids[block.rows[suffixes]] > keys.spread(keys.ids))]
            starts.append(again)
            ends.append(again + length)
        return _cut(block, np.concatenate(starts), np.concatenate(ends))

    ranked = [_sorted_buckets(blocks.mapInArrow(rank(turn), _DEALT), turn) for turn in range(TURNS)]
    known = blocks.join(_by_block(reduce(DataFrame.union, ranked), "marks"), "block", "left")
    parts = "block long, starts array<int>, ends array<int>, unclear array<int>"
    settled = blocks.join(written(known.mapInArrow(_each_block(settle, length), parts), "settled-by-rank"), "block")
    compared = [_sorted_buckets(settled.mapInArrow(compare(turn), _DEALT), turn) for turn in range(LAST_TURNS)]
    result = settled.join(_by_block(reduce(DataFrame.union, compared), "marks"), "block", "left").mapInArrow(_each_block(cut, length), _KEPT)
    return result.withColumnRenamed("id", id_col)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest of the kept bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_substrings(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
