"""Mine hard negatives: for an anchor and each of its nearest rows of the same label, the
nearest rows of other labels whose similarity lies in a window below the positive's.

Similarity is the inner product of integer vectors, so results are exact.  All searches
are threshold joins: an anchor asks for the rows that reach a threshold, and only anchors
whose windows are not full yet ask again with a lower one.

Within a block, dimensions are taken in the order of their weight.  By the inequality of
Cauchy and Schwarz, what a vector's last dimensions can add to a score is bounded by their
norm.  Where that alone stays below every threshold, the index leaves those dimensions
out; partial scores are then added up over the index, and pairs whose partial score and
remaining norms together stay below the threshold are dropped before the rest is computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.llm.tables import written

# A component x counts as floor(SCALE * x).
SCALE = 256

# Inner products of vectors with at most this squared norm are exact in double precision.
LARGEST_SQUARE = float(1 << 52)

POSITIVES = 5
NEGATIVES = 3
LOWEST_PERCENT, HIGHEST_PERCENT = 50, 95

# Thresholds start at this share of an anchor's own square, and halve until windows are
# full; below the last share an anchor meets all rows.
FIRST_SHARE, LAST_SHARE = 0.5, 0.1

# Rows, and anchors, of a block.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 1024

_DIMENSIONS_AT_ONCE = 16
_ANCHORS_AT_ONCE = 256

_HITS = "anchor_id long, window int, hit_id long, score double"


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy().astype(np.float64).reshape(table.num_rows, -1)


def _tail_norms(vectors: np.ndarray) -> np.ndarray:
    """Norms of what is left of each vector from every part on; the last column is 0."""
    parts = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], _DIMENSIONS_AT_ONCE), axis=1)
    tails = np.cumsum(parts[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([tails, np.zeros((len(vectors), 1))]))


def reaching_pairs(asked: np.ndarray, stored: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (asked row, stored row, inner product) with a product of ``least[asked row]`` or more."""
    order = np.argsort(-(stored**2).sum(axis=0), kind="stable")
    asked, stored = asked[:, order], stored[:, order]
    asked_tails, tails = _tail_norms(asked), _tail_norms(stored)
    # A tail that is shorter than this can't reach a threshold by itself, whoever asks.
    short = (least / np.maximum(asked_tails[:, 0], 1e-9)).min()
    indexed = (tails[:, :-1] >= short - 1e-6).sum(axis=1)
    partial = np.zeros((len(stored), len(asked)))

    def add(part: int, chosen: np.ndarray) -> None:
        at = slice(part * _DIMENSIONS_AT_ONCE, (part + 1) * _DIMENSIONS_AT_ONCE)
        if chosen.all():
            partial[:] += stored[:, at] @ asked[:, at].T
        elif chosen.any():
            partial[chosen] += stored[chosen, at] @ asked[:, at].T

    for part in range(indexed.max(initial=0)):
        add(part, indexed > part)
    most = partial + asked_tails.T[indexed] * tails[np.arange(len(stored)), indexed][:, None]
    # A vector without any indexed dimension is too short for all thresholds.
    possible = (most >= least - 1) & (indexed > 0)[:, None]
    # Vectors that are left for anyone get their other dimensions added.
    left = possible.any(axis=1)
    for part in range(tails.shape[1] - 1):
        add(part, left & (indexed <= part))
    column, row = np.nonzero(possible & (partial >= least))
    return row, column, partial[column, row]


def _search(k: int, same_label: bool):
    """The best ``k`` rows of a block in each window of each anchor."""

    def run(anchors: pa.Table, stored: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and stored.num_rows:
            stored = stored.sort_by("id")
            vectors, ids, labels = _matrix(stored, "vector"), stored["id"].to_numpy(), stored["label"].to_numpy()
            asked, asked_ids, asked_labels = _matrix(anchors, "asked"), anchors["anchor_id"].to_numpy(), anchors["anchor_label"].to_numpy()
            least, most, windows = (anchors[n].to_numpy() for n in ("least", "most", "window"))
            for start in range(0, len(asked), _ANCHORS_AT_ONCE):
                some = slice(start, start + _ANCHORS_AT_ONCE)
                row, column, score = reaching_pairs(asked[some], vectors, least[some])
                row += start
                fits = (score <= most[row]) & (ids[column] != asked_ids[row])
                fits &= (labels[column] == asked_labels[row]) == same_label
                row, column, score = row[fits], column[fits], score[fits]
                # Columns are in the order of ids, which settles ties.
                order = np.lexsort((column, -score, row))
                row, column, score = row[order], column[order], score[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                row, column = row[best], column[best]
                found.append((asked_ids[row], windows[row], ids[column], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0)] * 4
        schema = pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()), ("hit_id", pa.int64()), ("score", pa.float64())])
        return pa.table([pa.array(c).cast(t) for c, t in zip(columns, schema.types)], schema=schema)

    return run


def _dealt(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _every(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "hit_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _fill_windows(asked: DataFrame, stored: DataFrame, rows: int, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` hits of every window (anchor_id, window, low, most, least, square, ...).

    ``least`` is the threshold to begin with and ``low`` the window's own lower end.  A
    window with k hits at or above its threshold is settled: whatever a lower threshold
    adds comes after them.
    """
    stored_blocks = 1 + rows // BLOCK_ROWS
    settled = None
    while True:
        asked = written(asked, "open-windows")
        count = asked.count()
        if count == 0:
            break
        blocks = 1 + count // BLOCK_ANCHORS
        left = asked.withColumn("q", _dealt("anchor_id", blocks)).withColumn("s", _every(stored_blocks))
        right = stored.withColumn("s", _dealt("id", stored_blocks)).withColumn("q", _every(blocks))
        hits = left.groupBy("s", "q").cogroup(right.groupBy("s", "q")).applyInArrow(_search(k, same_label), _HITS)
        hits = written(_best(hits, k), "window-hits")
        window = ["anchor_id", "window"]
        full = hits.groupBy(*window).count().filter(F.col("count") >= k).select(*window)
        done = asked.filter("least <= low").select(*window).union(full).distinct()
        new = hits.join(done, window, "left_semi")
        settled = new if settled is None else settled.union(new)
        lower = F.col("least") / 2
        worth = (lower > F.col("low")) & (lower >= LAST_SHARE * F.col("square"))
        asked = asked.join(done, window, "left_anti").withColumn("least", F.when(worth, lower).otherwise(F.col("low")))
    return settled if settled is not None else stored.sparkSession.createDataFrame([], _HITS + ", rank int")


def _floor_percent(score: Column, percent: int) -> Column:
    """floor(score * percent / 100), in whole numbers."""
    product = score * percent
    return ((product - F.pmod(product, F.lit(100))) / 100).cast("double")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    An anchor's positives are the ``positives`` other rows of its label with the highest
    scores.  For each, the ``negatives`` highest scores of other labels are returned that
    are at least LOWEST_PERCENT and at most HIGHEST_PERCENT of the positive's.  Ties go
    to the smaller id; a window that holds fewer rows gives those.

    Rows with a null id, label or vector, with null or non-finite components, with
    another number of components than most rows, or with components so large that their
    products are not exact, take no part.  Of rows that share an id, the one with the
    smallest label (then vector) counts.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double")).cast("double"))
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 1e12))
    named = F.col(id_col).isNotNull() & F.col(label_col).isNotNull()
    usable = vectors.filter(named & F.coalesce(finite, F.lit(False)) & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("id"),
        F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("asks")).alias("row"),
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    single = usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").withColumn("square", square)
    single = written(single.filter(F.col("square") <= LARGEST_SQUARE), "whole-vectors")
    sizes = single.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    stored = single.filter(F.size("vector") == (sizes["size"] if sizes else 0))
    rows = sizes["count"] if sizes else 0

    table = stored.select("id", "label", "vector")
    anchors = stored.filter("asks").select(
        F.col("id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("asked"), "square"
    )
    everything = F.lit(float("-inf"))
    first = anchors.select(
        "*", F.lit(0).alias("window"), everything.alias("low"), F.lit(float("inf")).alias("most"), (FIRST_SHARE * F.col("square")).alias("least")
    )
    near = written(_fill_windows(first, table, rows, positives, True), "positives").select(
        "anchor_id", F.col("rank").alias("window"), F.col("hit_id").alias("positive_id"), F.col("score").cast("long").alias("positive_score")
    )
    low, most = -_floor_percent(-F.col("positive_score"), LOWEST_PERCENT), _floor_percent(F.col("positive_score"), HIGHEST_PERCENT)
    below = anchors.join(near, "anchor_id").select(
        *anchors.columns, F.col("window").cast("int").alias("window"), low.alias("low"), most.alias("most"), ((low + most) / 2).alias("least")
    )
    hard = _fill_windows(below.filter("low <= most"), table, rows, negatives, False)
    return hard.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("hit_id").alias("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score")
    )
