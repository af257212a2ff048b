"""Join near duplicates: documents whose sets of five-word shingles have a Jaccard
similarity of 0.8 or more.

The join follows the chosen-path method.  In each run, all texts start together and are
split by a sampled shingle: texts that share it stay together.  Buckets that are still
large are split again by another sample, small ones are compared by brute force.  A pair
of the wanted similarity stays together in a split with at least that probability, so
the number of runs follows from the recall that is asked for.

What the runs find are candidates.  They are joined to clusters, and within a cluster
every pair is compared by its exact sets, in blocks.  The texts of a cluster are alike, so
a set is kept as its difference from that of the cluster's first text, and only the
differences are dealt over the blocks.  Equal texts count as one text with a number of
copies, so a group of copies is never expanded into pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.components import components
from pagemill.llm.tables import row_key, written
from pagemill.llm.words import TextWords, pieces

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Splits of a bucket at most, and the chance that a pair at the threshold is found
# although it went through all of them.
DEPTH = 3
RECALL = 0.999
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY**DEPTH))

SMALL_BUCKET = 32
BLOCK_TEXTS = 512

# Sketches differ from the true similarity by chance; this keeps all pairs that are
# within four standard deviations of the threshold.
SKETCH_SIMILARITY = SIMILARITY - 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / (RUNS * DEPTH))

_SAMPLES = np.random.default_rng(5).integers(1, 1 << 63, (RUNS * DEPTH, 2), dtype=np.uint64) | np.uint64(1)


def _shingles(words: TextWords) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes, and how many each text has. A text of one to four words is one shingle."""
    starts = words.window_starts(SHINGLE_WORDS)
    hashes = words.window_hashes(starts, SHINGLE_WORDS)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    whole = words.sequence_hashes(words.bounds[short], words.bounds[short + 1])
    rows = np.concatenate([words.rows[starts], short])
    order = np.argsort(rows, kind="stable")
    return np.concatenate([hashes, whole])[order], np.bincount(rows, minlength=len(words.counts))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            words = TextWords(piece.column("text"))
            hashes, counts = _shingles(words)
            filled = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[filled]
            lowest = np.zeros((len(filled), len(_SAMPLES)), dtype=np.int32)
            for i, (factor, shift) in enumerate(_SAMPLES if len(filled) else ()):
                lowest[:, i] = (np.minimum.reduceat(hashes * factor + shift, starts) >> np.uint64(32)).view(np.int64)
            text_key = words.text_hashes(filled)
            offsets = np.arange(len(filled) + 1, dtype=np.int32) * len(_SAMPLES)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id").take(pa.array(filled)),
                    piece.column("row_key").take(pa.array(filled)),
                    pa.array(text_key.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(lowest.ravel())),
                ],
                names=["doc_id", "row_key", "text_key", "sketch"],
            )


def _labels(alike: np.ndarray) -> np.ndarray:
    """The first member that each member is linked to, directly or through others."""
    labels = np.arange(len(alike))
    while True:
        lower = np.where(alike, labels, len(alike)).min(axis=1)
        lower = np.minimum(lower, labels)
        if (lower == labels).all():
            return labels
        labels = lower


def _compare_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros((0, 2), dtype=np.int64)]
        for members in batch.column("members"):
            keys = members.values.field("text_key").to_numpy()
            sketches = members.values.field("sketch").flatten().to_numpy().reshape(len(keys), -1)
            alike = (sketches[:, None] == sketches[None]).mean(axis=2) >= SKETCH_SIMILARITY
            found.append(np.stack([keys, keys[_labels(alike)]], axis=1))
        pairs = np.concatenate(found)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _candidates(texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect all texts which the runs find alike."""
    run = F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1))).alias("run")
    paths = texts.select("text_key", run, "sketch").select(
        "text_key",
        F.slice("sketch", F.col("run") * DEPTH + 1, DEPTH).alias("samples"),
        F.xxhash64("run", F.col("sketch")[F.col("run") * DEPTH]).alias("bucket"),
    )
    small, links = [], []
    for depth in range(1, DEPTH + 1):
        sizes = written(paths.groupBy("bucket").count().filter("count > 1"), "bucket-sizes")
        shared = written(paths.join(sizes, "bucket"), "shared-buckets")
        small.append(shared.filter(F.col("count") <= SMALL_BUCKET).select("bucket", "text_key"))
        large = shared.filter(F.col("count") > SMALL_BUCKET).drop("count")
        if depth < DEPTH:
            paths = large.withColumn("bucket", F.xxhash64("bucket", F.col("samples")[depth]))
    # What is large after all splits shares many shingles: one cluster, to be compared exactly.
    first = written(large.groupBy("bucket").agg(F.min("text_key").alias("b")), "large-buckets")
    links.append(large.join(first, "bucket").select(F.col("text_key").alias("a"), "b").filter("a != b"))
    buckets = small[0]
    for more in small[1:]:
        buckets = buckets.union(more)
    members = buckets.join(texts.select("text_key", "sketch"), "text_key").groupBy("bucket")
    lists = members.agg(F.collect_list(F.struct("text_key", "sketch")).alias("members")).select("members")
    links.append(lists.mapInArrow(_compare_bucket, "a long, b long"))
    return links[0].union(links[1]).distinct()


# Marks shingles that a text lacks.
_LACKING = np.int64(0x2545F4914F6CDD1D)


def _sets(texts: pa.Array) -> list[np.ndarray]:
    hashes, counts = _shingles(TextWords(texts))
    return [np.unique(x) for x in np.split(hashes.view(np.int64), np.cumsum(counts)[:-1])]


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles that the first text of its cluster lacks, and those it lacks itself."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            firsts = piece.column("first_text").dictionary_encode()
            first_sets = _sets(firsts.dictionary)
            differences, sizes, lacking = [], [], []
            for own, first in zip(_sets(piece.column("text")), firsts.indices.to_numpy(), strict=True):
                lacks = np.setdiff1d(first_sets[first], own, assume_unique=True)
                more = np.setdiff1d(own, first_sets[first], assume_unique=True)
                differences.append(np.sort(np.concatenate([more, lacks ^ _LACKING])))
                sizes.append(len(own))
                lacking.append(len(lacks))
            names = ["text_key", "component", "copies", "blocks", "block"]
            columns = [*map(piece.column, names), pa.array(sizes, pa.int32()), pa.array(lacking, pa.int32())]
            columns.append(pa.array(differences, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "size", "lacking", "difference"])


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """The number of shared shingles of each pair of sets."""
    every, counts = np.unique(np.concatenate(sets), return_counts=True)
    every = every[counts > 1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for start in range(0, len(every), 8192):
        part = every[start : start + 8192]
        has = np.zeros((len(sets), len(part)), dtype=np.float32)
        for row, items in zip(has, sets, strict=True):
            items = items[np.searchsorted(items, part[0]) : np.searchsorted(items, part[-1], side="right")]
            at = np.searchsorted(part, items)
            row[at[part[at] == items]] = 1
        common += has @ has.T
    return common


def _more(differences: pa.Array, lacking: np.ndarray) -> np.ndarray:
    """How many shingles each text has that the first one lacks."""
    return differences.value_lengths().to_numpy() - lacking


def _compare_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links within a block of a cluster, or between two: per text, how many documents
    it is linked to, and one linked text that connects it."""
    for batch in batches:
        out = [np.zeros((0, 3), dtype=np.int64)]
        for members in batch.column("members"):
            fields = members.values
            names = ("text_key", "copies", "block", "size", "lacking")
            keys, copies, block, sizes, lacking = (fields.field(n).to_numpy().astype(np.int64) for n in names)
            # The first text's shingles without those that either lacks, and what both have or lack alike.
            first_size = (sizes + lacking)[:, None] - _more(fields.field("difference"), lacking)[:, None]
            common = first_size - lacking[:, None] - lacking + _common([x.values.to_numpy() for x in fields.field("difference")])
            alike = common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-9
            np.fill_diagonal(alike, False)
            if block.min() < block.max():
                alike &= block[:, None] != block
            out.append(np.stack([keys, keys[_labels(alike)], alike @ copies], axis=1))
        rows = np.concatenate(out)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T.copy()], names=["a", "b", "links"])


def _exact_links(texts: DataFrame, clusters: DataFrame, docs: DataFrame) -> DataFrame:
    sizes = written(clusters.groupBy("component").count(), "cluster-sizes")
    blocks = F.ceil(F.col("count") / BLOCK_TEXTS).cast("int")
    placed = (
        clusters.join(sizes, "component")
        .withColumnRenamed("node", "text_key")
        .join(texts.select("text_key", "copies", "row_key"), "text_key")
        .select("row_key", "text_key", "component", "copies", blocks.alias("blocks"))
        .withColumn("block", F.pmod(F.xxhash64("text_key"), "blocks").cast("int"))
    )
    # A row that occurs twice has two equal texts here.
    # Texts are joined by a merge at every size: a broadcast of clusters would grow with them.
    clustered = written(placed, "clusters").hint("merge")
    found = docs.select("row_key", "text").join(clustered, "row_key").dropDuplicates(["row_key"])
    found = written(found, "clustered-texts")
    # A cluster is named after its first text.
    firsts = found.filter("text_key = component").select("component", F.col("text").alias("first_text"))
    schema = (
        "text_key long, component long, copies long, blocks int, block int, size int, lacking int, difference array<long>"
    )
    sets = found.join(firsts, "component").select(*found.columns, "first_text").mapInArrow(_differences, schema)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    member = F.struct("text_key", "copies", "block", "size", "lacking", "difference").alias("member")
    pairs = sets.select("component", "block", member, other).groupBy(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    lists = pairs.agg(F.collect_list("member").alias("members")).select("members")
    return lists.mapInArrow(_compare_block, "a long, b long, links long")


def join_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, row_key, class_id, class_row and n_links.

    ``n_links`` counts the other documents that are similar enough, copies included.
    ``class_id`` is the smallest id among all documents that links connect, directly or
    through others, and ``class_row`` the row_key of a document with that id.  A document without links, and a null or empty text, is its own
    class.  Texts of one to four words are alike when they are equal.  A row that occurs
    twice is two documents.  Rows with a null id can be linked; a class of only such rows
    has a null class_id.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, row_key long, text_key long, sketch array<int>"
    sketched = written(texts.select("doc_id", "row_key", "text").mapInArrow(_sketches, schema), "sketches")
    distinct = written(
        sketched.groupBy("text_key").agg(
            F.count("*").alias("copies"), F.min("row_key").alias("row_key"), F.first("sketch").alias("sketch")
        ),
        "distinct-texts",
    )
    clusters = components(written(_candidates(distinct), "candidates"))
    exact = written(_exact_links(distinct, clusters, texts), "exact-links")
    classes = components(exact.select("a", "b").filter("a != b"))
    links = exact.groupBy(F.col("a").alias("text_key")).agg(F.sum("links").alias("links"))
    known = distinct.select("text_key", "copies").join(links, "text_key", "left")
    known = known.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left").select(
        "text_key",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "text_key").alias("class"),
    )
    placed = written(sketched.select("doc_id", "row_key", "text_key").join(written(known, "known"), "text_key"), "placed")
    # Null ids come last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    names = written(placed.groupBy("class").agg(first), "class-names")
    class_columns = F.col("first.doc_id").alias("class_id"), F.col("first.row_key").alias("class_row")
    joined = placed.join(names, "class").select("doc_id", placed["row_key"], *class_columns, "n_links")
    empty = texts.filter(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    own_class = F.col("doc_id").alias("class_id"), F.col("row_key").alias("class_row")
    alone = empty.select("doc_id", "row_key", *own_class, F.lit(0).cast("long").alias("n_links"))
    return joined.union(alone).withColumnRenamed("doc_id", id_col)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and its number of links."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return join_near_duplicates(docs).select("doc_id", "class_id", "n_links")
