"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are rotated so that the signs of their coordinates keep as much of them as
possible (iterative quantization) and are stored as 64-bit codes.  Each code is cut into
8 parts, and each part is an index.  Two codes that differ in at most RADIUS bits differ
in at most RADIUS // 8 bits in one part at least, so looking up all part values that near
finds every code within the radius.  Those are ranked by their exact cosine.  Queries with
too few vectors within the radius are compared with all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.tables import written

CODE_BITS = 64
PARTS = 8
RADIUS = 31

# Cosines that are equal to so many decimals tie.
DIGITS = 12

# Vectors that the rotation is learned from, at most.
FIT_ROWS = 20_000

# Vectors, or queries, of one part value that meet in one group, about.
GROUP_ROWS = 4096

_BYTES_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def learn_rotation(vectors: np.ndarray, rounds: int = 30) -> np.ndarray:
    """A (dimensions x CODE_BITS) map whose signs are the codes.

    With fewer dimensions than bits, several rotations are learned side by side.
    """
    size, random = vectors.shape[1], np.random.default_rng(3)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    maps = []
    while sum(m.shape[1] for m in maps) < CODE_BITS:
        rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(unit.T @ np.sign(unit @ rotation))
            rotation = left @ right
        maps.append(rotation)
    return np.hstack(maps)[:, :CODE_BITS]


def _usable(vector: Column) -> Column:
    """Finite numbers only, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _coder(rotation: np.ndarray):
    def encode(vectors: pa.Array) -> pa.Array:
        table = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), len(rotation))
        codes = np.packbits(table @ rotation > 0, axis=1)
        return pa.ListArray.from_arrays(
            np.arange(len(codes) + 1, dtype=np.int32) * PARTS, pa.array(codes.ravel().astype(np.int16))
        )

    return F.arrow_udf(encode, "array<short>")


def _search(k: int, radius: int = RADIUS):
    """Ranks the vectors of one group for its queries."""

    def table(side: pa.Table, name: str, kind) -> np.ndarray:
        flat = side.column(name).combine_chunks().flatten().to_numpy()
        return flat.astype(kind).reshape(side.num_rows, -1)

    def run(queries: pa.Table, stored: pa.Table) -> pa.Table:
        out, cosines = [np.zeros((0, 2), dtype=np.int64)], [np.zeros(0)]
        if queries.num_rows and stored.num_rows:
            stored = stored.sort_by("first_id")
            vectors, codes = table(stored, "vector", np.float64), table(stored, "code", np.uint8).view(np.uint64).ravel()
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            asked, asked_codes = table(queries, "query", np.float64), table(queries, "query_code", np.uint8).view(np.uint64)
            for start in range(0, len(asked), 256):
                block = asked[start : start + 256]
                apart = np.bitwise_count(asked_codes[start : start + 256] ^ codes)
                # Rounded, as the last digits depend on what else is in the group.
                cosine = (block @ unit.T / np.linalg.norm(block, axis=1, keepdims=True)).round(DIGITS)
                near = np.where(apart <= radius, cosine, -np.inf)
                last = max(len(unit) - k - 1, 0)
                least = np.partition(near, last, axis=1)[:, last, None]
                row, column = np.nonzero((near >= least) & (near > -np.inf))
                # Of equal cosines those with the smallest ids stay; columns are in their order.
                order = np.lexsort((column, -near[row, column], row))
                row, column = row[order], column[order]
                kept = np.arange(len(row)) - np.searchsorted(row, row) <= k
                row, column = row[kept], column[kept]
                out.append(np.stack([row + start, column], axis=1))
                cosines.append(near[row, column])
        pairs = np.concatenate(out)
        return pa.table(
            {
                "query_key": queries.column("query_key").take(pa.array(pairs[:, 0])),
                "vector_key": stored.column("vector_key").take(pa.array(pairs[:, 1])),
                "cosine": pa.array(np.concatenate(cosines)),
            }
        )

    return run


def _cosine(a: Column, b: Column) -> Column:
    """In double precision, summed in the order of the components."""

    def dot(x: Column, y: Column) -> Column:
        products = F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)

    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other rows of each query row: query_id, rank, the id and score.

    Nearness is the cosine; ties go to the smaller id.  Vectors that are null, zero or of
    another length than most, or that hold null or non-finite components, take no part.
    Equal vectors are searched as one, so any number of copies costs one row in the
    index.  Rows with a null id take no part either; a repeated id is found once.
    """
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")).filter(
        _usable(F.col("vector")) & F.col("id").isNotNull()
    )
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 1
    rows = usable.filter(F.size("vector") == size).withColumn("vector_key", F.xxhash64("vector"))
    ids = written(rows.groupBy("vector_key", "id").agg(F.max("asks").alias("asks")), "vector-ids")
    distinct = rows.groupBy("vector_key").agg(F.first("vector").alias("vector"), F.max("asks").alias("asks"), F.min("id").alias("first_id"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).select("vector").toPandas()["vector"]
    fitted = np.stack(sample).astype(np.float64) if len(sample) else np.ones((1, size))
    coded = written(distinct.withColumn("code", _coder(learn_rotation(fitted))(F.col("vector"))), "codes")

    part = F.posexplode("code").alias("part", "value")
    stored = coded.select("vector_key", "vector", "code", "first_id", part)
    asked = coded.filter("asks")
    near = [[int(v) for v in np.flatnonzero(row <= RADIUS // PARTS)] for row in _BYTES_APART]
    around = coded.sparkSession.createDataFrame([(i, v) for i, v in enumerate(near)], "value short, near array<short>")
    probes = asked.select(
        F.col("vector_key").alias("query_key"), F.col("vector").alias("query"), F.col("code").alias("query_code"), part
    ).join(F.broadcast(around), "value")
    probes = probes.select("query_key", "query", "query_code", "part", F.explode("near").alias("value"))
    # Every part has 256 values; where more rows share one than a group should hold, both
    # sides are dealt over several groups that meet pairwise.
    stored_groups = _groups(coded.count())
    asked_groups = _groups(asked.count())
    stored = stored.withColumn("s", F.pmod("vector_key", F.lit(stored_groups))).withColumn("q", _all(asked_groups))
    probes = probes.withColumn("q", F.pmod("query_key", F.lit(asked_groups))).withColumn("s", _all(stored_groups))
    keys = ["part", "value", "s", "q"]
    pairs = probes.groupBy(keys).cogroup(stored.groupBy(keys)).applyInArrow(
        _search(k), "query_key long, vector_key long, cosine double"
    )
    near_pairs = written(_best_pairs(pairs, k), "near-pairs")

    # Its own vector is among those of each query, so k + 1 make k answers whatever the copies.
    enough = near_pairs.groupBy("query_key").count().filter(F.col("count") > k)
    short = asked.join(enough, asked["vector_key"] == enough["query_key"], "left_anti").select(
        F.col("vector_key").alias("query_key"), F.col("vector").alias("query"), F.col("code").alias("query_code")
    )
    short = written(short.distinct(), "short-queries")
    # Blocks of stored vectors meet blocks of queries.
    stored_blocks, short_blocks = 1 + coded.count() // GROUP_ROWS, 1 + short.count() // GROUP_ROWS
    every = coded.withColumn("s", F.pmod("vector_key", F.lit(stored_blocks))).withColumn("q", _all(short_blocks))
    short = short.withColumn("q", F.pmod("query_key", F.lit(short_blocks))).withColumn("s", _all(stored_blocks))
    further = short.groupBy("s", "q").cogroup(every.groupBy("s", "q")).applyInArrow(
        _search(k, CODE_BITS), "query_key long, vector_key long, cosine double"
    )
    all_pairs = near_pairs.unionByName(written(_best_pairs(further, k), "further-pairs")).distinct()
    return _ranked(all_pairs, coded, ids, k).withColumnRenamed("id", id_col)


def _best_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """A pair may be found in several groups.  One vector more than asked for is kept, as the
    query's own isn't an answer, and one for the rounding."""
    by_cosine = Window.partitionBy("query_key").orderBy(F.desc("cosine"))
    best = pairs.withColumn("place", F.dense_rank().over(by_cosine)).filter(F.col("place") <= k + 2)
    return best.select("query_key", "vector_key").distinct()


def _groups(rows: int) -> int:
    return 1 + rows // (GROUP_ROWS * 64)


def _all(groups: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))


def _ranked(pairs: DataFrame, coded: DataFrame, ids: DataFrame, k: int) -> DataFrame:
    """Exact scores of the pairs of vectors, then the rows that hold them."""
    asked = coded.select(F.col("vector_key").alias("query_key"), F.col("vector").alias("asked"))
    scored = pairs.join(asked, "query_key").join(coded.select("vector_key", "vector"), "vector_key")
    scored = scored.select("query_key", "vector_key", _cosine(F.col("asked"), F.col("vector")).alias("score"))
    by_id = Window.partitionBy("vector_key").orderBy("id")
    first = ids.withColumn("copy", F.row_number().over(by_id)).filter(F.col("copy") <= k + 1)
    answers = scored.join(first.select("vector_key", "id"), "vector_key").select("query_key", "id", "score")
    queries = ids.filter("asks").select(F.col("vector_key").alias("query_key"), F.col("id").alias("query_id"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DIGITS)), "id")
    return (
        written(answers, "answers")
        .join(queries, "query_key")
        .filter("id != query_id")
        .withColumn("rank", F.row_number().over(nearest))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
