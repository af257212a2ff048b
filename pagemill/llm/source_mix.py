"""Mix document sources to target weights by Pareto order sampling.

Each source gets a target number of words.  A source that must give more than it has
repeats its documents: first every document is taken a whole number of times, then a
sample of them once more.  The sample is drawn by rank: a document's random odds
u / (1 - u), divided by the odds p / (1 - p) of its inclusion, decide its place, and the
first documents that fill the remaining words are taken.  So the sample has a fixed size
although documents differ in their odds.

All steps are built-in DataFrame operations.  Ranks are summed in bins, so no task ever
holds the documents of a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.tables import row_key, written
from pagemill.llm.words import WORD_PATTERN

MAX_REPEATS = 3.0
WEIGHTS = (5.0, 2.0, 1.0)

# Bins of ranks per source. A bin is summed by one task, so it should hold far fewer
# documents than a task can sort.
RANK_BINS = 1 << 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS):
    """Target words per source, from rows of (source, source_size).

    Sources in code point order, null last, take the weights in turn and share the sum
    of all sizes by them.  No target exceeds ``max_repeats`` times the source's size;
    the excess is shared again by weight among the others, until none is above.  That
    ends at one common level of words per weight, below which only the sources with
    the least size per weight stay; it is found by one pass in this order.
    """
    total = F.sum("source_size").over(Window.partitionBy())
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    room = (max_repeats * F.col("source_size")).cast("double")
    weighed = sizes.select("*", total.cast("double").alias("total"), weight.alias("weight"), room.alias("room"))
    by_need = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_first())
    full = F.coalesce(F.sum("room").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("total") - full) / others
    # The level of the first source that it doesn't fill holds for all after it; it is the
    # highest among theirs.
    levelled = weighed.withColumn("level", level)
    common = F.max(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("level")))
    return levelled.withColumn("level", common.over(Window.partitionBy())).select(
        "source",
        "source_size",
        F.least("room", F.coalesce(F.col("level") * F.col("weight"), F.col("room"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: float = MAX_REPEATS,
    preference: Column | None = None,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: how often the mix takes it.

    Columns: the id, row_key, source, size (words), source_size, target (words asked of
    the source), copies and taken (copies times size).

    ``preference`` multiplies a document's odds of inclusion (default 1; null, zero and
    negative values count as 1).  A null source is a source of its own.  Documents
    without words are taken once and add nothing.  After the ranked sample, the one
    document that best fits the words still missing is added, so a source ends near its
    target.  Repeated runs over the same rows agree.
    """
    liked = F.lit(1.0) if preference is None else F.when(preference > 0, preference.cast("double")).otherwise(1.0)
    sized = written(
        docs.select(
            F.col(id_col).alias("doc_id"),
            row_key(id_col, text_col).alias("row_key"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            liked.alias("preference"),
        ),
        "mix-sizes",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(sizes, weights, max_repeats), "mix-targets")

    share = F.col("target") / F.greatest("source_size", F.lit(1))
    certain = F.floor(share).cast("int")
    chance = F.least(F.greatest(share - certain, F.lit(1e-12)), F.lit(1 - 1e-12))
    # 53 bits of a hash as a number between 0 and 1, both excluded
    random = (F.shiftrightunsigned(F.xxhash64("row_key", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    odds = random / (1 - random) / (F.col("preference") * chance / (1 - chance))
    ranked = (
        sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("certain", certain)
        .withColumn("missing", F.col("target") - F.col("certain") * F.col("source_size"))
        .withColumn("rank", odds / (1 + odds))
        .withColumn("bin", F.floor(F.col("rank") * RANK_BINS).cast("int"))
    )
    # A document larger than all that is missing can't be part of the sample.
    fits = F.when(F.col("size") <= F.col("missing"), F.col("size")).otherwise(0)
    bins = ranked.groupBy("source", "bin").agg(F.sum(fits).alias("in_bin"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    before = written(
        bins.select(
            F.col("source").alias("of"),
            F.col("bin").alias("at"),
            F.coalesce(F.sum("in_bin").over(earlier), F.lit(0)).alias("before"),
        ),
        "mix-bins",
    )
    in_bin = Window.partitionBy("source", "bin").orderBy("rank", "row_key").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranked.withColumn("filled", F.sum(fits).over(in_bin))
    drawn = written(
        summed.join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("at")))
        .withColumn("filled", F.col("filled") + F.col("before"))
        .withColumn("drawn", (F.col("size") <= F.col("missing")) & (F.col("filled") <= F.col("missing")))
        .select("doc_id", "row_key", "source", "size", "source_size", "target", "certain", "missing", "rank", "drawn"),
        "mix-drawn",
    )
    return _fill_up(drawn).select(
        F.col("doc_id").alias(id_col),
        "row_key",
        F.col("source").alias(source_col),
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def _fill_up(drawn: DataFrame) -> DataFrame:
    """Add the undrawn document per source that leaves the least words missing or over."""
    left = drawn.groupBy("source").agg(
        (F.first("missing") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("left")
    )
    left = written(left.select(F.col("source").alias("of"), "left"), "mix-left")
    miss = F.abs(F.col("left") - F.col("size"))
    last = (
        drawn.filter(~F.col("drawn"))
        .join(left, F.col("source").eqNullSafe(F.col("of")))
        .filter(miss < F.col("left"))
        .groupBy("source")
        .agg(F.min(F.struct(miss.alias("miss"), "rank", "row_key")).alias("last"))
        .select(F.col("source").alias("of"), F.col("last.row_key").alias("last_key"))
    )
    chosen = F.col("source").eqNullSafe(F.col("of")) & (F.col("row_key") == F.col("last_key"))
    extra = (F.col("drawn") | F.col("last_key").isNotNull()).cast("int")
    copies = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.col("certain") + extra)
    return drawn.join(written(last, "mix-last"), chosen, "left").withColumn("copies", copies)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, and its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
