"""Token counts of a corpus for every context limit, from one exact histogram.

Documents are counted by their encoded length.  Sums over the histogram from its end then
answer, for each limit, how many documents are longer and how many tokens remain when
texts are cut there, without looking at the documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.bpe import default_vocabulary, encode_documents


def length_histogram(docs: DataFrame, vocabulary_file: str, text_col: str = "text") -> DataFrame:
    """(length, n_docs): how many documents have each number of tokens (0 for a null text)."""
    coded, _ = encode_documents(docs.select(text_col), vocabulary_file, text_col)
    return coded.groupBy(F.size("ids").cast("long").alias("length")).agg(F.count("*").alias("n_docs"))


def limits(histogram: DataFrame) -> DataFrame:
    """For every length that occurs, what holds with it as the context limit.

    Columns: length, n_docs, docs_within (no longer than it), share_within (so the first
    row with a share of 0.5 or more is the median), docs_longer, tokens_within (of the
    documents that fit), tokens_truncated (of all documents, cut at the limit) and
    tokens_lost.  A limit between two lengths has the counts of the lower one, and
    docs_longer tokens more for each step above it.
    """
    up = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, 0)
    tokens = F.col("length") * F.col("n_docs")
    summed = histogram.select(
        "length",
        "n_docs",
        F.sum("n_docs").over(up).alias("docs_within"),
        (F.sum("n_docs").over(down) - F.col("n_docs")).alias("docs_longer"),
        F.sum(tokens).over(up).alias("tokens_within"),
        (F.sum(tokens).over(down) - tokens).alias("tokens_longer"),
    )
    kept = F.col("docs_longer") * F.col("length")
    return summed.select(
        "length",
        "n_docs",
        "docs_within",
        (F.col("docs_within") / (F.col("docs_within") + F.col("docs_longer"))).alias("share_within"),
        "docs_longer",
        "tokens_within",
        (F.col("tokens_within") + kept).alias("tokens_truncated"),
        (F.col("tokens_longer") - kept).alias("tokens_lost"),
    )


def quantile(spanned: DataFrame, share: float) -> int | None:
    """The smallest length that ``share`` of the documents don't exceed (null without documents)."""
    return spanned.filter(F.col("share_within") >= share).agg(F.min("length")).first()[0]


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens within and beyond every context limit."""
    return limits(length_histogram(spark.read.parquet(f"{data_dir}/documents.parquet"), default_vocabulary()))
