"""Prepare a corpus for training: five stages over a documents table.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written as
Parquet and read again as the next one's ``docs``.  All but the last return the columns of
``docs``; the last returns the documents with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm import bpe, near_duplicates, quality_rules, repeated_passages, source_mix
from pagemill.llm.tables import row_key, written


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` as one struct column, so that no column of a stage meets one of the same name."""
    return docs.select(F.struct("*").alias("doc"))


def _keyed(docs: DataFrame) -> DataFrame:
    return _packed(docs).withColumn("row_key", row_key("doc.doc_id", "doc.text"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = quality_rules.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality_rules.apply_quality_rules(_packed(docs), model, "doc.text").filter("quality.kept").select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates: the one with the smallest id.

    Of a row that occurs several times, one stays.
    """
    linked = written(near_duplicates.join_near_duplicates(docs).filter("n_links > 0"), "linked-documents")
    first = linked.filter("row_key = class_row").groupBy("row_key").count()
    several = written(first.filter("count > 1").select("row_key"), "rows-that-repeat")
    others = linked.filter("row_key != class_row").select("row_key")
    single = _keyed(docs).join(written(others.union(several), "repeated-documents"), "row_key", "left_anti")
    one_of_several = _keyed(docs).join(several, "row_key").dropDuplicates(["row_key"])
    return single.select("doc.*").union(one_of_several.select("doc.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once; texts without one stay as they are."""
    cut = repeated_passages.remove_repeated_passages(_packed(docs), id_col="doc.doc_id", text_col="doc.text")
    text = F.when(F.col("kept.n_removed") > 0, F.col("kept.text")).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix asks; its copies are rows of their own."""
    mix = source_mix.mix_sources(docs).filter("copies > 0").select("row_key", "copies").dropDuplicates(["row_key"])
    taken = _keyed(docs).join(mix, "row_key")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return bpe.encode_documents(docs, bpe.default_vocabulary())[0]


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
