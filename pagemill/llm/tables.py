"""Intermediate tables of the corpus jobs, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.sources.sinks import run_folder

_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no more than the step that runs.  The shuffle files of the write
    are removed as soon as it ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(_CLEAN_SHUFFLES)
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of a row's id and text.

    Rows with a null or repeated id stay apart unless their texts are equal too.
    """
    return F.xxhash64(F.col(id_col), F.col(text_col))


def share_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Give every executor a local copy of a small file; ``SparkFiles.get`` finds it by
    the name that is returned."""
    path = f"{run_folder(spark, 'files')}-{name}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    file = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    try:
        file.write(bytearray(content))
    finally:
        file.close()
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]
