"""Readers for the page tables and seed/state tables, with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEB_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("seed_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("run_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

CITY_SEEDS = T.StructType(
    [
        T.StructField("seed_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

SEARCH_SEEDS = T.StructType(
    [
        T.StructField("seed_id", T.LongType()),
        T.StructField("institution", T.StringType()),
        T.StructField("position", T.StringType()),
    ]
)

REGISTRY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("identifier", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("added_run", T.IntegerType()),
        T.StructField("note", T.StringType()),
    ]
)

LISTINGS = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

INBOX_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SWEEP_REGISTRY = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

SCHEMAS = {
    "sweep_registry": SWEEP_REGISTRY,
    "web_pages": WEB_PAGES,
    "city_seeds": CITY_SEEDS,
    "search_seeds": SEARCH_SEEDS,
    "prior_registry": REGISTRY,
    "stored_listings": LISTINGS,
    "inbox_files": INBOX_FILES,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder, with its declared schema when known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_pages(spark: SparkSession, base_dir: str, *sources: str) -> DataFrame:
    """Saved pages of the given sources; the filter reaches the Parquet scan."""
    pages = read_table(spark, base_dir, "web_pages")
    if sources:
        pages = pages.where(F.col("source").isin(*sources))
    return pages


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table, or an empty one with ``schema`` when it does not exist.

    An existing but unreadable table raises instead of counting as empty, so a
    broken table is never silently replaced.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A seed spreadsheet exported as CSV with a header row; blank cells read as ''."""
    seeds = spark.read.schema(schema).option("header", True).option("multiLine", True).csv(path)
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return seeds.fillna("", subset=strings) if strings else seeds
