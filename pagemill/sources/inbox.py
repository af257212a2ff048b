"""Inbox of saved page files: pick HTML files by name and decode their bytes.

Works on any DataFrame of (file name, bytes): a table of files, a batch read of
a folder with the ``binaryFile`` source, or the same source read as a stream.
Nothing is ever deleted from the inbox; a streaming checkpoint records which
files were processed instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HTML_SUFFIX = ".html"
# Glob that selects the same files as ``is_html_file`` when listing a folder.
HTML_GLOB = "*.[hH][tT][mM][lL]"


def last_path_part(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/\\]*)$", 1)


def is_html_file(path: Column, content: Column) -> Column:
    """Name ends in .html (any case), does not start with '_', and bytes are present."""
    name = last_path_part(path)
    return (
        F.endswith(F.lower(name), F.lit(HTML_SUFFIX))
        & ~F.startswith(name, F.lit("_"))
        & content.isNotNull()
        & (F.octet_length(content) > 0)
    )


# Two noncharacters, which texts for interchange don't hold.
_SET_ASIDE = "\ufdd0\ufdd1"


def decode_page_bytes(content: Column) -> tuple[Column, Column]:
    """(text, valid_utf8): UTF-8 text with invalid byte sequences dropped and CRLF /
    lone CR turned into LF, and whether the bytes were valid UTF-8 as given."""
    raw = content.cast("string")
    valid = F.is_valid_utf8(raw)
    # A replacement character that is in the file itself is set aside during the repair.
    aside = F.replace(raw, F.lit("\ufffd"), F.lit(_SET_ASIDE))
    dropped = F.replace(F.make_valid_utf8(aside), F.lit("\ufffd"), F.lit(""))
    repaired = F.when(valid, raw).otherwise(F.replace(dropped, F.lit(_SET_ASIDE), F.lit("\ufffd")))
    return F.regexp_replace(repaired, r"\r\n?", "\n"), valid


def scan_inbox(files: DataFrame, name_col: str = "file_name", content_col: str = "content") -> DataFrame:
    """One row per HTML file: source_file, text, valid_utf8 (other files are not read)."""
    kept = files.where(is_html_file(F.col(name_col), F.col(content_col)))
    text, valid = decode_page_bytes(F.col(content_col))
    return kept.select(
        last_path_part(F.col(name_col)).alias("source_file"), text.alias("text"), valid.alias("valid_utf8")
    )


def read_inbox_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of a folder of page files (path, modificationTime, length, content)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", HTML_GLOB).load(folder)


def stream_inbox_folder(spark: SparkSession, folder: str, max_files: int = 1000) -> DataFrame:
    """The same folder as a stream: each new file is read once per checkpoint."""
    return (
        spark.readStream.format("binaryFile")
        .option("pathGlobFilter", HTML_GLOB)
        .option("maxFilesPerTrigger", max_files)
        .load(folder)
    )


def read_page_folder(
    spark: SparkSession,
    folder: str,
    source: str,
    skip_invalid: bool = False,
    glob: str = HTML_GLOB,
) -> DataFrame:
    """A folder of saved page files as a page table (page_id, source, source_file,
    page_no, seed_id, url, run_no, fetched_at, html).

    Files are chosen by ``glob`` and keep their file name; the page number is the
    first digit run of the name.  Bytes that are not valid UTF-8 are dropped from
    the text, or, with ``skip_invalid``, the whole file is left out.  ``page_id``
    is a 64-bit hash of the file path, stable across runs.
    """
    from pagemill.operators.order import page_order

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    text, valid = decode_page_bytes(F.col("content"))
    name = last_path_part(F.col("path"))
    pages = files.select(
        F.xxhash64("path").alias("page_id"),
        F.lit(source).alias("source"),
        name.alias("source_file"),
        page_order(name).alias("page_no"),
        F.lit(None).cast("bigint").alias("seed_id"),
        F.lit(None).cast("string").alias("url"),
        F.lit(None).cast("int").alias("run_no"),
        F.col("modificationTime").alias("fetched_at"),
        text.alias("html"),
        valid.alias("__valid"),
    )
    if skip_invalid:
        pages = pages.where(F.col("__valid"))
    return pages.drop("__valid")
