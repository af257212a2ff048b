"""Ready-to-run jobs over a data folder: each takes ``(spark, data_dir)`` and returns
a DataFrame.

``data_dir`` holds one Parquet table per name (``web_pages``, ``city_seeds``,
``search_seeds``, ``prior_registry``, ``stored_listings``, ``inbox_files``,
``documents``).  Jobs that write (logs, archives, collections, streams) write
into a fresh folder below the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators.structure import structure_pages
from pagemill.plans import businesses as business_plan
from pagemill.plans import documents as document_plan
from pagemill.plans import mentions as mention_plan
from pagemill.plans import pages as page_plan
from pagemill.plans import people as people_plan
from pagemill.plans import search_hits as hit_plan
from pagemill.session import ensure_checkpoint_dir
from pagemill.sources import sinks
from pagemill.sources.inbox import scan_inbox
from pagemill.sources.tables import LISTINGS, REGISTRY, SCHEMAS, read_pages, read_table, table_path


def _pages(spark: SparkSession, data_dir: str, *sources: str) -> DataFrame:
    return read_pages(spark, data_dir, *sources)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder read as a file stream (each file once per checkpoint).

    The table may be a single Parquet file or a folder of Parquet files.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    if sinks.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


# ---------------------------------------------------------------- organizations


_IN_PAGE_COLUMNS = ("page_id", "method", "position", "name", "identifier", "url")


def page_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_plan.page_order_table(_pages(spark, data_dir))


# ---------------------------------------------------------------- details


def page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_plan.page_status(_pages(spark, data_dir, "company_detail"))


# ---------------------------------------------------------------- search hits


def _search_links(spark, data_dir):
    return hit_plan.search_result_links(_pages(spark, data_dir, "profile_search"))


def search_result_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _search_links(spark, data_dir)


def top_hits_per_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_plan.top_hits_per_seed(_search_links(spark, data_dir))


def profile_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the hits to a new hits table and return it."""
    out = sinks.run_folder(spark, "profile_search_hits") + "/hits"
    hits = hit_plan.profile_search_hits(_search_links(spark, data_dir), _table(spark, data_dir, "search_seeds"))
    hit_plan.append_hits(hits, out)
    return spark.read.schema(hits.schema).parquet(out)


# ---------------------------------------------------------------- leads


def canonical_profile_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_plan.canonical_profile_urls(_pages(spark, data_dir))


# ---------------------------------------------------------------- listings


def next_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_plan.next_page_links(_pages(spark, data_dir, "directory", "org_search", "vendor_category"))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_plan.crawl_frontier(
        _table(spark, data_dir, "city_seeds"),
        _table(spark, data_dir, "search_seeds"),
        _pages(spark, data_dir, "directory", "org_search", "vendor_category", "profile_search"),
    )


def absolute_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_plan.absolute_urls(_pages(spark, data_dir, "directory", "org_search"))


# ---------------------------------------------------------------- pages


def registry_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_plan.registry_mentions(_table(spark, data_dir, "prior_registry"), _pages(spark, data_dir))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    out = sinks.run_folder(spark, "page_archive")
    page_plan.write_archive(_pages(spark, data_dir), out)
    return page_plan.read_archive(spark, out)


def page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_plan.page_elements(_pages(spark, data_dir))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_plan.page_text(_pages(spark, data_dir))


def capture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_plan.capture_report(_pages(spark, data_dir))


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_plan.link_hosts(_pages(spark, data_dir, "company_profile"))


# ---------------------------------------------------------------- profiles


def scan_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_inbox(_table(spark, data_dir, "inbox_files"))


# ---------------------------------------------------------------- vendors


# ---------------------------------------------------------------- documents


def clean_document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_plan.clean_document_text(_table(spark, data_dir, "documents"))


def document_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_plan.document_contacts(_table(spark, data_dir, "documents"))


def structured_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its visible text and element array (the shared parse)."""
    return structure_pages(_pages(spark, data_dir).select("page_id", "source", "html"))
